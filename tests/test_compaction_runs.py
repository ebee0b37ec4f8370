"""Test that compaction preserves row locality for better compression, using synthetic data."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.builders import data_files
from tunelake.plans.compaction import compact


def test_compaction_preserves_row_locality_and_balances_files(spark, lake):
    table, num_rows = lake.songplays, 100_000
    fact_df = spark.range(num_rows, numPartitions=16).selectExpr(
        "id AS ts", "2020 year", "2 month", "md5(string(id)) user_agent"
    )
    fact_df.write.partitionBy("year", "month").parquet(table.path)
    compact(table, target_bytes=1024 * 1024)

    files = [pq.ParquetFile(Path(table.path, name)) for name in data_files(table.path)]
    ts_by_file = [file.read(["ts"])["ts"].to_numpy() for file in files]
    deltas = np.concatenate([np.diff(timestamps) for timestamps in ts_by_file])
    assert sorted(np.concatenate(ts_by_file)) == list(range(num_rows))
    assert len(ts_by_file) > 2 and max(map(len, ts_by_file)) < 1.05 * min(
        map(len, ts_by_file)
    )
    assert deltas.min() > 0 and (deltas == 1).mean() > 0.9
