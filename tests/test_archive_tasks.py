"""Test that restore parallelism scales with archive size, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.task_counts import measure_task_counts
from tunelake.sources import archive
from tunelake.sources.archive import restore_files


@pytest.mark.parametrize("keep_names", [False, True])
def test_restore_task_count_scales_with_line_count(
    spark, tmp_path, ten_rows_per_task, keep_names
):
    rows = [(f"day-{i // 2}/a.json", i % 2 + 1, str(i)) for i in range(230)]
    lines = create_df(spark, "path string, line_no long, line string", rows)
    assert 23 in measure_task_counts(
        spark, lambda: restore_files(lines, str(tmp_path), keep_names)
    )
    restored = [
        (file.parent.name, line)
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(restored) == sorted(
        (path.split("/")[0], line) for path, _, line in rows
    )


def test_restore_reads_text_of_each_line_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf
    def track_read(row_id):
        reads.add(1)
        return str(row_id)

    path = F.format_string("day-%d/a.json", F.col("id") % 3)
    lines = (
        spark.range(60)
        .select(path, "id", track_read("id"))
        .toDF("path", "line_no", "line")
    )
    restore_files(lines, str(tmp_path))
    assert reads.value == 60


def test_restore_splits_only_large_directories_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "_LINES_PER_PIECE", 10)
    monkeypatch.setattr(archive, "_LINES_PER_RUN", 2)
    rows = [("large/a.json", i + 1, str(i)) for i in range(200)]
    rows += [(f"small/é{i}.json", 1, str(i)) for i in range(10)]
    restore_files(
        create_df(spark, "path string, line_no long, line string", rows), str(tmp_path)
    )
    large, [small] = (
        [file.read_text().splitlines() for file in tmp_path.glob(f"{name}/*.json")]
        for name in ("large", "small")
    )
    assert sorted(map(int, small)) == list(range(10))
    assert sorted(int(line) for file in large for line in file) == list(range(200))
    assert max(map(len, large)) < 100
