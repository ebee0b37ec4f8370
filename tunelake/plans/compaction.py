"""Compact the small files that appends leave in a table partitioned by month."""

import dataclasses
import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake import schemas
from tunelake.sources.lake import MONTH_PARTITION_COLUMNS
from tunelake.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Rows are distributed in consecutive runs. A run has one row per this many bytes of target file
# size, which keeps file sizes balanced.
_FILE_BYTES_PER_RUN_ROW = 64 * 1024

# Year and month are null for out-of-range timestamps.
Month = tuple[int | None, int | None]


def compact_songplays(
    spark: SparkSession, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the songplays fact table at `location`."""
    compact(
        Table(spark, location, schemas.SONGPLAYS_SCHEMA, MONTH_PARTITION_COLUMNS),
        target_bytes,
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, max_passes: int = 50
) -> None:
    """Rewrite month partitions as files of about `target_bytes`, each sorted by `ts`.

    The data is unchanged. Partitions within a factor of two of their target file count are skipped.
    If the job is interrupted, the table's next writer completes or ignores the partial work.

    Tiny files are mostly overhead, so a compacted partition can shrink enough to need even fewer
    files. The job repeats until no partition can be improved, and fails if it reaches the
    `max_passes` safety limit.
    """
    if target_bytes <= 0:
        raise ValueError("The target file size must be positive")
    table.settle()
    previous_counts = {}
    run_length = math.ceil(target_bytes / _FILE_BYTES_PER_RUN_ROW)
    for _ in range(max_passes):
        file_stats = _get_month_file_stats(table)
        target_counts = {}
        for month, (file_count, total_bytes) in file_stats.items():
            target_count = math.ceil(total_bytes / target_bytes)
            # Don't retry if the last rewrite left the file count unchanged: a partition with fewer
            # rows than its target file count can never reach that target.
            if (
                not target_count / 2 < file_count < target_count * 2
                and previous_counts.get(month) != file_count
            ):
                target_counts[month], previous_counts[month] = target_count, file_count
        if not target_counts:
            return
        output_table = dataclasses.replace(
            table, layout=partial(_repartition_into_files, target_counts, run_length)
        )
        output_table.replace_partitions(
            table.read(target_counts), f"compaction-{uuid4().hex}"
        )
    raise RuntimeError(
        f"The files of {table.name} did not settle in {max_passes} passes"
    )


def _get_month_file_stats(table: Table) -> dict[Month, tuple[int, int]]:
    """Return the file count and total bytes of each month, using only the file listing."""
    listing = table.spark.read.format("binaryFile").load(table.path)
    # Spark infers partition columns from file paths, so they are missing if there are no files.
    if not set(table.partition_by) <= set(listing.columns):
        return {}
    file_stats = listing.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.count("*"), F.sum("length")
    )
    return {
        (year, month): (file_count, total_bytes)
        for year, month, file_count, total_bytes in file_stats.collect()
    }


def _repartition_into_files(
    wanted: dict[Month, int], run: int, rows: DataFrame, month: Sequence[str]
) -> DataFrame:
    """Repartition to one task per output file, using the per-month file counts in `wanted`.

    Each month is distributed round-robin across its tasks, `run` rows at a time. Adjacent rows tend
    to be similar, so distributing them individually would degrade shuffle compression as the file
    count grows.
    """

    def lookup_by_month(values: Iterable[int]) -> Column:
        keys = F.lit(
            [
                "" if year is None else f"{year} {month_number}"
                for year, month_number in wanted
            ]
        )
        return F.map_from_arrays(keys, F.lit(list(values)))[F.concat_ws(" ", *month)]

    run_index = (
        F.expr(f"monotonically_increasing_id() DIV {run}") + F.spark_partition_id()
    )
    partition_id = (
        lookup_by_month(accumulate(wanted.values()))
        - 1
        - F.pmod(run_index, lookup_by_month(wanted.values()))
    )
    return (
        rows.withColumn("_task", partition_id.cast("int"))
        .repartitionById(sum(wanted.values()), "_task")
        .drop("_task")
        .sortWithinPartitions(*month, "ts")
    )
