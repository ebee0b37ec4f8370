"""Partition sizing helpers and temporary Spark configuration overrides."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_MIN_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 250_000
_MAX_EDGES_PER_BLOCK = 4_000_000

# Logs compress about 20x in Parquet, so a default-sized split expands to gigabytes.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
_SMALL_COALESCE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly to `repartition` prevents adaptive query execution from coalescing
    partitions that are small but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Size an iterative job's shuffle by row count, as idle tasks add overhead to each iteration."""
    return max(1, min(get_shuffle_partitions(spark), rows // _MIN_ROWS_PER_TASK))


def choose_block_count(spark: SparkSession, edges: int) -> int:
    """Choose the number of blocks (partitions) for an iterative graph algorithm.

    Each iteration shuffles one value per node for every block in which it has a neighbour. The
    count is therefore capped at the number of cores, unless a block would exceed a task's memory.
    """
    parallelism = min(
        choose_partition_count(spark, edges), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(edges / _MAX_EDGES_PER_BLOCK))


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Bound the task size of jobs over these stored rows by scaling the number of tasks.

    The session settings apply only within the `with` block, so the jobs must run inside it.
    """
    with bounded_writes(rows), session_settings(
        rows.sparkSession, _SMALL_COALESCE_CONF
    ):
        yield


@contextmanager
def bounded_writes(rows: DataFrame) -> Iterator[None]:
    """Bound the task size like `bounded_tasks`, for jobs that write tables.

    Shuffle partitions still coalesce to the session's advisory size, so output files don't shrink.
    """
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(rows.count() / _MAX_ROWS_PER_TASK)
    )
    with session_settings(
        spark, _SMALL_SPLIT_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
