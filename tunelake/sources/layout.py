"""Strategies for distributing a partitioned table's rows across tasks, files and directories."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.sizing import get_shuffle_partitions

# Hive-style `column=value` paths: the placeholder for missing values and the characters to escape.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def as_computed(rows: DataFrame, _partition_by: Sequence[str]) -> DataFrame:
    """Keep one file per task with no shuffle, for unpartitioned tables with well-sized tasks."""
    return rows


def few_large_folders(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance for even file sizes: AQE coalesces small partitions and splits large ones."""
    return rows.hint("rebalance", *partition_by)


def many_small_folders(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition so that all tasks write in parallel, with about one file per table partition.

    Write time scales with the number of directories rather than bytes, so tasks must not be
    coalesced by size. A skewed table partition is split by input partition id.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *partition_by, "_origin"
        )
        .drop("_origin")
    )


def hash_bucket(columns: Sequence[str], num_buckets: int) -> Column:
    """Return the `bucket` partition column, for tables looked up by key rather than by time."""
    return F.pmod(F.hash(*columns), F.lit(num_buckets)).alias("bucket")


def partition_folder(column: str, value: object) -> str:
    """Return the directory name that Spark uses for a partition column value."""
    if value is None or value == "":
        return f"{column}={HIVE_DEFAULT_PARTITION}"
    escaped = _ESCAPE_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )
    return f"{column}={escaped}"
