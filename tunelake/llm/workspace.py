"""Temporary storage for an operator's intermediate tables, and size-based broadcast hints."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.sources.files import StagingFolder, join_path
from tunelake.sources.scratch import get_shared_folder

Spool = Callable[[DataFrame], DataFrame]

BROADCAST_SETTING = "spark.tunelake.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Spool]:
    """Yield a function that materializes DataFrames in the shared folder until the context exits.

    A materialized table survives executor loss, so its upstream shuffle files are released as soon
    as it is written. Results needed after the context exits must be stored elsewhere.
    """
    folder = StagingFolder(spark, get_shared_folder(spark), "work")
    table_ids = count()

    def spool(df: DataFrame) -> DataFrame:
        path = join_path(folder.path, str(next(table_ids)))
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield spool
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        folder.discard()


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is small enough.

    The threshold is the session's `spark.tunelake.maxBroadcastBytes`, 32 MiB by default. Larger
    DataFrames are returned unchanged for a shuffle join.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df
