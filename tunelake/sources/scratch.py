"""Helpers that materialize intermediate results in ways that tolerate executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources.files import StagingFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tunelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_folder(spark), f"{label}-{uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that several steps reuse."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spooled(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but by writing it to Parquet and reading it back.

    This has more setup overhead but pays off for large results: the data is compressed, later
    steps benefit from column pruning, and Spark has accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    staging = StagingFolder(spark, get_shared_folder(spark), "spool")
    staging.discard_at_exit()
    path = join_path(staging.path, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
