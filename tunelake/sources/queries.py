"""Scans of the JSON feeds, restored from the archives in a directory of feed extracts."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources import feeds
from tunelake.sources.archive import ARCHIVE_READ_OPTIONS, restored_root
from tunelake.sources.extracts import log_lines, song_lines


def scan_catalog_json(
    spark: SparkSession, data_dir: str, pattern: str = feeds.CATALOG_SAMPLE_PATTERN
) -> DataFrame:
    """Read typed catalog records from the files matching `pattern`."""
    root = restored_root(song_lines(spark, data_dir), pattern)
    return feeds.read_catalog(spark, root, pattern, ARCHIVE_READ_OPTIONS)


def scan_log_json(
    spark: SparkSession, data_dir: str, pattern: str = feeds.LOG_PATTERN
) -> DataFrame:
    """Read typed log events from the files matching `pattern`."""
    root = restored_root(log_lines(spark, data_dir), pattern)
    return feeds.read_log(spark, root, pattern, ARCHIVE_READ_OPTIONS)


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog records with a schema inferred from the files."""
    root = restored_root(song_lines(spark, data_dir))
    return feeds.read_with_inferred_schema(
        spark, root, feeds.CATALOG_PATTERN, ARCHIVE_READ_OPTIONS
    )
