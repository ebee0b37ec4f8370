"""Readers for feed extracts: batches of both feeds stored as Parquet tables in one directory.

Four tables hold typed but uncleaned records, and two hold the lines of the raw JSON files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake.schemas import CATALOG_RECORD_SCHEMA, FEED_LINE_SCHEMA, LOG_EVENT_SCHEMA
from tunelake.sources.files import join_path


def _read_extract(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{name}.parquet"))


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song catalog."""
    return _read_extract(spark, data_dir, "song_records", CATALOG_RECORD_SCHEMA)


def song_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental catalog batch of new and corrected songs."""
    return _read_extract(spark, data_dir, "song_updates", CATALOG_RECORD_SCHEMA)


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log."""
    return _read_extract(spark, data_dir, "log_events", LOG_EVENT_SCHEMA)


def late_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late log batch, which overlaps the first in time and duplicates some events."""
    return _read_extract(spark, data_dir, "late_log_events", LOG_EVENT_SCHEMA)


def read_all_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both log batches without deduplicating."""
    return log_events(spark, data_dir).unionByName(late_log_events(spark, data_dir))


def song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the catalog's JSON files."""
    return _read_extract(spark, data_dir, "song_lines", FEED_LINE_SCHEMA)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the log's JSON files."""
    return _read_extract(spark, data_dir, "log_lines", FEED_LINE_SCHEMA)
