"""Entry points that run the exploration tools on a directory of feed extracts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.explore import preview, profile, views
from tunelake.functions.events import is_play
from tunelake.operators.sizing import bounded_tasks
from tunelake.plans.refresh import load_catalog
from tunelake.schemas import LOG_EVENT_SCHEMA
from tunelake.sources.archive import ARCHIVE_READ_OPTIONS, restored_root
from tunelake.sources.extracts import log_events, log_lines, song_lines, song_records
from tunelake.sources.feeds import LOG_PATTERN, read_with_inferred_schema
from tunelake.sources.lake import Lake
from tunelake.sources.scratch import new_scratch_path, spooled
from tunelake.sources.table import Table
from tunelake.star.tables import build_star_schema


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return up to `n` log events with all of their columns."""
    return preview.first_rows(log_events(spark, data_dir), n)


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all of its lines."""
    lines = song_lines(spark, data_dir), log_lines(spark, data_dir)
    return _describe_feeds(profile.discovered_fields, *lines)


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the log files' columns using Spark's built-in schema inference."""
    root = restored_root(log_lines(spark, data_dir))
    return preview.describe_schema(
        read_with_inferred_schema(spark, root, LOG_PATTERN, ARCHIVE_READ_OPTIONS)
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both feeds."""
    records = song_records(spark, data_dir), log_events(spark, data_dir)
    return _describe_feeds(profile.column_profile, *records)


def sample_listeners(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write all events for a sample of users, then count events and plays per user."""
    sample_table = Table(
        spark, new_scratch_path(spark, "listener-sample"), LOG_EVENT_SCHEMA
    )
    sample_table.overwrite(
        preview.sample_by_listener(log_events(spark, data_dir), fraction)
    )
    return (
        sample_table.read()
        .groupBy(F.col("userId").alias("user_id"))
        .agg(F.count("*").alias("events"), F.count_if(is_play()).alias("plays"))
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = views.DAILY_REPORT
) -> DataFrame:
    """Run a SQL statement over temp views of both feeds and all five star schema tables."""
    catalog = song_records(spark, data_dir)
    events = log_events(spark, data_dir)
    views.register_feeds(catalog, events)
    views.register_star(build_star_schema(catalog, events))
    return spark.sql(statement)


def sql_before_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw JSON feeds and a lake with only the catalog loaded, and union the results."""
    lines = song_lines(spark, data_dir).unionByName(log_lines(spark, data_dir))
    root = restored_root(lines)
    with bounded_tasks(lines):
        matches = views.run_sql(
            spark, views.MATCHES_IN_FEEDS, root, options=ARCHIVE_READ_OPTIONS
        )
        feed_result = spooled(matches)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    load_catalog(lake, root, options=ARCHIVE_READ_OPTIONS)
    catalog_result = views.run_sql(
        spark, views.SONGS_UNDER_ALL_NAMES, lake_root=lake.root
    )
    labeled_feed_result = feed_result.select(F.lit("feeds").alias("stage"), "*")
    return labeled_feed_result.union(catalog_result.select(F.lit("catalog"), "*"))


def _describe_feeds(
    describe: Callable[[DataFrame], DataFrame], catalog: DataFrame, log: DataFrame
) -> DataFrame:
    catalog_summary = describe(catalog).select(F.lit("catalog").alias("feed"), "*")
    return catalog_summary.unionByName(
        describe(log).select(F.lit("log").alias("feed"), "*")
    )
