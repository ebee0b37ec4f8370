"""Entry points that train and apply the models on a directory of feed extracts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tunelake.models import churn, recommendations, segments, skips
from tunelake.operators.sizing import bounded_tasks
from tunelake.sources.extracts import log_events, song_records
from tunelake.sources.scratch import spooled

# Predictive models are trained on data before this timestamp and evaluated on the rest.
CUTOFF_MS = int(datetime(2020, 3, 2, tzinfo=timezone.utc).timestamp()) * 1000


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Recommend ten unplayed songs for each user."""
    events = log_events(spark, data_dir)
    catalog = song_records(spark, data_dir)
    with bounded_tasks(events):
        return spooled(recommendations.recommend_songs(events, catalog, cutoff_ms))


def listener_churn_scores(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Return the churn probability and observed label for each recent listener."""
    return churn.churn_scores(log_events(spark, data_dir), cutoff_ms)


def skip_prediction(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Return the skip probability and observed label for plays at or after the cutoff."""
    return skips.skip_scores(log_events(spark, data_dir), cutoff_ms)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's time-of-day listening profile and segment."""
    return segments.listener_segments(log_events(spark, data_dir))
