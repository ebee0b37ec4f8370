"""Extract song plays from the activity log. Events are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import epoch_seconds, format_utc, year_month
from tunelake.functions.events import is_play
from tunelake.functions.text import is_non_empty


def plays(events: DataFrame) -> DataFrame:
    """Return the song play events."""
    return events.filter(is_play())


def filter_timestamped_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-null `ts`, without validating its range."""
    return filter_not_null(plays(events), "ts")


def filter_listener_plays(events: DataFrame) -> DataFrame:
    """Return timestamped plays with a non-empty `userId`, which excludes guests."""
    return filter_timestamped_plays(events).filter(is_non_empty("userId"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def plays_with_month(events: DataFrame) -> DataFrame:
    """Return all timestamped plays, matched or not, with the time dimension's year and month.

    Both depend only on `ts`, so they are computed directly instead of joining to the dimension.
    """
    return filter_timestamped_plays(events).select(
        "ts",
        *year_month("ts"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "song",
        "artist",
        "length",
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `timestamp` (epoch seconds) and `datetime` (UTC string). Both are null for a null `ts`."""
    return events.withColumns(
        {"timestamp": epoch_seconds("ts"), "datetime": format_utc("ts")}
    )
