"""The history of each user's tier, as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import HOUR_MS, period_number
from tunelake.sources.scratch import checkpoint
from tunelake.star.plays import filter_not_null, filter_listener_plays

_USER_HOUR_KEYS = ["user_id", "hour"]


def level_history(events: DataFrame) -> DataFrame:
    """Return one row per user and run of consecutive plays on one `level`, numbered by `version`.

    `valid_from` is inclusive; `valid_to` is exclusive, and null for the current run. If several
    levels share a timestamp, the greatest is used. Runs are detected per hour and then merged to
    avoid skew: a high-volume user's plays are never all sorted in a single task.
    """
    run_starts_df = checkpoint(_find_hourly_run_starts(events))
    return (
        run_starts_df.join(_link_runs_across_hours(run_starts_df), _USER_HOUR_KEYS)
        .filter(F.col("position") > F.col("continued"))
        .select(
            "user_id",
            (F.col("earlier_runs") + F.col("position") - F.col("continued"))
            .cast("int")
            .alias("version"),
            "level",
            F.col("ts").alias("valid_from"),
            F.coalesce("next_change", "later_change").alias("valid_to"),
        )
    )


def _find_hourly_run_starts(events: DataFrame) -> DataFrame:
    """Return the first play per user and hour, plus each later play that changes the level."""
    user_hour_window = Window.partitionBy(*_USER_HOUR_KEYS).orderBy(
        "ts", F.desc("level")
    )
    return (
        filter_not_null(filter_listener_plays(events), "level")
        .select(F.col("userId").alias("user_id"), "ts", "level")
        .distinct()
        .withColumn("hour", period_number("ts", HOUR_MS))
        .withColumn(
            "outranked", F.lag("ts").over(user_hour_window).eqNullSafe(F.col("ts"))
        )
        .filter(~F.col("outranked"))
        .withColumn(
            "unchanged",
            F.lag("level").over(user_hour_window).eqNullSafe(F.col("level")),
        )
        .filter(~F.col("unchanged"))
        .select(
            *_USER_HOUR_KEYS,
            "ts",
            "level",
            F.row_number().over(user_hour_window).alias("position"),
            F.lead("ts").over(user_hour_window).alias("next_change"),
        )
    )


def _link_runs_across_hours(run_starts_df: DataFrame) -> DataFrame:
    """Compute, per user and hour, the values needed to merge runs across hour boundaries.

    `continued` is 1 if the hour's first run continues from the previous active hour, `earlier_runs`
    counts runs started in earlier hours, and `later_change` is the first run start in a later hour.
    """
    user_window = Window.partitionBy("user_id").orderBy("hour")
    continued = (
        F.lag("last_level")
        .over(user_window)
        .eqNullSafe(F.col("first_level"))
        .cast("int")
    )
    new_run_count = F.col("runs") - F.col("continued")
    first_change_ts = F.when(F.col("continued") == 0, F.col("first_ts")).otherwise(
        F.col("second_ts")
    )
    later_hours_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        run_starts_df.groupBy(*_USER_HOUR_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.min("ts").alias("first_ts"),
            F.min("next_change").alias("second_ts"),
            F.min_by("level", "ts").alias("first_level"),
            F.max_by("level", "ts").alias("last_level"),
        )
        .withColumn("continued", continued)
        .select(
            *_USER_HOUR_KEYS,
            "continued",
            (F.sum(new_run_count).over(user_window) - new_run_count).alias(
                "earlier_runs"
            ),
            F.min(first_change_ts).over(later_hours_window).alias("later_change"),
        )
    )
