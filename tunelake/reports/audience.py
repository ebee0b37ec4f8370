"""Audience reports: activity, retention and conversion.

Plays are reduced to one row per user and day or week before any window partitioned by user, so
partition size is bounded by the date range, even for very active accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    month_start,
    period_number,
    utc_date,
    week_start,
    year_month,
)
from tunelake.functions.events import listener_count, play_count
from tunelake.functions.text import extract_platform
from tunelake.operators.joins import with_group_share
from tunelake.operators.ordering import exact_median
from tunelake.sources.scratch import checkpoint
from tunelake.star.plays import filter_listener_plays, filter_timestamped_plays


def listening_profiles(events: DataFrame) -> DataFrame:
    """Return each user's play totals, artist count, top artist, active days and longest streak."""
    user_plays = filter_listener_plays(events).withColumnRenamed("userId", "user_id")
    artist_sort_key = F.when(
        F.col("artist").isNotNull(), F.struct(-F.col("plays"), "artist")
    )
    play_stats = (
        user_plays.groupBy("user_id", "artist")
        .agg(play_count(), F.sum(F.coalesce("length", F.lit(0.0))).alias("seconds"))
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            F.count("artist").alias("artists"),
            F.min(artist_sort_key)["artist"].alias("top_artist"),
        )
    )
    day_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    activity_stats = (
        user_plays.select("user_id", utc_date("ts").alias("day"))
        .distinct()
        .withColumn("streak", F.date_sub("day", day_number))
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
        )
    )
    return play_stats.join(activity_stats, "user_id")


def audience_cube(events: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by month, level and gender, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up columns: 4 for month, 2 for level and 1 for gender.
    """
    return (
        filter_timestamped_plays(events)
        .groupBy(month_start("ts").alias("month_start"), "level", "gender", "userId")
        .agg(play_count())
        .cube("month_start", "level", "gender")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            listener_count(),
        )
        .select("rolled_up", "month_start", "level", "gender", "plays", "listeners")
    )


def active_listeners(
    events: DataFrame, spans: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with plays, count exact distinct listeners in trailing windows of `spans` days.

    Each user's latest active day is carried forward until their next one, so they count only once.
    Users with the same day and gap are aggregated first, so only counts are exploded across days.
    """
    user_window = Window.partitionBy("userId").orderBy("day")
    gap_days = F.least(
        F.date_diff(F.lead("day").over(user_window), "day"), F.lit(max(spans))
    )
    gap_days = F.when(F.col("day").isNull(), 1).otherwise(gap_days)
    daily_counts = (
        filter_listener_plays(events)
        .select("userId", utc_date("ts").alias("day"))
        .distinct()
        .select(
            "day",
            gap_days.alias("pause"),
            F.lag("day").over(user_window).isNull().alias("first"),
        )
        .groupBy("day", "pause")
        .agg(F.count("*").alias("users"), F.count_if("first").alias("newcomers"))
    )

    def sum_within_span(span: int, count_col: str) -> Column:
        return F.sum(F.when(F.col("age") < span, F.col(count_col)))

    return (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *[
                sum_within_span(span, "users").alias(f"listeners_{span}d")
                for span in spans
            ],
            sum_within_span(1, "newcomers").alias("new_listeners"),
        )
        .filter(F.col("new_listeners").isNotNull())
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week of their first play."""
    cohort_week = F.min("week").over(Window.partitionBy("userId"))
    week_offset = (F.date_diff("week", "cohort_week") / 7).cast("int")
    return (
        filter_listener_plays(events)
        .select("userId", week_start("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("listeners"))
        .withColumn(
            "cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )


def tier_conversion(events: DataFrame) -> DataFrame:
    """Compute free-to-paid conversion and median time to convert, by week of first free play."""
    conversion_times = checkpoint(_compute_time_to_conversion(events))
    medians = exact_median(conversion_times, ["start_week"], "wait_ms", HOUR_MS).select(
        "start_week", (F.col("median") / HOUR_MS).alias("median_hours")
    )
    return (
        conversion_times.groupBy("start_week")
        .agg(F.count("*").alias("free_users"), F.count("wait_ms").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("free_users"))
        .join(medians, "start_week", "left")
    )


def _compute_time_to_conversion(events: DataFrame) -> DataFrame:
    """Return each free user's time from their first free play to their next paid play, or null.

    Individual paid plays are needed only on the day of the first free play. For other days, the
    earliest paid play is enough.
    """
    day = period_number("ts", DAY_MS).alias("day")
    user_plays = filter_listener_plays(events).select("userId", "level", "ts", day)
    free, paid = (
        user_plays.filter(F.col("level") == level) for level in ("free", "paid")
    )
    start_times = free.groupBy("userId").agg(F.min("ts").alias("start"))
    start_days = start_times.withColumn("day", period_number("start", DAY_MS))
    same_day_paid = paid.join(start_days, ["userId", "day"])
    daily_first_paid = (
        paid.groupBy("userId", "day")
        .agg(F.min("ts").alias("ts"))
        .join(start_times, "userId")
    )
    wait_ms = F.when(F.col("ts") > F.col("start"), F.try_subtract("ts", "start"))
    return (
        start_times.unionByName(same_day_paid, allowMissingColumns=True)
        .unionByName(daily_first_paid, allowMissingColumns=True)
        .groupBy("userId", "start")
        .agg(F.min(wait_ms).alias("wait_ms"))
        .select(week_start("start").alias("start_week"), "wait_ms")
    )


def platform_share(events: DataFrame) -> DataFrame:
    """Return each platform's monthly plays and listeners, and its `share` of the month's plays."""
    monthly = (
        filter_timestamped_plays(events)
        .groupBy(
            *year_month("ts"), extract_platform(F.col("userAgent")).alias("platform")
        )
        .agg(play_count(), listener_count())
    )
    return with_group_share(monthly, ["year", "month"], "plays", "share")
