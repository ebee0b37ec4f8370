"""Play volume and concurrency reports for capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    day_of_week,
    period_number,
    utc_date,
    utc_hour,
)
from tunelake.functions.events import play_count
from tunelake.star.plays import filter_not_null, filter_timestamped_plays


def plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Count plays for each of the 168 hours of the week, zero-filling hours with no plays."""
    hour_spine = events.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    counts = (
        filter_timestamped_plays(events)
        .groupBy(day_of_week("ts").alias("day_of_week"), utc_hour("ts").alias("hour"))
        .agg(
            play_count(),
            F.count_if(F.col("level") == "free").alias("free_plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
        )
    )
    return hour_spine.join(counts, ["day_of_week", "hour"], "left").fillna(0)


def daily_peaks(events: DataFrame) -> DataFrame:
    """Return peak concurrency and its earliest timestamp for each day on which a play starts.

    A sweep line over start and end events runs within each hour. The global running total, which
    adds the plays carried over from earlier hours, processes only one aggregate row per hour.
    """
    carryover = F.sum("net").over(Window.orderBy("hour")) - F.col("net")
    daily_stats = (
        _compute_hourly_concurrency_deltas(events)
        .withColumn("carried", carryover)
        .groupBy(
            F.try_multiply(period_number("ts", DAY_MS), F.lit(DAY_MS)).alias("midnight")
        )
        .agg(
            F.sum("starts").alias("starts"),
            F.min("first_ts").alias("first_ts"),
            F.min_by("carried", "hour").alias("overnight"),
            *_peak_aggregates(F.col("carried") + F.col("rise"), "peak"),
        )
        .filter(F.col("starts") > 0)
    )
    midnight = F.col("midnight")
    overnight_plays = F.col("overnight")
    peak = F.col("peak")
    peaks_at_midnight = (F.col("first_ts") > midnight) & (overnight_plays >= peak)
    return daily_stats.select(
        utc_date(midnight).alias("day"),
        F.when(peaks_at_midnight, overnight_plays).otherwise(peak).alias("peak"),
        F.when(peaks_at_midnight, midnight).otherwise(F.col("ts")).alias("peak_ts"),
    )


def _compute_hourly_concurrency_deltas(events: DataFrame) -> DataFrame:
    """Compute each hour's `net` change in concurrent plays and maximum cumulative change (`rise`).

    Lengths are rounded up to whole seconds. A play whose end timestamp overflows has no end event.
    """
    end_ts = F.try_add("ts", F.try_multiply(F.ceil("length"), F.lit(SECOND_MS)))
    endpoints = F.array(
        F.struct(F.col("ts"), F.lit(1).alias("change")),
        F.struct(end_ts.alias("ts"), F.lit(-1).alias("change")),
    )
    deltas = (
        filter_timestamped_plays(events)
        .filter(F.col("length") > 0)
        .select(F.inline(endpoints))
    )
    return (
        filter_not_null(deltas, "ts")
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn("hour", period_number("ts", HOUR_MS))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("ts"))
        )
        .groupBy("hour")
        .agg(
            F.sum("change").alias("net"),
            F.sum("starts").alias("starts"),
            F.min("ts").alias("first_ts"),
            *_peak_aggregates(F.col("rise"), "rise"),
        )
    )


def _peak_aggregates(concurrency: Column, output_col: str) -> list[Column]:
    """Build aggregates for the maximum concurrency and the earliest `ts` at which it occurs."""
    peak_ts = F.min(F.struct(-concurrency, "ts"))["ts"]
    return [F.max(concurrency).alias(output_col), peak_ts.alias("ts")]
