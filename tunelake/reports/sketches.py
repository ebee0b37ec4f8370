"""Approximate aggregations using bounded-size, mergeable sketches built before the shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.clock import utc_date, year_month
from tunelake.functions.events import play_count
from tunelake.functions.text import is_non_empty
from tunelake.schemas import BINARY, DATE, INT, LONG, record
from tunelake.sources.scratch import checkpoint
from tunelake.sources.table import Table
from tunelake.star.plays import (
    filter_not_null,
    filter_listener_plays,
    plays,
    filter_timestamped_plays,
)

# HyperLogLog with 2^14 registers: at most 16 kB and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Number of intermediate groups in the two-stage merge of frequent-item sketches.
_MERGE_GROUPS = 256

DAILY_LISTENERS_SCHEMA = record(day=DATE, plays=LONG, listeners=BINARY, year=INT)


def artist_listeners(events: DataFrame) -> DataFrame:
    """Return exact play counts and estimated distinct listeners per artist, for known users."""
    sketch = F.hll_sketch_agg("userId", _HLL_LG_CONFIG_K)
    return (
        filter_not_null(plays(events), "artist")
        .filter(is_non_empty("userId"))
        .groupBy("artist")
        .agg(play_count(), F.hll_sketch_estimate(sketch).alias("listeners"))
    )


def daily_listeners_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores one HyperLogLog listener sketch per day."""
    return Table(spark, path, DAILY_LISTENERS_SCHEMA, ("year",))


def merge_into_daily_listeners(
    sketch_table: Table, events: DataFrame, delivery_id: str
) -> None:
    """Merge a batch of log events into the stored sketches. Idempotent per `delivery_id`."""
    batch_sketches = checkpoint(
        filter_listener_plays(events)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            play_count(),
            F.hll_sketch_agg("userId", _HLL_LG_CONFIG_K).alias("listeners"),
        )
        .withColumn("year", F.year("day"))
    )
    merged_sketches = (
        sketch_table.read_for_update(sketch_table.partitions_of(batch_sketches))
        .unionByName(batch_sketches)
        .groupBy("year", "day")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_union_agg("listeners").alias("listeners"),
        )
    )
    sketch_table.replace_partitions(merged_sketches, delivery_id)


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into plays and estimated listeners by day, week, month and overall."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners"),
        )
        .drop("start")
    )


def length_quantiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 length of played songs by month and level."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "length", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_not_null(filter_timestamped_plays(events), "length")
        .groupBy(*year_month("ts"), "level")
        .agg(
            play_count(),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)]
        )
    )


def heavy_songs(
    events: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Find songs with at least `share` of all plays (heavy hitters) in one pass and fixed memory.

    No song below `share - slack` is reported, and `plays` is off by less than `slack` of the total.
    """
    # A sketch that tracks n items overestimates by at most 3.5 / n of the total.
    max_tracked = math.ceil(4 / slack)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("song"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), F.lit(max_tracked)
    )
    k = F.lit(math.ceil(1 / (share - slack)))
    return (
        filter_not_null(plays(events), "artist", "song")
        .select(
            "page",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
            F.to_json(F.struct("artist", "song")).alias("song"),
        )
        .groupBy("page", "group")
        .agg(sketch.alias("summary"), play_count())
        # `page` is constant. Grouping by it skips the merge on empty input, where it would fail.
        .groupBy("page")
        .agg(merged_sketch.alias("summary"), F.sum("plays").alias("total"))
        .select(
            "total",
            F.inline(F.call_function("approx_top_k_estimate", F.col("summary"), k)),
        )
        .filter(F.col("count") / F.col("total") >= share)
        .select(F.json_tuple("item", "artist", "song").alias("artist", "song"), "count")
        .withColumnRenamed("count", "plays")
    )
