"""Music reports: charts, artist statements and catalog usage.

These reports join plays directly to catalog records and count each play once per song or artist,
so they aren't affected by the join fan-out that inflates the fact table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import week_start, year_month
from tunelake.functions.events import listener_count, play_count
from tunelake.functions.text import empty_as_null, is_non_empty
from tunelake.operators.joins import with_group_share
from tunelake.operators.ordering import top_k_per_group
from tunelake.sources.scratch import checkpoint
from tunelake.star.matching import (
    RECORDING_KEYS,
    prepare_catalog_for_join,
    rename_to_log_columns,
    with_artist_ids,
    with_song_ids,
)
from tunelake.star.plays import filter_not_null, plays, filter_timestamped_plays


def weekly_chart(events: DataFrame, catalog: DataFrame, places: int = 40) -> DataFrame:
    """Return each week's most played songs with their previous week's rank, even if uncharted."""
    weekly = checkpoint(
        with_song_ids(filter_timestamped_plays(events), catalog)
        .groupBy(week_start("ts").alias("week_start"), "song_id")
        .agg(play_count(), listener_count())
    )
    chart = top_k_per_group(
        weekly, ["week_start"], [F.desc("plays"), "song_id"], places
    )
    return _with_previous_rank(
        chart.select("week_start", "rank", "song_id", "plays", "listeners"), weekly
    )


def _with_previous_rank(chart: DataFrame, weekly: DataFrame) -> DataFrame:
    """Add each charted song's rank in the previous week, without sorting all of that week's songs.

    A histogram of play counts gives the number of songs with more plays. Only songs with the same
    play count are compared by id.
    """
    previous_week = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", "plays"
    )
    histogram_keys = ["week_start", "plays"]
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("plays"))
    histogram = (
        previous_week.groupBy(*histogram_keys)
        .count()
        .select(
            *histogram_keys,
            (F.sum("count").over(rank_window) - F.col("count")).alias("ahead"),
        )
    )
    previous_ranks = (
        previous_week.join(chart, ["week_start", "song_id"], "left_semi")
        .join(histogram, histogram_keys)
        .join(previous_week.withColumnRenamed("song_id", "tied_id"), histogram_keys)
        .filter(F.col("tied_id") <= F.col("song_id"))
        .groupBy("week_start", "song_id")
        .agg((F.max("ahead") + F.count("*")).cast("int").alias("previous_rank"))
    )
    joined = chart.join(previous_ranks, ["week_start", "song_id"], "left")
    return joined.select(*chart.columns, "previous_rank")


def top_artists_by_location(
    events: DataFrame, catalog: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top artists in each listener location, ranked by listeners and then plays."""
    artist_stats = (
        with_artist_ids(filter_not_null(plays(events), "location"), catalog)
        .groupBy("location", "artist_id")
        .agg(listener_count(), play_count())
    )
    order = [F.desc("listeners"), F.desc("plays"), "artist_id"]
    top_artists = top_k_per_group(artist_stats, ["location"], order, places)
    return top_artists.select("location", "rank", "artist_id", "listeners", "plays")


def artist_statements(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each artist's monthly plays, listeners, play time and `share` of the month's plays."""
    monthly = (
        with_artist_ids(filter_timestamped_plays(events), catalog)
        .groupBy("artist_id", *year_month("ts"))
        .agg(
            play_count(),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
            listener_count(),
            F.sum("length").alias("seconds"),
        )
    )
    return with_group_share(monthly, ["year", "month"], "plays", "share")


def plays_by_decade(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count matched plays by subscription tier and decade of first release (null if unknown)."""
    first_year = F.min(F.when(F.col("year") > 0, F.col("year")))
    decade = (first_year - first_year % 10).alias("decade")
    decades = prepare_catalog_for_join(catalog).groupBy(*RECORDING_KEYS).agg(decade)
    return (
        plays(events)
        .groupBy("level", *RECORDING_KEYS)
        .agg(play_count())
        .join(decades, RECORDING_KEYS)
        .groupBy("level", "decade")
        .agg(F.sum("plays").alias("plays"))
        .withColumn(
            "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("level"))
        )
    )


def plays_by_origin(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and distinct played artists on a one-degree grid of artist coordinates."""
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    cell_keys = ["cell_latitude", "cell_longitude"]
    # Add one null-artist row per recording and cell. Summing only its plays avoids double counting.
    recording_cells = (
        prepare_catalog_for_join(catalog)
        .filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .select(
            *RECORDING_KEYS,
            F.floor(latitude).cast("int").alias("cell_latitude"),
            F.floor(longitude).cast("int").alias("cell_longitude"),
            F.explode(F.array(empty_as_null("artist_id"), F.lit(None))).alias(
                "artist_id"
            ),
        )
        .distinct()
    )
    return (
        recording_cells.join(
            plays(events).groupBy(*RECORDING_KEYS).agg(play_count()), RECORDING_KEYS
        )
        .groupBy(*cell_keys)
        .agg(
            F.sum(F.when(F.col("artist_id").isNull(), F.col("plays"))).alias("plays"),
            F.count_distinct("artist_id").alias("artists"),
        )
    )


def catalog_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the number and share of each artist's songs that were played at least once."""
    play_counts = plays(events).groupBy(*RECORDING_KEYS).agg(play_count())
    return (
        filter_not_null(rename_to_log_columns(catalog), "song_id")
        .filter(is_non_empty("artist_id"))
        .join(play_counts, RECORDING_KEYS, "left")
        .groupBy("artist_id", "song_id")
        .agg(F.max("plays").alias("plays"))
        .groupBy("artist_id")
        .agg(F.count("*").alias("songs"), F.count("plays").alias("played_songs"))
        .withColumn("coverage", F.col("played_songs") / F.col("songs"))
    )
