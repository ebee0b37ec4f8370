"""Reconcile fact row counts with play counts by auditing unmatched plays and join fan-out.

Plays are aggregated per recording before any join, so popular songs don't cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import year_month
from tunelake.functions.events import listener_count, play_count
from tunelake.functions.text import is_non_empty
from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import get_shuffle_partitions
from tunelake.sources.scratch import checkpoint
from tunelake.star.matching import RECORDING_KEYS, rename_to_log_columns
from tunelake.star.plays import filter_not_null, plays, filter_timestamped_plays

_LOOKUP_KEY = ["title", "artist_name", "duration"]


def match_outcomes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each month's plays by `outcome`: matched, or the first matching step that failed."""
    play_counts = (
        plays(events).groupBy(*year_month("ts"), *RECORDING_KEYS).agg(play_count())
    )
    play_counts = _flag_catalog_matches(
        play_counts, catalog, RECORDING_KEYS, "recording_known"
    )
    play_counts = _flag_catalog_matches(
        play_counts, catalog, ["song", "artist"], "title_known"
    )
    play_counts = _flag_catalog_matches(
        play_counts, catalog, ["artist"], "artist_known"
    )
    has_missing_field = (
        F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()
    )
    outcome = (
        F.when(has_missing_field, "missing_field")
        .when(F.col("recording_known"), "matched")
        .when(F.col("title_known"), "length_differs")
        .when(F.col("artist_known"), "unknown_title")
        .otherwise("unknown_artist")
    )
    month_total = F.sum("plays").over(Window.partitionBy("year", "month"))
    return (
        play_counts.groupBy("year", "month", outcome.alias("outcome"))
        .agg(F.sum("plays").alias("plays"))
        .withColumn("share", F.col("plays") / month_total)
    )


def catalog_gaps(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return play statistics for each artist and title that is missing from the catalog."""
    song_stats = (
        filter_not_null(plays(events), "artist", "song")
        .groupBy("artist", "song")
        .agg(
            play_count(),
            listener_count(),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    titles = rename_to_log_columns(catalog).select("artist", "song").distinct()
    unmatched = song_stats.join(titles, ["artist", "song"], "left_anti")
    return _flag_catalog_matches(unmatched, catalog, ["artist"], "artist_known")


def _flag_catalog_matches(
    df: DataFrame, catalog: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    catalog_keys = (
        filter_not_null(rename_to_log_columns(catalog), *keys).select(*keys).distinct()
    )
    joined = lookup_join(
        df, catalog_keys.withColumn(flag_col, F.lit(True)), keys, "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def audit_fanout(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the recordings whose plays fan out to multiple fact rows, with their `surplus_rows`."""
    play_counts = (
        filter_timestamped_plays(events)
        .groupBy(*RECORDING_KEYS)
        .agg(play_count())
        .toDF(*_LOOKUP_KEY, "plays")
    )
    return (
        _find_duplicate_lookup_keys(songs, artists)
        .join(play_counts, _LOOKUP_KEY, "left")
        .fillna({"plays": 0})
        .withColumn("surplus_rows", F.col("plays") * (F.col("lookup_rows") - 1))
    )


def _find_duplicate_lookup_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Count the `lookup_rows` and `song_ids` of each duplicate key without building the lookup.

    Nearly every (title, duration) pair belongs to a single artist. Its row count per artist name
    is then `song_rows * artist_rows`, so it is joined only to names where that product exceeds 1.
    """
    track_keys = ["title", "duration"]
    song_counts = (
        filter_not_null(songs, *track_keys)
        .filter(is_non_empty("artist_id"))
        .groupBy("artist_id", "song_id", *track_keys)
        .agg(F.count("*").alias("song_rows"))
    )
    tracks = checkpoint(
        song_counts.groupBy(*track_keys).agg(
            F.sum("song_rows").alias("song_rows"),
            F.count("*").alias("song_ids"),
            F.min("artist_id").alias("artist_id"),
            (F.min("artist_id") != F.max("artist_id")).alias("contested"),
        )
    )
    name_counts = (
        filter_not_null(artists, "artist_name")
        .groupBy("artist_id", "artist_name")
        .agg(F.count("*").alias("artist_rows"))
    )
    lookup_rows = F.col("song_rows") * F.col("artist_rows")

    repeated_flags = F.when(F.col("artist_rows") > 1, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    single_artist_duplicates = (
        tracks.filter(~F.col("contested"))
        .repartition(get_shuffle_partitions(songs.sparkSession), *track_keys)
        .withColumn("repeated", F.col("song_rows") > 1)
        .join(
            name_counts.withColumn("repeated", F.explode(repeated_flags)),
            ["artist_id", "repeated"],
        )
        .select(*_LOOKUP_KEY, lookup_rows.alias("lookup_rows"), "song_ids")
    )
    multi_artist_duplicates = (
        song_counts.join(tracks.filter("contested"), track_keys, "left_semi")
        .join(name_counts, "artist_id")
        .groupBy(*_LOOKUP_KEY)
        .agg(
            F.sum(lookup_rows).alias("lookup_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .filter(F.col("lookup_rows") > 1)
    )
    return single_artist_duplicates.unionByName(multi_artist_duplicates)
