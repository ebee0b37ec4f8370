"""The songplays fact table, built by joining plays to the dimensions or directly to the catalog.

Unmatched plays are dropped. A play with several matches yields several rows, possibly duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import ms_to_timestamp, year_month
from tunelake.functions.digest import row_digest
from tunelake.operators.copies import number_copies
from tunelake.sources.scratch import spooled
from tunelake.star.matching import (
    RECORDING_KEYS,
    prepare_catalog_for_join,
    match_dimensions,
)
from tunelake.star.plays import plays, filter_timestamped_plays

# The log fields used as fact columns or join keys.
PLAY_FIELDS = [
    "ts",
    "userId",
    "level",
    "sessionId",
    "location",
    "userAgent",
    *RECORDING_KEYS,
]


def songplays(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the fact table: one row per timestamped play, matching song row and artist row."""
    return fact_rows(
        match_dimensions(
            filter_timestamped_plays(events).select(*PLAY_FIELDS), songs, artists
        )
    )


def fact_rows(matched_plays: DataFrame) -> DataFrame:
    """Project plays with catalog ids onto the fact table schema."""
    return matched_plays.select("ts", *year_month("ts"), *_play_detail_columns())


def build_songplays_without_fanout(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build a fact table for counting: one row per matched play, using its smallest id pair.

    The ids are resolved once per recording before the join to plays, so that join never fans out.
    """
    plays_df = filter_timestamped_plays(events).select(*PLAY_FIELDS)
    artist_names_df = artists.select("artist_id", "artist_name").distinct()
    id_lookup_df = (
        match_dimensions(
            plays_df.select(*RECORDING_KEYS).distinct(),
            songs.distinct(),
            artist_names_df,
        )
        .groupBy(*RECORDING_KEYS)
        .agg(F.min(F.struct("song_id", "artist_id")).alias("ids"))
    )
    return fact_rows(
        plays_df.join(
            spooled(id_lookup_df.select(*RECORDING_KEYS, "ids.*")), RECORDING_KEYS
        )
    )


def direct_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per play and matching catalog record, even with null ids or timestamps."""
    return direct_rows(
        plays(events).join(prepare_catalog_for_join(catalog), RECORDING_KEYS)
    )


def direct_rows(matched_plays: DataFrame) -> DataFrame:
    """Project plays with catalog ids to fact rows, with `start_time` replacing `ts`, year, month."""
    return matched_plays.select(
        ms_to_timestamp("ts").alias("start_time"), *_play_detail_columns()
    )


def with_songplay_id(fact_df: DataFrame) -> DataFrame:
    """Prepend a unique surrogate key, `songplay_id`: the row's hash and its index among duplicates.

    The ids depend only on the row contents, so they are stable across reruns and repartitioning.
    """
    songplay_id = F.concat_ws(
        "-", row_digest(fact_df.schema), F.col("copy").cast("string")
    )
    return number_copies(fact_df).select(
        songplay_id.alias("songplay_id"), *fact_df.columns
    )


def _play_detail_columns() -> list[Column]:
    return [
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]
