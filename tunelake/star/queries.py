"""Build the star schema tables from a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources.extracts import read_all_log_events, log_events, song_records
from tunelake.star import dimensions, facts, history, matching, plays


def song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song play events."""
    return plays.plays(log_events(spark, data_dir))


def plays_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all timestamped plays with their year and month."""
    return plays.plays_with_month(log_events(spark, data_dir))


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with epoch seconds and a formatted UTC datetime."""
    return plays.with_event_time(log_events(spark, data_dir))


def songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension."""
    return dimensions.songs(song_records(spark, data_dir))


def artists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return dimensions.artists(song_records(spark, data_dir))


def artists_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension with the data dictionary's column names."""
    return dimensions.to_data_dictionary_names(artists_table(spark, data_dir))


def artists_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension, deduplicated to one row per `artist_id`."""
    return dimensions.canonical_artists(song_records(spark, data_dir))


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension."""
    return dimensions.users(log_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription level history (SCD Type 2), including late-arriving events."""
    return history.level_history(read_all_log_events(spark, data_dir))


def time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension."""
    return dimensions.time(log_events(spark, data_dir))


def time_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension per the data dictionary, using only fact table timestamps."""
    return dimensions.to_data_dictionary_names(
        dimensions.build_time_dimension(songplays_table(spark, data_dir))
    )


def artist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each song to every name variant of its artist."""
    return matching.artist_songs(
        songs_table(spark, data_dir), artists_table(spark, data_dir)
    )


def songplays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table."""
    songs = songs_table(spark, data_dir)
    artists = artists_table(spark, data_dir)
    return facts.songplays(log_events(spark, data_dir), songs, artists)


def build_deduplicated_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with exactly one row per matched play."""
    songs = songs_table(spark, data_dir)
    artists = artists_table(spark, data_dir)
    return facts.build_songplays_without_fanout(
        log_events(spark, data_dir), songs, artists
    )


def build_songplays_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays directly to catalog records."""
    return facts.direct_songplays(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def songplays_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directly matched plays with a stable surrogate key."""
    return facts.with_songplay_id(build_songplays_direct(spark, data_dir))


def build_time_from_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar attributes of every directly matched play."""
    return dimensions.build_time_per_play(build_songplays_direct(spark, data_dir))
