"""The four dimension tables.

Their ids are not unique. Only exact duplicate rows are removed, so a user seen on two tiers has two
rows, as does an artist with two locations. Empty ids are kept; only null ids are filtered out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake import schemas
from tunelake.functions.clock import calendar_units, format_utc
from tunelake.star.plays import filter_not_null, plays, filter_timestamped_plays

# Maps the user fields in the log to their column names in the user dimension.
USER_FIELDS = {
    "userId": "user_id",
    "firstName": "first_name",
    "lastName": "last_name",
    "gender": "gender",
    "level": "level",
}

# Maps stored column names to their names in the published data dictionary, where they differ.
DATA_DICTIONARY_NAMES = {
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
    "day_of_week": "weekday",
}


def songs(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog record with a song id, keeping duplicates. Year 0 is unknown."""
    return filter_not_null(catalog, "song_id").select(*schemas.SONGS_SCHEMA.names)


def artists(catalog: DataFrame) -> DataFrame:
    """Return the distinct artist records in the catalog."""
    return (
        filter_not_null(catalog, "artist_id")
        .select(*schemas.ARTISTS_SCHEMA.names)
        .distinct()
    )


def users(events: DataFrame) -> DataFrame:
    """Return the distinct user profiles across all plays, including unmatched plays."""
    profiles_df = filter_not_null(plays(events), "userId").select(*USER_FIELDS)
    return profiles_df.withColumnsRenamed(USER_FIELDS).distinct()


def time(events: DataFrame) -> DataFrame:
    """Return one row per distinct play timestamp in milliseconds, including unmatched plays."""
    return build_time_dimension(filter_timestamped_plays(events))


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Build the time dimension from `ts`. `start_time` has second precision and is not unique."""
    timestamps_df = df.select("ts").distinct()
    return timestamps_df.select(
        "ts", format_utc("ts").alias("start_time"), *calendar_units("ts")
    )


def build_time_per_play(direct_songplays: DataFrame) -> DataFrame:
    """Extract date and time parts from each row's `start_time` timestamp, keeping duplicates."""
    return direct_songplays.select(
        "start_time", *calendar_units(F.unix_millis("start_time"))
    )


def to_data_dictionary_names(dimension_df: DataFrame) -> DataFrame:
    """Rename a dimension's columns to match the data dictionary."""
    return dimension_df.withColumnsRenamed(DATA_DICTIONARY_NAMES)


def canonical_artists(catalog: DataFrame) -> DataFrame:
    """Deduplicate artists to one row per id, to avoid join fan-out.

    Selects the most frequent variant, breaking ties by ascending field values with nulls last.
    `variants` counts the id's distinct variants and `records` counts its catalog records.
    """
    fields = schemas.ARTISTS_SCHEMA.names[1:]
    sort_keys = [(-F.col("count")).alias("rarity")]
    for field in fields:
        sort_keys += [F.col(field).isNull().alias(f"no_{field}"), F.col(field)]
    return (
        filter_not_null(catalog, "artist_id")
        .groupBy("artist_id", *fields)
        .count()
        .groupBy("artist_id")
        .agg(
            F.min(F.struct(*sort_keys)).alias("best"),
            F.count("*").alias("variants"),
            F.sum("count").alias("records"),
        )
        .select(
            "artist_id", *[f"best.{field}" for field in fields], "variants", "records"
        )
    )
