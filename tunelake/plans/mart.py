"""A denormalized table of plays that analysts can query without joins or the risk of fan-out."""

from pyspark.sql import DataFrame

from tunelake.operators.joins import lookup_join
from tunelake.operators.ordering import deduplicate_by_key
from tunelake.operators.sizing import bounded_writes
from tunelake.schemas import DOUBLE, INT, LONG, TEXT, record
from tunelake.sources.files import join_path
from tunelake.sources.lake import Lake
from tunelake.sources.layout import as_computed
from tunelake.sources.table import Table
from tunelake.star.tables import StarSchema, read_star_schema

LISTENING_MART_SCHEMA = record(
    ts=LONG,
    hour=INT,
    day_of_week=INT,
    user_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    level=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    release_year=LONG,
    artist_id=TEXT,
    artist_name=TEXT,
    artist_location=TEXT,
)


def mart_table(lake: Lake) -> Table:
    """Return the listening mart table, which is stored alongside the star schema tables."""
    path = join_path(lake.root, "listening_mart")
    return Table(lake.spark, path, LISTENING_MART_SCHEMA, (), as_computed)


def publish_mart(lake: Lake) -> None:
    """Rebuild the listening mart from the five stored star schema tables."""
    star = read_star_schema(lake)
    with bounded_writes(star.songplays):
        mart_table(lake).overwrite(denormalize_plays(star))


def denormalize_plays(star: StarSchema) -> DataFrame:
    """Join songplays to its dimensions, returning exactly one row per fact row.

    Songs, users and artists are deduplicated by id, keeping the smallest row.
    """
    songs = star.songs.withColumnRenamed("year", "release_year")
    # Join the dimensions most likely to need a shuffle first, while the rows are still narrow.
    dimensions_by_key = {
        "song_id": songs.select("song_id", "title", "duration", "release_year"),
        "user_id": star.users.select("user_id", "first_name", "last_name", "gender"),
        "artist_id": star.artists.select("artist_id", "artist_name", "artist_location"),
    }
    plays = star.songplays.select("ts", "level", *dimensions_by_key)
    plays = plays.join(star.time.select("ts", "hour", "day_of_week"), "ts", "left")
    for join_key, dimension in dimensions_by_key.items():
        plays = lookup_join(
            plays, deduplicate_by_key(dimension, join_key), [join_key], "left"
        )
    return plays.select(*LISTENING_MART_SCHEMA.names)
