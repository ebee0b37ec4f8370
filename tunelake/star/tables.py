"""Bundle the five star schema tables for cross-table operations."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tunelake.sources.lake import Lake
from tunelake.star import dimensions, facts


class StarSchema(NamedTuple):
    songs: DataFrame
    artists: DataFrame
    users: DataFrame
    time: DataFrame
    songplays: DataFrame


def build_star_schema(catalog: DataFrame, events: DataFrame) -> StarSchema:
    """Build the star schema tables from the catalog and log events without persisting them."""
    songs = dimensions.songs(catalog)
    artists = dimensions.artists(catalog)
    songplays = facts.songplays(events, songs, artists)
    return StarSchema(
        songs, artists, dimensions.users(events), dimensions.time(events), songplays
    )


def read_star_schema(lake: Lake) -> StarSchema:
    """Read the star schema tables from the lake."""
    return StarSchema(*(table.read() for table in lake.tables))
