"""Entry points that run the discovery jobs on a directory of feed extracts."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.discovery import artists, listeners
from tunelake.sources.extracts import log_events, song_records


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar artists for each artist."""
    return artists.related_artists(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each played artist to a genre-like community."""
    return artists.artist_communities(
        log_events(spark, data_dir), song_records(spark, data_dir)
    )


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose artist sets have a Jaccard similarity of at least 0.5."""
    return listeners.similar_listeners(log_events(spark, data_dir))
