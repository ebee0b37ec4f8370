"""Listener similarity based on the artists each user has played."""

from pyspark.sql import DataFrame

from tunelake.functions.text import is_non_empty
from tunelake.operators.set_similarity import find_similar_sets
from tunelake.star.plays import filter_not_null, plays


def similar_listeners(
    events: DataFrame, threshold: float = 0.5, min_artists: int = 5
) -> DataFrame:
    """Return user pairs whose artist sets have a Jaccard similarity of at least `threshold`.

    The returned values are exact, but up to about 1% of qualifying pairs may be missed.
    """
    user_artists = (
        filter_not_null(plays(events), "artist")
        .filter(is_non_empty("userId"))
        .select("userId", "artist")
    )
    pairs = find_similar_sets(
        user_artists.toDF("owner", "item").distinct(), threshold, min_artists
    )
    return pairs.toDF("user_a", "user_b", "shared_artists", "similarity")
