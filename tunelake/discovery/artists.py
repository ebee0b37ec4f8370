"""Artist similarity and community detection based on session co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.baskets import frequent_pairs
from tunelake.operators.communities import detect_communities
from tunelake.operators.joins import lookup_join
from tunelake.operators.ordering import top_k_per_group
from tunelake.sources.scratch import checkpoint
from tunelake.star.matching import with_artist_ids
from tunelake.star.sessions import SESSION, session_plays


def related_artists(
    events: DataFrame, catalog: DataFrame, places: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return each artist's top related artists, ranked by Jaccard `similarity` of sessions."""
    session_artists = _session_artists(events, catalog)
    pairs = frequent_pairs(session_artists, min_sessions)
    session_counts = _count_sessions_per_artist(session_artists)
    for side in "ab":
        pairs = lookup_join(
            pairs, session_counts.toDF(side, f"{side}_sessions"), [side]
        )
    union_size = F.col("a_sessions") + F.col("b_sessions") - F.col("support")
    directed_pairs = [
        F.struct(F.col(src).alias("artist_id"), F.col(dst).alias("related_artist_id"))
        for src, dst in ("ab", "ba")
    ]
    scored_pairs = pairs.select(
        F.inline(F.array(*directed_pairs)),
        F.col("support").alias("shared_sessions"),
        (F.col("support") / union_size).alias("similarity"),
    )
    top_pairs = top_k_per_group(
        scored_pairs, ["artist_id"], [F.desc("similarity"), "related_artist_id"], places
    )
    return top_pairs.select(
        "artist_id", "rank", "related_artist_id", "shared_sessions", "similarity"
    )


def artist_communities(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Detect genre-like communities in the session co-occurrence graph of artists.

    Returns one row per played artist. `community_id` is the ID of the member with the most
    `sessions`, with ties broken by smallest ID. An artist who shares fewer than two sessions with
    each other artist forms a singleton community.
    """
    session_artists = _session_artists(events, catalog)
    edges = frequent_pairs(session_artists, min_support=2).withColumnRenamed(
        "support", "weight"
    )
    members = checkpoint(
        _count_sessions_per_artist(session_artists)
        .join(
            detect_communities(edges).withColumnRenamed("node", "artist_id"),
            "artist_id",
            "left",
        )
        .withColumn("community", F.coalesce("community", "artist_id"))
    )
    representative_id = F.min(F.struct(-F.col("sessions"), "artist_id"))["artist_id"]
    communities = members.groupBy("community").agg(
        representative_id.alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(members, communities, ["community"]).select(
        "artist_id", "community_id", "community_size", "sessions"
    )


def _session_artists(events: DataFrame, catalog: DataFrame) -> DataFrame:
    matched_plays = with_artist_ids(session_plays(events), catalog)
    session_artists = matched_plays.select(
        F.struct(*SESSION).alias("basket"), F.col("artist_id").alias("item")
    )
    return checkpoint(session_artists.distinct())


def _count_sessions_per_artist(session_artists: DataFrame) -> DataFrame:
    return session_artists.groupBy(F.col("item").alias("artist_id")).agg(
        F.count("*").alias("sessions")
    )
