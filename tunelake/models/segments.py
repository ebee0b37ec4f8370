"""Cluster users by the time of day at which they listen."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import utc_hour
from tunelake.sources.scratch import checkpoint
from tunelake.star.plays import filter_listener_plays

# Six-hour periods of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

_CONVERGENCE_TOLERANCE = 1e-4

Centroid = tuple[float, ...]


def listener_segments(events: DataFrame, max_iterations: int = 10_000) -> DataFrame:
    """Return each user's share of plays per day part and their k-means `segment` (0 to 3).

    Centroids start as one-hot vectors, one per day part. Unlike random initialisation, this gives
    the same segments and labels on every run. Iteration stops when the centroids converge;
    `max_iterations` is a safety limit, after which a RuntimeError is raised.
    """
    day_part_index = F.floor(utc_hour("ts") / 6)
    shares = [
        (F.count_if(day_part_index == index) / F.count("*")).alias(part)
        for index, part in enumerate(DAY_PARTS)
    ]
    plays_by_user = filter_listener_plays(events).groupBy(
        F.col("userId").alias("user_id")
    )
    profiles = checkpoint(plays_by_user.agg(*shares))

    centroids = [
        tuple(float(part == active_part) for part in DAY_PARTS)
        for active_part in DAY_PARTS
    ]
    for _ in range(max_iterations):
        previous = centroids
        centroids = _update_centroids(profiles, centroids)
        if max(map(math.dist, previous, centroids)) <= _CONVERGENCE_TOLERANCE:
            return profiles.withColumn(
                "segment", _nearest_centroid(centroids)["segment"]
            )
    raise RuntimeError(f"The segments did not settle in {max_iterations} iterations")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and index (`segment`)."""

    def squared_distance(centroid: Centroid) -> Column:
        deltas = [
            F.col(part) - value for part, value in zip(DAY_PARTS, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas).alias("distance")

    return F.least(
        *[
            F.struct(squared_distance(centroid), F.lit(index).alias("segment"))
            for index, centroid in enumerate(centroids)
        ]
    )


def _update_centroids(profiles: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Recompute each centroid as the mean of its assigned profiles.

    The first empty cluster is reseeded with the profile farthest from its nearest centroid.
    """
    assignments = profiles.withColumn("nearest", _nearest_centroid(centroids)).select(
        "nearest.*", *DAY_PARTS
    )
    means = {
        segment: tuple(mean)
        for segment, *mean in assignments.groupBy("segment").avg(*DAY_PARTS).collect()
    }
    empty_clusters = [index for index in range(len(centroids)) if index not in means]
    if means and empty_clusters:
        distance, *profile = assignments.agg(
            F.max(F.struct("distance", *DAY_PARTS))
        ).first()[0]
        if not math.isclose(distance, 0, abs_tol=1e-18):
            means[empty_clusters[0]] = tuple(profile)
    return [means.get(index, centroid) for index, centroid in enumerate(centroids)]
