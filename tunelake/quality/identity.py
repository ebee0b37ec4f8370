"""Entity resolution: find the artist ids that refer to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import is_non_empty
from tunelake.operators.components import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import checkpoint


def artist_clusters(catalog: DataFrame) -> DataFrame:
    """Cluster the artist ids that share a name, directly or transitively.

    Names are lowercased and trimmed before comparison. `cluster_id` is the cluster's smallest id.
    Each id links only to the smallest id with the same name, so a common name adds one edge per id.
    """
    artist_names = checkpoint(
        catalog.filter(is_non_empty("artist_id"))
        .select("artist_id", F.trim(F.lower("artist_name")).alias("name"))
        .distinct()
    )
    min_ids = (
        artist_names.filter(is_non_empty("name"))
        .groupBy("name")
        .agg(F.min("artist_id").alias("b"))
    )
    edges = lookup_join(artist_names, min_ids, ["name"]).select(
        F.col("artist_id").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    members = checkpoint(
        artist_names.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .select("artist_id", F.coalesce("component", "artist_id").alias("component"))
    )
    clusters = members.groupBy("component").agg(
        F.min("artist_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
