"""Community detection by modularity-based label propagation (Barber and Clark, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import choose_partition_count
from tunelake.sources.scratch import cached, checkpoint, spooled


def detect_communities(
    edges: DataFrame, tolerance: float = 0.01, max_passes: int = 500
) -> DataFrame:
    """Assign each `node` a `community`, given edges (`a`, `b`, `weight`) listed in one direction.

    A node joins the community with the highest modularity gain, which accounts for community size
    so hubs don't merge everything into one. Only about two thirds of the nodes may move per pass,
    which stops neighbours' labels from oscillating. The algorithm converges when at most a
    `tolerance` fraction of nodes would change community. Integer weights make the result
    deterministic. `max_passes` is a safety limit, after which a RuntimeError is raised.
    """
    edges = checkpoint(edges.select("a", "b", "weight"))
    adjacency = edges.union(edges.select("b", "a", "weight")).toDF(
        "node", "neighbour", "weight"
    )
    degrees = spooled(adjacency.groupBy("node").agg(F.sum("weight").alias("degree")))
    num_nodes, total_degree = degrees.agg(F.count("*"), F.sum("degree")).first()
    # Zero-weight self-loops ensure each node's current community is a candidate.
    self_loops = degrees.select("node", "node", F.lit(0))
    # Range partitioning co-locates a node's edges for partial aggregation but can still split hubs.
    num_partitions = choose_partition_count(edges.sparkSession, 2 * edges.count())
    adjacency = (
        adjacency.union(self_loops)
        .join(degrees, "node")
        .repartitionByRange(num_partitions, "node", "neighbour")
    )

    assignments = degrees.withColumn("community", F.col("node"))
    with cached(adjacency):
        for seed in range(max_passes):
            best_communities = spooled(
                _find_best_communities(adjacency, assignments, total_degree)
            )
            can_move = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(3)) > 0
            community = F.when(can_move, F.col("best")).otherwise(F.col("community"))
            assignments = best_communities.select(
                "node", "degree", community.alias("community")
            )
            if (
                best_communities.filter(F.col("best") != F.col("community")).count()
                <= tolerance * num_nodes
            ):
                return assignments.drop("degree")
    raise RuntimeError(f"The communities did not settle in {max_passes} passes")


def _find_best_communities(
    adjacency: DataFrame, assignments: DataFrame, total_degree: float
) -> DataFrame:
    """Find each node's `best` community by modularity gain, among its own and its neighbours'."""
    labels = assignments.withColumnsRenamed(
        {"node": "neighbour", "community": "option"}
    )
    volumes = labels.groupBy("option").agg(F.sum("degree").alias("volume"))
    is_self_loop = F.col("node") == F.col("neighbour")
    candidates = (
        adjacency.join(labels.drop("degree"), "neighbour")
        .groupBy("node", "degree", "option")
        .agg(F.sum("weight").alias("weight"), F.bool_or(is_self_loop).alias("stays"))
    )
    is_current = F.col("stays")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (volume_without_node / total_degree)
    return (
        lookup_join(candidates, volumes, ["option"])
        .groupBy("node", "degree")
        .agg(
            F.max(F.when(is_current, F.col("option"))).alias("community"),
            F.max(F.struct(gain, is_current, "option"))["option"].alias("best"),
        )
    )
