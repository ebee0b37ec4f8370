"""Weighted PageRank with a proven bound on every node's relative error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import choose_block_count, session_settings
from tunelake.sources.scratch import cached, checkpoint

_STEPS_PER_CHECKPOINT = 5

# A node is a hub if its out-degree exceeds this fraction of the average edge count per task.
# Its edges are then spread across partitions to avoid skew.
_HUB_TASK_SHARE = 1.0


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges (`source`, `target`, `weight`).

    Dangling nodes teleport uniformly to all nodes. The scores are then proportional to the solution
    of visits = 1 + damping * inflow(visits), which needs no global sum per iteration. If an
    iteration changes no node by more than e, every node's relative error is at most e.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("The damping must lie in [0, 1) and the tolerance be positive")
    source_stats = checkpoint(
        edges.groupBy("source").agg(
            F.sum("weight").alias("total"), F.count("*").alias("degree")
        )
    )
    max_degree, edge_count = (
        source_stats.agg(F.max("degree"), F.sum("degree")).fillna(0).first()
    )
    num_partitions = choose_block_count(nodes.sparkSession, edge_count + nodes.count())
    has_hub = max_degree > _HUB_TASK_SHARE * edge_count / num_partitions
    partition_cols = ["node", "target"] if has_hub else ["node"]
    transitions = _build_transitions(nodes, edges, source_stats, damping).repartition(
        num_partitions, *partition_cols
    )
    # Keep the sums co-partitioned with the edges to avoid a second shuffle per iteration.
    copartition_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(nodes.sparkSession, copartition_conf), cached(transitions):
        visits = nodes.select("node", F.lit(1 / (1 - damping)).alias("visits"))
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                visits = _run_iteration(transitions, visits, has_hub)
            visits = checkpoint(visits)
            total_visits, min_change, max_change, mean_change = visits.agg(
                F.sum("visits"), F.min("change"), F.max("change"), F.avg("change")
            ).first()
            if total_visits is None or _is_within_tolerance(
                tolerance, min_change, max_change
            ):
                return visits.select(
                    "node", (F.col("visits") / total_visits).alias("score")
                )
            # The error in the total decays slowest, so correct it by rescaling with the mean change.
            visits = visits.select(
                "node", (F.col("visits") / (1 - mean_change)).alias("visits")
            )


def _is_within_tolerance(
    tolerance: float, min_change: float, max_change: float
) -> bool:
    """Check that the error bound holds even if a node and the total err in opposite directions."""
    max_overestimate = max(-min_change, 0)
    max_underestimate = max(max_change, 0)
    return max_overestimate + max_underestimate <= tolerance * (1 - max_underestimate)


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, source_stats: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability of each edge as `share`.

    Every node also gets a self-loop with a null share, which keeps it in the result and carries its
    previous value, so that an iteration is a single join and aggregation.
    """
    transitions = lookup_join(edges, source_stats, ["source"]).select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    self_loops = nodes.select("node", F.col("node").alias("target"))
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _run_iteration(
    transitions: DataFrame, visits: DataFrame, has_hub: bool
) -> DataFrame:
    """Run one PageRank iteration. Without a hub, only the sums are shuffled, not the edges."""
    visits = visits.hint("shuffle_hash")
    joined = (
        lookup_join(transitions, visits, ["node"])
        if has_hub
        else transitions.join(visits, "node")
    )
    new_visits = 1 + F.coalesce(F.sum(F.col("visits") * F.col("share")), F.lit(0.0))
    previous_visits = F.max(F.when(F.col("share").isNull(), F.col("visits")))
    return joined.groupBy(F.col("target").alias("node")).agg(
        new_visits.alias("visits"), (new_visits - previous_visits).alias("change")
    )
