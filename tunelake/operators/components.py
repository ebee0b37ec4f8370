"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`, given edges (`a`, `b`).

    Nodes with only self-loops are omitted. Each pass merges every node into the lowest-hash node
    among itself and its neighbours, shrinking the graph by a constant factor. Even a long chain
    takes a logarithmic number of progressively cheaper passes, and no task has to hold an entire
    component or neighbourhood.
    """
    mappings = []
    edges = checkpoint(_simplify_edges(edges))
    for seed in count():
        targets = checkpoint(_find_merge_targets(edges, seed))
        mappings.append(targets)
        edges = checkpoint(
            _simplify_edges(_relabel(_relabel(edges, "a", targets), "b", targets))
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        previous_mapping = mappings.pop().withColumnsRenamed(
            {"node": "member", "component": "target"}
        )
        components = _relabel(previous_mapping, "target", components).toDF(
            "node", "component"
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), column), F.col(column).alias("node"))
        for column in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("smaller"),
        )
        .groupBy("node")
        .agg(F.min("smaller")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their merge targets, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, mapping.withColumnRenamed("node", column), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("component", column)).drop("component")
