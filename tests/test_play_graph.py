"""Test block partitioning for iterative algorithms on the play graph. All data is synthetic."""

from tests.builders import create_df
from tunelake.operators import pagerank
from tunelake.operators.sizing import choose_block_count, get_shuffle_partitions
from tunelake.sources.extracts import log_events


def test_block_count_exceeds_core_count_only_to_fit_in_memory(spark, settings):
    settings({"spark.sql.shuffle.partitions": "5000"})
    num_cores = spark.sparkContext.defaultParallelism
    edge_counts = (0, num_cores * 1_000_000, num_cores * 40_000_000)
    assert [choose_block_count(spark, num_edges) for num_edges in edge_counts] == [
        1,
        num_cores,
        10 * num_cores,
    ]


def test_pagerank_partition_count_matches_edge_block_count(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes_df = create_df(spark, "node bigint", [(0,), (1,)])
    edges_df = create_df(
        spark, "source bigint, target bigint, weight bigint", [(0, 1, 1), (1, 0, 1)]
    )
    assert pagerank.pagerank(nodes_df, edges_df).rdd.getNumPartitions() == 1
    assert get_shuffle_partitions(spark) == 8
