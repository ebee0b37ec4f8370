"""All-pairs comparison within groups of any size, split into tasks of bounded size.

Members are rows of `group`, `node`, `copies`, `content` and `load` (the fraction of a block that
the member occupies). In a group larger than one block, members are first compared with a pivot
member. Those similar to it form the group's core and need no comparison with each other, so a large
group of near-duplicates takes linear work. All other comparisons run in tiles of two blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tunelake.llm.workspace import Spool, broadcast_if_small
from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import get_shuffle_partitions


def find_core_members(
    members: DataFrame, is_similar: Callable[[str, str], Column], spool: Spool
) -> DataFrame:
    """Return each core member's `group`, `node` and `copies`, with the group's pivot as `root`."""
    pivot_node = F.max(F.struct("copies", "node"))["node"].alias("node")
    group_stats = members.groupBy("group").agg(
        pivot_node, (F.sum("load") > 1).alias("large")
    )
    pivot_keys = broadcast_if_small(spool(group_stats.filter("large")))
    pivots = members.join(pivot_keys, ["group", "node"])
    pivots = pivots.select(
        "group", F.col("node").alias("root"), F.col("content").alias("pivot")
    )
    members_with_pivot = members.join(
        broadcast_if_small(pivots, 64 + F.octet_length("pivot")), "group"
    )
    core_members = members_with_pivot.filter(is_similar("content", "pivot"))
    return spool(core_members.select("group", "node", "copies", "root"))


def group_into_tiles(members: DataFrame, core_members: DataFrame) -> GroupedData:
    """Assign each pair of members in a group to exactly one tile, unless both are core members.

    Within a tile, compare the members flagged `in_rows` with those flagged `in_columns`. The two
    sets may be identical.
    """
    core_lookup = broadcast_if_small(core_members.select("group", "node", "root"))
    members = members.join(core_lookup, ["group", "node"], "left")
    is_core = F.isnotnull("root")
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_core, F.col("load")))).alias("outer"),
        F.ceil(F.sum(F.when(is_core, F.col("load")).otherwise(0))).alias("inner"),
    )
    n_noncore_blocks = F.col("outer")
    n_core_blocks = F.col("inner")
    other_block = F.col("other")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_core, n_noncore_blocks + F.pmod(node_hash, n_core_blocks)
    ).otherwise(F.pmod(node_hash, n_noncore_blocks))
    blocks_to_compare = F.sequence(
        F.lit(0),
        F.when(is_core, n_noncore_blocks).otherwise(n_noncore_blocks + n_core_blocks)
        - 1,
    )
    tile_key = {
        "group": F.col("group"),
        "row": F.least(block, other_block),
        "column": F.greatest(block, other_block),
    }
    side_flags = {"in_rows": block <= other_block, "in_columns": block >= other_block}
    return (
        lookup_join(members, block_counts.filter(n_noncore_blocks > 0), ["group"])
        .withColumn("other", F.explode(blocks_to_compare))
        .withColumns(tile_key | side_flags)
        .select(*tile_key, *side_flags, "node", "copies", "content")
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
    )
