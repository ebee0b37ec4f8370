"""Jaccard similarity self-join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical word shingle sets are collapsed into one node.
2. Each run buckets the nodes recursively. Every bucket samples about 1 / threshold MinHash
   positions, and nodes with the same value at a sampled position form a child bucket.
3. Buckets that are small or at the maximum depth are compared by brute force on 8-bit MinHash
   sketches. Runs are repeated until a pair at the threshold reaches the target recall.
4. Candidates connected by their sketches are verified exactly against their full shingle sets.

Both comparisons work on tiles of bounded size and return a row per node, never one per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import flatten_bytes, lengths_to_offsets, split_batches
from tunelake.llm.identity import (
    DOCUMENT_KEY,
    select_with_document_key,
    document_join_condition,
    exclude_documents,
)
from tunelake.llm.shingles import (
    NUM_MINHASHES,
    union_components,
    intersection_sizes,
    minhash_signature,
    shingle_sets,
    jaccard_similarities,
    sketch_components,
)
from tunelake.llm.tiles import find_core_members, group_into_tiles
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.operators.components import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled

_DOCUMENTS_PER_TASK = 10_000
_EDGES_PER_TASK = 500_000
_SHINGLES_PER_BLOCK = 1 << 19
_TEXT_BYTES_PER_STEP = 1 << 20


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and partitioning settings for the self-join.

    `recall` applies to a pair exactly at the `threshold`; more similar pairs have higher recall.
    `bucket_limit` and `block_size` affect only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    bucket_limit: int = 256
    block_size: int = 512

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "The threshold must be from 0.1 to 1 and the recall up to 0.99999"
            )

    @property
    def min_equal(self) -> int:
        """Minimum matching sketch positions. Uses a quarter of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 4)
        )

    def depth(self, num_nodes: int) -> int:
        """Return the depth that yields small buckets even if all pairs have a similarity of 1/4."""
        return max(2, math.ceil(math.log(1 + num_nodes / self.bucket_limit, 4)))

    def runs(self, depth: int) -> int:
        """Return the fewest runs that meet the target recall even if every path reaches `depth`."""
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        miss_prob = np.zeros_like(match_rate)
        for _ in range(depth):
            branch_miss = 1 - match_rate * (1 - miss_prob)
            miss_prob = branch_miss**min_branches * (
                1 - extra_prob + extra_prob * branch_miss
            )
        pmf, miss_prob = (
            self._agreement_odds()[self.min_equal :],
            miss_prob[self.min_equal :],
        )
        return next(
            runs for runs in count(1) if pmf @ (1 - miss_prob**runs) >= self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for a pair at the threshold."""
        n, p = NUM_MINHASHES, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


DEFAULT_JOIN = JoinSettings()


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN, count_links: bool = True
) -> DataFrame:
    """Cluster documents into near-duplicate classes by Jaccard similarity.

    Returns `doc_id`, `text_hash`, `class_id`, `n_links` and `is_first` for every input row.

    Two rows are linked if the similarity of their shingle sets meets the threshold, with no false
    positives. `n_links` counts a row's links, including those to its duplicates. A class is a
    connected component, identified by the ID of its first document: the smallest ID, nulls last,
    with ties broken by `text_hash`. If `count_links` is false, `n_links` is null and the same
    classes are computed more cheaply.

    Full texts are split on ASCII whitespace, with A-Z lowercased. Null and empty texts are
    duplicates of each other, as are repeated rows. Empty input returns no rows, and other columns
    are ignored.
    """
    with workspace(docs.sparkSession) as base_spool:
        sketched = base_spool(
            _sketch_documents(select_with_document_key(docs), settings.shingle_words)
        )
        # Cap the partition count: each of the join's many stages would pay for empty tasks.
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, sketched.count() // _DOCUMENTS_PER_TASK)

        def spool(df: DataFrame) -> DataFrame:
            return base_spool(df.coalesce(num_partitions))

        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY
        ).alias("first")
        canonical = F.min(F.struct(sort_key, "node", "size", "tokens", "sketch")).alias(
            "leader"
        )
        distinct_sets = sketched.groupBy("digest").agg(
            canonical, F.count("*").alias("copies")
        )
        nodes = spool(distinct_sets.select("digest", "copies", "leader.*"))

        buckets = _assign_leaf_buckets(nodes.filter(F.col("size") > 0), settings, spool)
        candidates = _merge_tile_components(
            _compare_sketches(buckets, nodes, settings, spool), spool
        )
        texts = _attach_texts(candidates, nodes, docs, settings, spool)
        verified = _compare_sets(texts, settings, count_links, spool)
        linked = _merge_tile_components(verified, spool, F.sum("links").alias("links"))

        members = spool(linked.join(nodes.select("node", "first"), "node"))
        representatives = members.groupBy("group").agg(
            F.min("first").alias("class_first")
        )
        node_classes = lookup_join(members.drop("first"), representatives, ["group"])
        n_links = F.when(
            F.lit(count_links), F.zeroifnull("links") + F.col("copies") - 1
        )
        set_classes = nodes.join(node_classes, "node", "left").select(
            "digest",
            F.coalesce("class_first", "first").alias("class"),
            n_links.alias("n_links"),
        )
        result = lookup_join(
            sketched.select(*DOCUMENT_KEY, "digest"), set_classes, ["digest"]
        )
        class_id = F.col("class.doc_id").alias("class_id")
        is_first = (F.col("class") == sort_key).alias("is_first")
        return spooled(
            result.select(*DOCUMENT_KEY, class_id, "n_links", is_first).coalesce(
                num_partitions
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN
) -> DataFrame:
    """Keep one row for the first document of each near-duplicate class, preserving all columns."""
    classes = jaccard_classes(docs, settings, count_links=False)
    row_counts = spooled(classes.groupBy(*DOCUMENT_KEY, "is_first").count())
    unique_rows = exclude_documents(
        docs, row_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    duplicate_keys = row_counts.filter(F.col("is_first") & (F.col("count") > 1))
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = docs.join(
        broadcast_if_small(duplicate_keys),
        document_join_condition(docs, duplicate_keys),
        "left_semi",
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def _sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace each text with its shingle set's `digest`, `size`, MinHash `tokens` and `sketch`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            sets = list(shingle_sets(batch["text"], shingle_words))
            signatures = [minhash_signature(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "size": [len(shingles) for shingles in sets],
                    "tokens": [signature.tobytes() for signature in signatures],
                    "sketch": [
                        signature.astype(np.uint8).tobytes() for signature in signatures
                    ],
                }
            )

    schema = "doc_id long, text_hash long, digest binary, size long, tokens binary, sketch binary"
    return docs.mapInArrow(sketch_batches, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _assign_leaf_buckets(
    nodes: DataFrame, settings: JoinSettings, spool: Spool
) -> DataFrame:
    """Assign each `node` to its leaf buckets (`group`), excluding singleton buckets.

    All runs are processed together, one tree level per pass.
    """
    nodes, depth = nodes.select("node", "tokens"), settings.depth(nodes.count())
    uniform_draw = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    branches = F.sequence(F.lit(1), F.floor(1 / settings.threshold + uniform_draw))
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(NUM_MINHASHES)).cast("int")
    child_path = F.xxhash64(
        "path", "branch", F.substring("tokens", 4 * position + 1, F.lit(4))
    )

    run_ids = F.sequence(F.lit(1), F.lit(settings.runs(depth)))
    frontier = nodes.withColumn("path", F.explode(run_ids))
    leaves = []
    for current_depth in range(1, depth + 1):
        branched = frontier.withColumn("branch", F.explode(branches))
        children = branched.select("node", child_path.alias("path"))
        sizes = children.groupBy("path").count().filter(F.col("count") > 1)
        is_leaf = (F.col("count") <= settings.bucket_limit) | F.lit(
            current_depth == depth
        )
        level = spool(
            lookup_join(children, sizes.select("path", is_leaf.alias("ends")), ["path"])
        )
        leaves.append(level.filter("ends").select("node", F.col("path").alias("group")))
        oversized = level.filter(~F.col("ends"))
        if oversized.isEmpty():
            break
        frontier = nodes.join(broadcast_if_small(oversized), "node")
    return reduce(DataFrame.union, leaves)


def _compare_sketches(
    buckets: DataFrame, nodes: DataFrame, settings: JoinSettings, spool: Spool
) -> DataFrame:
    """Return each `node` with a sketch match in a core or tile, and its local component `root`."""
    min_equal = settings.min_equal

    def to_matrix(sketches: pa.Array) -> np.ndarray:
        return flatten_bytes(sketches)[0].reshape(-1, NUM_MINHASHES)

    @F.arrow_udf("boolean")
    def is_similar(sketches: pa.Array, pivots: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(sketches) == to_matrix(pivots)).sum(axis=1) >= min_equal
        )

    def compare_all_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sketches = batch["tile"].flatten().flatten()
            offsets = lengths_to_offsets(batch["tile"].value_lengths().to_numpy())
            roots = sketch_components(to_matrix(sketches), offsets, min_equal)
            components = pa.record_batch({"node": ids, "root": ids.take(roots)})
            yield components.filter(np.bincount(roots)[roots] > 1)

    sketched = nodes.select("node", "copies", F.col("sketch").alias("content"))
    load = F.lit(1 / settings.block_size)
    members = spool(buckets.join(sketched, "node")).withColumn("load", load)
    core_members = find_core_members(members, is_similar, spool)
    tile = F.sort_array(F.collect_list(F.struct("node", "content"))).alias("tile")
    tiles = group_into_tiles(members, core_members).agg(tile).select("tile")
    tile_components = tiles.mapInArrow(compare_all_pairs, "node long, root long")
    return tile_components.union(core_members.select("node", "root"))


def _attach_texts(
    candidates: DataFrame,
    nodes: DataFrame,
    docs: DataFrame,
    settings: JoinSettings,
    spool: Spool,
) -> DataFrame:
    """Build group member rows by joining each candidate node to its first document's text."""
    candidate_keys = spool(
        candidates.join(nodes.select("node", "copies", "size", "first.*"), "node")
    )
    load = F.greatest(
        F.lit(1 / settings.block_size), F.col("size") / _SHINGLES_PER_BLOCK
    )
    docs = docs.select("doc_id", "text")
    return spool(
        docs.join(
            broadcast_if_small(candidate_keys, 128),
            document_join_condition(docs, candidate_keys),
        )
        .select(
            "group",
            "node",
            "copies",
            F.col("text").alias("content"),
            load.alias("load"),
        )
        .dropDuplicates(["node"])
    )


def _compare_sets(
    members: DataFrame, settings: JoinSettings, count_links: bool, spool: Spool
) -> DataFrame:
    """Return each `node` with a verified link in a core or tile, and its local `links` and `root`.

    Jaccard distance is a metric, so nodes within half the maximum distance of a pivot form a
    clique. To share a class, they only need to be linked to the pivot.
    """
    threshold = settings.threshold
    shingle_words = settings.shingle_words
    pivot_threshold = (1 + threshold) / 2 if count_links else threshold

    @F.arrow_udf("boolean")
    def is_similar(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        return pa.array(
            jaccard_similarities(texts, pivots, shingle_words) >= pivot_threshold
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        sets = list(shingle_sets(tile["content"].combine_chunks(), shingle_words))
        rows = np.flatnonzero(tile["in_rows"])
        columns = np.flatnonzero(tile["in_columns"])
        overlap = intersection_sizes(sets, rows, columns)
        sizes = np.array(list(map(len, sets)))
        adjacency = (
            overlap / (sizes[rows, None] + sizes[columns] - overlap) >= threshold
        )
        src, dst = np.nonzero(
            np.triu(adjacency, 1) if np.array_equal(rows, columns) else adjacency
        )
        src, dst = rows[src], columns[dst]
        links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        roots = ids[union_components(np.arange(len(ids)), src, dst)]
        components = pa.table(
            {"node": ids, "root": roots, "links": links.astype(np.int64)}
        )
        return components.filter(links > 0)

    core_members = find_core_members(members, is_similar, spool)
    core_sizes = core_members.groupBy("group").agg(F.sum("copies").alias("total"))
    cliques = lookup_join(core_members, core_sizes, ["group"])
    verified = group_into_tiles(members, core_members).applyInArrow(
        verify_tile, "node long, root long, links long"
    )
    return verified.union(
        cliques.select("node", "root", F.col("total") - F.col("copies"))
    )


def _merge_tile_components(
    components: DataFrame, spool: Spool, *agg_exprs: Column
) -> DataFrame:
    """Merge components across tiles into one row per `node`, with its `group` and aggregates."""
    nodes = spool(
        components.groupBy("node").agg(F.collect_set("root").alias("roots"), *agg_exprs)
    )
    nodes = nodes.withColumn("a", F.array_min("roots"))
    root_edges = nodes.select("a", F.explode("roots").alias("b")).filter(
        F.col("a") != F.col("b")
    )
    merged = spool(
        _connected_components(spool(root_edges)).withColumnRenamed("node", "a")
    )
    labelled = nodes.join(broadcast_if_small(merged), "a", "left")
    group = F.coalesce("component", "a")
    return labelled.withColumn("group", group).drop("roots", "a", "component")


def _connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, using a single task if the edge count is small."""
    if edges.count() > _EDGES_PER_TASK:
        return connected_components(edges)

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.array([batch["a"], batch["b"]]) for batch in batches]
        if pairs:
            ids, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
            roots = union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))
            yield pa.record_batch({"node": ids, "component": ids[roots]})

    return edges.coalesce(1).mapInArrow(label_components, "node long, component long")
