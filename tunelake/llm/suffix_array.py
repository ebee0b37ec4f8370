"""Distributed suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

Strings are stored as rows of (`node`, `position`, `symbol`); a gap in a node's positions ends a
string. The triples at two of every three positions (the sample) are sorted and given lexicographic
names, the strings of names are sorted recursively, and the non-sample suffixes are merged in. Every
step is a distributed range sort or a window function within one `node`. Ties are broken by position.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.workspace import Spool
from tunelake.operators.ordering import with_next_value
from tunelake.operators.sizing import get_shuffle_partitions

_SUFFIX_KEY = ["node", "position"]
_TRIPLE_COLUMNS = ["a", "b", "c"]
_END_SENTINEL = -(2**63)

# The merge sorts the non-sample suffixes once with each half of the sample, giving four kinds of
# rows: non-sample and sample suffixes in the residue 1 half, then the same in the residue 2 half.
# Each preceding row of kind j increments the rank of a row of kind i if _RANK_INCREMENTS[i][j] is 1.
_RANK_INCREMENTS = np.array([[1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 0]])


def sort_suffixes(symbols_df: DataFrame, depth: int, spool: Spool) -> DataFrame:
    """Add each suffix's `rank`, ordered by its first `depth` symbols. Tie order is unspecified.

    Recursion stops when all lexicographic names are unique or each name covers `depth` symbols.
    """
    return _with_ranks(symbols_df, _rank_contributions(symbols_df, 1, depth, spool))


def adjacent_lcp(symbols_df: DataFrame, depth: int, spool: Spool) -> DataFrame:
    """Compute each suffix's longest common prefix (LCP) with its neighbours in sorted order.

    `common` is the LCP length, capped at `depth`. `follows` is true if the neighbour is the
    preceding suffix. Pairs with no common prefix are omitted.
    """
    bucket_size = 1 + symbols_df.count() // (
        16 * get_shuffle_partitions(symbols_df.sparkSession)
    )
    prefix = F.array(
        F.col("symbol"),
        *[_lookahead("symbol", offset, 1) for offset in range(1, depth)],
    )
    ranked = _with_lane_id(sort_suffixes(symbols_df, depth, spool), 1)
    ranked = ranked.select(
        "rank", F.struct(*_SUFFIX_KEY, prefix.alias("prefix")).alias("own")
    )
    ranked = ranked.withColumn("bucket", F.floor(F.col("rank") / bucket_size))
    pairs = with_next_value(
        ranked, [], F.col("bucket"), ["rank", "own"], F.col("own"), "next"
    )

    lcp_length = F.when(F.col("next").isNull(), 0)
    for offset in range(depth):
        symbol = F.col("own.prefix")[offset]
        neighbour_symbol = F.col("next.prefix")[offset]
        lcp_length = lcp_length.when(
            (symbol != neighbour_symbol) | (symbol == _END_SENTINEL), offset
        )
    suffix_structs = [
        F.struct(
            f"{side}.node", f"{side}.position", F.lit(side == "next").alias("follows")
        )
        for side in ("own", "next")
    ]
    matching_pairs = pairs.withColumn("common", lcp_length.otherwise(depth)).filter(
        F.col("common") > 0
    )
    return matching_pairs.select(F.inline(F.array(*suffix_structs)), "common")


def _rank_contributions(
    symbols_df: DataFrame, stride: int, depth: int, spool: Spool
) -> DataFrame:
    """Return partial `rank` rows that sum to each suffix's rank. Symbols are `stride` positions apart."""
    triple = [
        F.col("symbol"),
        _lookahead("symbol", 1, stride),
        _lookahead("symbol", 2, stride),
    ]
    triples = (
        _with_lane_id(symbols_df, stride)
        .select(*_SUFFIX_KEY, *triple)
        .toDF(*_SUFFIX_KEY, *_TRIPLE_COLUMNS)
    )
    named_triples, all_unique = _name_triples(
        triples.filter(_residue(stride) > 0), spool
    )
    if all_unique or 3 * stride >= depth:
        sample_ranks = named_triples.select(*_SUFFIX_KEY, "rank")
    else:
        sample_ranks = _rank_contributions(
            named_triples.select(*_SUFFIX_KEY, "symbol"), 3 * stride, depth, spool
        )
    return sample_ranks.union(
        _merge_suffix_ranks(_with_ranks(symbols_df, sample_ranks), stride, spool)
    )


def _name_triples(triples: DataFrame, spool: Spool) -> tuple[DataFrame, bool]:
    """Return each triple's `rank` and lexicographic name (`symbol`), and whether all are unique."""

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows, prev_name, prev_key = 0, 0, None
        for batch in batches:
            keys = np.column_stack([batch[column] for column in _TRIPLE_COLUMNS])
            lagged_keys = np.vstack(
                [keys[0] if prev_key is None else prev_key, keys[:-1]]
            )
            names = prev_name + np.cumsum((keys != lagged_keys).any(axis=1))
            boundary_keys = [None] * len(keys)
            boundary_keys[0], boundary_keys[-1] = keys[0].tobytes(), keys[-1].tobytes()
            rank_columns = {
                "rank": n_rows + np.arange(len(keys)),
                "symbol": names,
                "edge": boundary_keys,
            }
            yield pa.record_batch(
                {column: batch[column] for column in _SUFFIX_KEY} | rank_columns
            )
            n_rows = n_rows + len(keys)
            prev_name = names[-1]
            prev_key = keys[-1]

    schema = "node long, position int, rank long, symbol long, edge binary"
    ranked = triples.sort(*_TRIPLE_COLUMNS, *_SUFFIX_KEY).mapInArrow(
        rank_partition, schema
    )
    ranked = spool(ranked.withColumn("task", F.spark_partition_id()))
    agg_exprs = (
        F.max("rank"),
        F.max("symbol"),
        F.min_by("edge", "rank"),
        F.max_by("edge", "rank"),
    )
    partition_stats = sorted(
        ranked.filter(F.col("edge").isNotNull())
        .groupBy("task")
        .agg(*agg_exprs)
        .collect()
    )

    # Numbering restarts at 0 in each partition. Equal triples across a boundary must share a name.
    offsets = np.zeros(
        (partition_stats[-1][0] + 1 if partition_stats else 1, 2), np.int64
    )
    n_rows, n_names, prev_triple = 0, 0, None
    for (
        partition_id,
        last_rank,
        last_name,
        first_triple,
        last_triple,
    ) in partition_stats:
        n_names -= first_triple == prev_triple
        offsets[partition_id] = n_rows, n_names
        n_rows, n_names, prev_triple = (
            n_rows + last_rank + 1,
            n_names + last_name + 1,
            last_triple,
        )
    global_columns = {
        "rank": F.col("rank") + _array_literal(offsets[:, 0])[F.col("task")],
        "symbol": F.col("symbol") + _array_literal(offsets[:, 1])[F.col("task")],
    }
    return ranked.withColumns(global_columns), n_names == n_rows


def _merge_suffix_ranks(symbols_df: DataFrame, stride: int, spool: Spool) -> DataFrame:
    """Compute the rank increments that merge sample and non-sample suffixes into one order.

    Increments are added to the existing rank for sample suffixes, and to zero for the rest.
    Advancing one symbol takes both a non-sample suffix and a residue 1 suffix to already ranked
    suffixes. Advancing two does the same for a non-sample suffix and a residue 2 suffix.
    """

    def count_preceding_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kind_totals = np.zeros(len(_RANK_INCREMENTS), np.int64)
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            one_hot = kinds[:, None] == np.arange(len(_RANK_INCREMENTS))
            running_counts = kind_totals + one_hot.cumsum(axis=0)
            kind_totals = running_counts[-1]
            increments = ((running_counts - one_hot) * _RANK_INCREMENTS[kinds]).sum(
                axis=1
            )
            yield batch.append_column("rank", pa.array(increments))

    residue = _residue(stride)
    sort_keys = F.array(
        F.struct(F.lit(1), _lookahead("rank", 1, stride), F.lit(0).cast("long")),
        F.struct(
            F.lit(2), _lookahead("symbol", 1, stride), _lookahead("rank", 2, stride)
        ),
    )
    kind = 2 * (F.col("half") - 1) + (residue > 0).cast("int")
    local_ranks = spool(
        _with_lane_id(symbols_df, stride)
        .select(*_SUFFIX_KEY, F.col("symbol").alias("a"), sort_keys.alias("keys"))
        .select(*_SUFFIX_KEY, "a", F.inline("keys").alias("half", "b", "c"))
        .filter((residue == 0) | (residue == F.col("half")))
        .sort(*_TRIPLE_COLUMNS, *_SUFFIX_KEY)
        .select(*_SUFFIX_KEY, kind.alias("kind"))
        .mapInArrow(
            count_preceding_rows, "node long, position int, kind int, rank long"
        )
        .withColumn("task", F.spark_partition_id())
    )
    partition_stats = local_ranks.groupBy("task", "kind").count().collect()
    counts = np.zeros(
        (
            1 + max((row.task for row in partition_stats), default=0),
            len(_RANK_INCREMENTS),
        ),
        np.int64,
    )
    for partition_id, row_kind, n_rows in partition_stats:
        counts[partition_id, row_kind] = n_rows
    offsets = _array_literal(
        ((counts.cumsum(axis=0) - counts) @ _RANK_INCREMENTS.T).ravel()
    )
    rank = (
        F.col("rank") + offsets[len(_RANK_INCREMENTS) * F.col("task") + F.col("kind")]
    )
    return local_ranks.select(*_SUFFIX_KEY, rank.alias("rank"))


def _with_ranks(symbols_df: DataFrame, contributions: DataFrame) -> DataFrame:
    """Sum the contributions into `rank`, partitioning by `node` so later windows need no shuffle."""
    return (
        symbols_df.unionByName(contributions, allowMissingColumns=True)
        .repartition("node")
        .groupBy(*_SUFFIX_KEY)
        .agg(F.max("symbol").alias("symbol"), F.sum("rank").alias("rank"))
    )


def _with_lane_id(symbols_df: DataFrame, stride: int) -> DataFrame:
    """Add a `lane` column that distinguishes the interleaved strings of names within a node."""
    return symbols_df.withColumn("lane", F.col("position") % stride)


def _lookahead(column: str, offset: int, stride: int) -> Column:
    """Return the value `offset` symbols ahead in the same string, or `_END_SENTINEL` if none."""
    lane_window = Window.partitionBy("node", "lane").orderBy("position")
    is_contiguous = (
        F.lead("position", offset).over(lane_window)
        == F.col("position") + offset * stride
    )
    return F.coalesce(
        F.when(is_contiguous, F.lead(column, offset).over(lane_window)),
        F.lit(_END_SENTINEL),
    )


def _residue(stride: int) -> Column:
    return F.floor(F.col("position") / stride) % 3


def _array_literal(values: np.ndarray) -> Column:
    """Encode per-partition values as one literal, which is fast to build for any partition count."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<long>")
