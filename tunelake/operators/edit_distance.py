"""Exact edit-distance similarity join, based on Pass-Join (Li, Deng, Wang and Feng, 2011).

If a string is split into d + 1 segments, d edits leave at least one segment intact and shift it by
only a few positions. Candidates come from an equi-join on segments, so strings with no common
segment are never compared.

Removing a shared segment preserves the edit distance. When many strings share one, as in
"Symphony No. 1", "Symphony No. 2" and so on, it is removed and the remainder is split again until
the groups are small.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.sizing import get_shuffle_partitions
from tunelake.sources.scratch import spooled

# A group is split again while its row count exceeds this threshold on both sides of the join.
_CROWD = 16


def edit_distance_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Join rows with equal keys whose strings are at most `max_distance` edits apart.

    `distance` counts insertions, deletions and substitutions of code points. A pair is emitted once
    per shared segment, so callers must aggregate or deduplicate.
    """
    return (
        generate_candidate_pairs(left, left_col, right, right_col, keys, max_distance)
        .withColumn("distance", F.levenshtein(left_col, right_col, max_distance))
        .filter(F.col("distance") >= 0)
    )


def generate_candidate_pairs(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Generate candidate pairs to verify, a superset of the matches within `max_distance`.

    `_group` is a blocking key that hashes the join keys, length and segments removed so far.
    `_length` is the expected length of the remaining string (`_rest`) on the right side.
    """
    length_diffs = F.explode(F.lit(list(range(-max_distance, max_distance + 1))))
    probes = left.select(
        "*", F.col(left_col).alias("_rest"), length_diffs.alias("_growth")
    )
    indexed = right.withColumn("_rest", F.col(right_col))
    is_probe = F.col("_growth").isNotNull()
    rows = (
        probes.unionByName(indexed, allowMissingColumns=True)
        .withColumn("_length", F.length("_rest") - F.zeroifnull("_growth"))
        .filter(F.col("_length") >= 0)
        .withColumn("_group", F.xxhash64(*keys, "_length"))
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    small_groups = []
    while True:
        rows = spooled(_explode_segments(rows, max_distance))
        large_groups = spooled(
            rows.filter(F.col("_length") > max_distance)
            .groupBy("_group")
            .agg(F.least(F.count_if(is_probe), F.count_if(~is_probe)).alias("_fewer"))
            .filter(F.col("_fewer") > _CROWD)
        )
        small_groups.append(rows.join(large_groups, "_group", "left_anti"))
        if large_groups.isEmpty():
            break
        rows = rows.join(large_groups, "_group", "left_semi").repartition(
            num_partitions
        )

    rows = reduce(DataFrame.union, small_groups)
    probes = rows.filter(is_probe).select(*left.columns, "_group")
    indexed = rows.filter(~is_probe).select(*right.columns, "_group")
    return probes.join(indexed, [*keys, "_group"]).drop("_group")


def _explode_segments(rows: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per candidate segment, removing it from `_rest` and hashing it into `_group`."""
    remainder = F.col("_rest")
    index = F.col("_index")
    length_diff = F.col("_growth")
    length_diffs = range(-max_distance, max_distance + 1)
    unshifted = _as_structs([(i, 0) for i in range(max_distance + 1)])
    shifted = F.array(
        *[_as_structs(_get_segment_shifts(diff, max_distance)) for diff in length_diffs]
    )
    start, end = (
        F.floor(F.col("_length") * boundary / (max_distance + 1)).cast("int")
        + F.col("_shift")
        for boundary in (index, index + 1)
    )
    updated_cols = {
        "_group": F.xxhash64(
            "_group", index, F.substring(remainder, start + 1, end - start)
        ),
        "_rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
        "_length": F.col("_length") - (end - start),
    }
    return (
        rows.select(
            "*",
            F.inline(F.coalesce(F.get(shifted, length_diff + max_distance), unshifted)),
        )
        .filter((start >= 0) & (end <= F.length(remainder)))
        .withColumns(updated_cols)
        .drop("_index", "_shift")
    )


def _get_segment_shifts(length_diff: int, max_distance: int) -> list[tuple[int, int]]:
    """Return the (segment index, shift) pairs to probe in a string longer by `length_diff`.

    It suffices to check positions where, on each side of the segment, the number of edits does not
    exceed the number of segments.
    """
    return [
        (index, shift)
        for index in range(max_distance + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_distance - index
    ]


def _as_structs(segment_shifts: list[tuple[int, int]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(index).alias("_index"), F.lit(shift).alias("_shift"))
            for index, shift in segment_shifts
        ]
    )
