"""Exact edit-distance self-join of lines using deletion neighbourhoods (Bocek et al., 2007).

Two lines within d edits share a variant with at most d characters deleted from each. Generating all
variants of a long line has quadratic cost, so lines are first narrowed to the region in which they
could differ (Karch, Luxen and Sanders, 2010): of d + 1 segments, at least one is unchanged. That
segment is hashed into a blocking key (`frame`), and the remainder (`rest`) is split again. Only
remainders that share a blocking key with another line are kept, which causes no false negatives.

A remainder's `width` is its length in the shorter line of a pair. A newline sentinel replaces each
removed segment.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.workspace import Spool, broadcast_if_small
from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import get_shuffle_partitions

_SENTINEL = "\n"
_MIN_SEGMENT_LENGTH = 8


def initial_blocking_keys(line: Column, max_edits: int) -> Column:
    """Return a line's blocking keys. Any two lines within `max_edits` share at least one."""
    blocking_keys = []
    for length_diff in range(max_edits + 1):
        width = F.length(line) - length_diff
        for index, shift in _segment_shifts(length_diff, max_edits):
            start, size = _segment_bounds(width, F.lit(index), max_edits)
            segment = F.substring(line, start + shift + 1, size)
            blocking_keys.append(F.xxhash64(width, F.lit(index), segment))
    return F.array(*blocking_keys)


def filter_shared_blocking_keys(df: DataFrame, spool: Spool) -> DataFrame:
    """Keep rows whose blocking key (`frame`) also occurs with another `line_id`."""
    is_shared = (F.min("line_id") != F.max("line_id")).alias("varied")
    shared_keys = spool(
        df.groupBy("frame").agg(is_shared).filter("varied").select("frame")
    )
    return df.join(broadcast_if_small(shared_keys, 32), "frame", "left_semi")


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, spool: Spool
) -> DataFrame:
    """Return the `line_id` of each `line` within `max_edits` of a line with a smaller ID.

    `lines` must be materialized and deduplicated. Lines that yield the same variant from the same
    deletions are interchangeable as matches, so only the earliest is used as a join candidate. This
    bounds the join fan-out per variant, however many lines share it.
    """
    variants = _deletion_variants(
        _narrow_candidates(lines, max_edits, spool), max_edits
    )
    earliest = F.min(F.struct("line_id", "stretch")).alias("partner")
    representatives = variants.groupBy("variant", "deleted").agg(earliest)
    return (
        lookup_join(variants.drop("deleted"), representatives, ["variant"])
        .filter(F.col("partner.line_id") < F.col("line_id"))
        .filter(F.levenshtein("stretch", "partner.stretch", max_edits) >= 0)
        .select("line_id")
        .distinct()
    )


def _narrow_candidates(lines: DataFrame, max_edits: int, spool: Spool) -> DataFrame:
    """Reduce lines to short remainders, pruning blocking keys that no other line shares."""
    num_segments = max_edits + 1
    remainders = (
        lines.select("line_id", F.col("line").alias("rest"))
        .repartition(get_shuffle_partitions(lines.sparkSession), "line_id")
        .withColumn("growth", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("width", F.length("rest") - F.col("growth"))
        .withColumn("frame", F.xxhash64("width"))
    )
    max_width = lines.agg(F.max(F.length("line"))).first()[0] or 0
    while max_width > _max_unsplit_width(max_edits):
        # Each row fans out to about ten before unmatched rows are pruned.
        for _ in range(max(1, 4 - max_edits)):
            remainders = _split_remainders(remainders, max_edits)
            max_width = max_width - max_width // num_segments + 1
        remainders = spool(filter_shared_blocking_keys(remainders, spool))
    return remainders


def _split_remainders(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Explode long remainders into a row per possibly unchanged segment. Keep short ones as is."""
    remainder = F.col("rest")
    width = F.col("width")
    index = F.col("index")
    shifts_by_diff = [
        F.array(
            *[
                F.struct(F.lit(i).alias("index"), F.lit(s).alias("shift"))
                for i, s in shifts
            ]
        )
        for shifts in (
            _segment_shifts(length_diff, max_edits)
            for length_diff in range(max_edits + 1)
        )
    ]
    shifts = F.when(
        width > _max_unsplit_width(max_edits), F.array(*shifts_by_diff)[F.col("growth")]
    )
    start, size = _segment_bounds(width, index, max_edits)
    start += F.col("shift")
    split_cols = {
        "frame": F.xxhash64("frame", index, F.substring(remainder, start + 1, size)),
        "rest": F.concat(
            F.left(remainder, start),
            F.lit(_SENTINEL),
            F.substr(remainder, start + size + 1),
        ),
        "width": width - size + 1,
    }
    updates = {
        name: F.when(index >= 0, expr).otherwise(F.col(name))
        for name, expr in split_cols.items()
    }
    return (
        remainders.select("*", F.inline_outer(shifts))
        .withColumns(updates)
        .drop("index", "shift")
    )


def _deletion_variants(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Generate each remainder's variants with up to `max_edits` deletions, hashed as `variant`.

    `stretch` is the remainder with each sentinel repeated so that edits cannot remove it. Lines
    with the same blocking key are identical outside `stretch`, so edit distance is verified on that
    column alone, regardless of line length.
    """
    remainder, pos = F.col("rest"), F.col("at")
    padded = F.replace(
        remainder, F.lit(_SENTINEL), F.lit(_SENTINEL * (2 * max_edits + 1))
    )
    variants = remainders.withColumns(
        {"stretch": padded, "deleted": F.lit(0), "at": F.length(remainder) + 1}
    )
    for _ in range(max_edits):
        # Delete characters from right to left; position 0 means no deletion.
        variants = (
            variants.withColumn(
                "at", F.explode(F.sequence(F.lit(0), F.greatest(pos - 1, F.lit(0))))
            )
            .filter((pos == 0) | (F.substring(remainder, pos, F.lit(1)) != _SENTINEL))
            .withColumn(
                "rest",
                F.concat(F.left(remainder, pos - 1), F.substr(remainder, pos + 1)),
            )
            .withColumn("deleted", F.xxhash64("deleted", pos))
        )
    return variants.select(
        "line_id", F.xxhash64("frame", remainder).alias("variant"), "deleted", "stretch"
    )


def _segment_shifts(length_diff: int, max_edits: int) -> list[tuple[int, int]]:
    """Return the possible (segment index, shift) pairs in a line that is `length_diff` longer.

    At least one unchanged segment has, on each side, no more edits than segments.
    """
    pairs = product(range(max_edits + 1), range(-max_edits, max_edits + 1))
    return [
        (i, shift)
        for i, shift in pairs
        if abs(shift) <= i <= max_edits - abs(length_diff - shift)
    ]


def _segment_bounds(
    width: Column, index: Column, max_edits: int
) -> tuple[Column, Column]:
    """Return the zero-based start and the length of a segment."""
    start, end = (
        F.floor(width / (max_edits + 1) * i).cast("int") for i in (index, index + 1)
    )
    return start, F.when(index == max_edits, width).otherwise(end) - start


def _max_unsplit_width(max_edits: int) -> int:
    """Return the largest width left unsplit, which keeps segments much longer than their shifts."""
    return (max_edits + 1) * max(_MIN_SEGMENT_LENGTH, 4 * max_edits)
