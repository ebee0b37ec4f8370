"""Corpus-wide line deduplication by exact match and edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.deletion_join import (
    initial_blocking_keys,
    find_near_duplicate_lines,
    filter_shared_blocking_keys,
)
from tunelake.llm.identity import DOCUMENT_KEY, select_with_document_key, hash128
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled

_CONTENT_HASH_COLUMNS = ["high", "low"]


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 10) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus.

    Each output row has `doc_id`, the deduplicated `text`, the original line count `n_lines`, and
    the counts of removed lines, `n_exact` and `n_near`.

    Lines are split on line feeds and ordered by `doc_id` (nulls last, ties broken by text hash),
    then by line number. A line is removed if any earlier line, retained or not, is within a
    character-level Levenshtein distance of `max_edits`. Lines shorter than `min_chars` only match
    exactly, and blank lines are always retained. There is no limit on line length.

    Null text stays null and has zero lines. Exact duplicate rows count as one document and get the
    same result. Empty input gives no rows, and other columns are ignored.
    """
    if not 0 < max_edits <= (min_chars - 1) // 2:
        raise ValueError("max_edits must be positive and less than half of min_chars")
    docs = select_with_document_key(docs)
    position = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "line_no"
    ).alias("place")
    lines = (
        docs.select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(F.btrim("line", F.lit(" \t\r")) != "")
        .select(position, *hash128("line"), "line")
    )
    blocking_keys = F.when(
        F.length("line") >= min_chars, initial_blocking_keys(F.col("line"), max_edits)
    )
    with workspace(docs.sparkSession) as spool:
        line_hashes = spool(lines.withColumn("frames", blocking_keys).drop("line"))
        exact_duplicates = _find_exact_duplicates(line_hashes, spool).select(
            "place.*", F.lit(False).alias("near")
        )
        near_duplicates = _find_near_duplicates(
            line_hashes, lines, max_edits, spool
        ).select("place.*", F.lit(True))
        removals = spooled(
            exact_duplicates.union(near_duplicates)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.collect_set("line_no").alias("gone"),
                F.count_if("near").alias("n_near"),
            )
        )

    removals = broadcast_if_small(removals, 96 + 4 * F.size("gone"))
    joined = lookup_join(docs, removals, DOCUMENT_KEY, "left").withColumn(
        "all", F.split("text", "\n")
    )
    retained_line_nos = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "gone")
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("all")[line_no]), "\n"
    )
    return joined.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.zeroifnull(F.array_size("all")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("gone") - F.col("n_near")).alias("n_exact"),
        F.zeroifnull("n_near").alias("n_near"),
    )


def _find_exact_duplicates(line_hashes: DataFrame, spool: Spool) -> DataFrame:
    """Return the position (`place`) of every occurrence of a line after the first."""
    line_counts = line_hashes.groupBy(*_CONTENT_HASH_COLUMNS).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    first_occurrences = broadcast_if_small(
        spool(line_counts.filter(F.col("n") > 1).drop("n")), 96
    )
    return (
        line_hashes.join(first_occurrences, _CONTENT_HASH_COLUMNS)
        .filter(F.col("place") != F.col("first"))
        .select("place")
    )


def _find_near_duplicates(
    line_hashes: DataFrame, lines: DataFrame, max_edits: int, spool: Spool
) -> DataFrame:
    """Return the first position (`place`) of each near-duplicate of a different, earlier line.

    Text is only read and shuffled for lines that share a blocking key with another line.
    """
    blocking_keys = line_hashes.select(
        F.col("high").alias("line_id"), F.explode("frames").alias("frame")
    )
    candidate_hashes = spool(
        filter_shared_blocking_keys(blocking_keys, spool)
        .select(F.col("line_id").alias("high"))
        .distinct()
    )
    candidates = spool(
        lines.join(broadcast_if_small(candidate_hashes, 32), "high", "left_semi")
        .groupBy("line")
        .agg(F.min("place").alias("place"))
        .orderBy("place")
        .withColumn("line_id", F.monotonically_increasing_id())
    )
    duplicate_ids = find_near_duplicate_lines(candidates, max_edits, spool)
    return candidates.join(duplicate_ids, "line_id").select("place")
