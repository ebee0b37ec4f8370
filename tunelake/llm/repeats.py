"""Exact substring deduplication of a corpus using a suffix array (Lee et al., 2022).

The suffix array is built over content-defined phrases instead of bytes, which makes it about sixty
times shorter. Phrases that occur once cannot lie within a repeat and are filtered out first. The
longest common prefixes (LCPs) of adjacent suffixes locate repeats at phrase granularity and rule
out nearly all other text. Only windows at a repeat's unaligned boundaries are then verified
individually, making the result byte-exact. Phrases and windows are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    to_list_array,
    flatten_bytes,
    flatten_lists,
    hash_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
)
from tunelake.llm.identity import hash128
from tunelake.llm.phrases import CANDIDATE, CONFIRMED, UNIQUE, WITNESS, PhraseParser
from tunelake.llm.suffix_array import adjacent_lcp
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.sources.scratch import spooled

_CONTENT_HASH_COLUMNS = ["high", "low"]
_TEXT_BYTES_PER_STEP = 1 << 18
_INT_LIST_TYPE = pa.list_(pa.int32())

# Maps each window state to its replacement when the text has an exact duplicate.
_STATE_IF_DUPLICATED = np.array([CONFIRMED, WITNESS, WITNESS, CONFIRMED], np.uint8)


def remove_repeated_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, `spans` and `kept` for each row.

    A byte is removed if it lies in a substring of `min_length` UTF-8 bytes that also occurs at
    another position, in the same text or another. All occurrences are removed. `spans` holds the
    alternating start and end offsets of the maximal removed ranges, which may split a multi-byte
    character. `kept` holds the remaining bytes of the full text.

    Null text is treated as empty. IDs do not affect matching, so they may be null or non-unique,
    and duplicate rows count as repeats of each other. Empty input returns no rows, and other
    columns are ignored.
    """
    if min_length < 8:
        raise ValueError("The length must be at least 8 bytes")
    parser = PhraseParser(min_length)
    docs = docs.select(F.col("doc_id").cast("long"), *hash128("text"), "text")
    eligible_docs = docs.filter(F.octet_length("text") >= min_length).drop("doc_id")
    with workspace(docs.sparkSession) as spool:
        texts = spool(_parse_distinct_texts(eligible_docs, parser))
        runs = spool(_find_repeated_runs(texts, parser, spool))
        lcp_df = adjacent_lcp(runs, parser.most_phrases, spool)
        states_df = spool(_classify_windows(texts, lcp_df, parser))
        spans = spooled(
            _build_repeat_spans(
                states_df,
                _find_false_positives(eligible_docs, states_df, parser),
                parser,
            )
        )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 16 * _TEXT_BYTES_PER_STEP):
            texts_with_spans = zip(
                _iter_slices(*flatten_bytes(batch["text"])),
                _iter_slices(*flatten_lists(batch["spans"])),
            )
            kept_bytes = [
                b"".join(np.split(text, bounds)[::2])
                for text, bounds in texts_with_spans
            ]
            yield batch.drop_columns("text").append_column(
                "kept", pa.array(kept_bytes, pa.binary())
            )

    spans = broadcast_if_small(spans, 64 + 4 * F.size("spans"))
    docs_with_spans = docs.join(spans, _CONTENT_HASH_COLUMNS, "left").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        "text",
    )
    return docs_with_spans.mapInArrow(
        remove_spans, "doc_id long, n_bytes long, spans array<int>, kept binary"
    )


def _parse_distinct_texts(docs: DataFrame, parser: PhraseParser) -> DataFrame:
    """Split texts into phrases and deduplicate them by content hash.

    Each distinct text gets a `node` ID, phrase boundaries (`cuts`), phrase hashes (`symbols`) and
    a flag for whether it has an exact duplicate (`copied`).
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            data, offsets = flatten_bytes(batch["text"])
            boundaries = parser.cuts(data, offsets)
            phrase_offsets = np.searchsorted(boundaries, offsets)
            counts = np.diff(phrase_offsets) + 1
            local_boundaries = boundaries[
                concat_ranges(phrase_offsets[:-1], counts)
            ] - np.repeat(offsets[:-1], counts)
            symbols = hash_slices(data, boundaries[:-1], boundaries[1:]).view(np.int64)
            yield (
                batch.select(_CONTENT_HASH_COLUMNS)
                .append_column(
                    "cuts",
                    to_list_array(
                        local_boundaries.astype(np.int32), lengths_to_offsets(counts)
                    ),
                )
                .append_column("symbols", to_list_array(symbols, phrase_offsets))
            )

    agg_exprs = [F.first(name).alias(name) for name in ("cuts", "symbols")]
    return (
        docs.mapInArrow(
            parse_batches, "high long, low long, cuts array<int>, symbols array<long>"
        )
        .groupBy(*_CONTENT_HASH_COLUMNS)
        .agg(*agg_exprs, (F.count("*") > 1).alias("copied"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_repeated_runs(
    texts: DataFrame, parser: PhraseParser, spool: Spool
) -> DataFrame:
    """Find runs of non-unique phrases that are long enough to contain a window's core."""
    position = F.col("position")
    phrases = texts.select(
        "node", "cuts", F.posexplode("symbols").alias("position", "symbol")
    )
    repeated_symbols = spool(
        phrases.groupBy("symbol").count().filter(F.col("count") > 1).select("symbol")
    )
    neighbour_bounds = {
        "from": F.col("cuts")[F.greatest(position - 1, F.lit(0))],
        "to": F.col("cuts")[F.least(position + 2, F.size("cuts") - 1)],
    }
    run_window = Window.partitionBy("node", "run")
    return (
        phrases.withColumns(neighbour_bounds)
        .drop("cuts")
        .join(broadcast_if_small(repeated_symbols, 24), "symbol")
        .withColumn(
            "run",
            position - F.rank().over(Window.partitionBy("node").orderBy(position)),
        )
        .withColumn(
            "extent", F.max("to").over(run_window) - F.min("from").over(run_window)
        )
        .filter(F.col("extent") > parser.core_bytes)
        .select("node", "position", "symbol")
    )


def _classify_windows(
    texts: DataFrame, lcp_df: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Return run-length encoded window states (`states`, `sizes`) for texts that may have repeats."""

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_states, run_lengths = [], []
            arrays = [
                _iter_slices(*flatten_lists(batch[name])) for name in ("cuts", "shared")
            ]
            for boundaries, lcp_entries, has_duplicate in zip(
                *arrays, batch["copied"].to_pylist()
            ):
                position, follows, lcp_length = lcp_entries.reshape(-1, 3).T
                prefix_lengths = np.zeros((2, len(boundaries) - 1), np.int64)
                prefix_lengths[follows, position] = lcp_length
                window_states = parser.window_states(
                    boundaries, prefix_lengths.max(axis=0), prefix_lengths[1]
                )
                starts = run_starts(window_states)
                run_states.append(
                    _STATE_IF_DUPLICATED[window_states[starts]]
                    if has_duplicate
                    else window_states[starts]
                )
                run_lengths.append(np.diff(starts, append=len(window_states)))
            offsets = lengths_to_offsets(list(map(len, run_states)))
            result = batch.select([*_CONTENT_HASH_COLUMNS, "node"])
            for name, parts in (("states", run_states), ("sizes", run_lengths)):
                values = np.concatenate(parts).astype(np.int32)
                result = result.append_column(name, to_list_array(values, offsets))
            yield result

    lcp_entry = F.array("position", F.col("follows").cast("int"), "common")
    lcp_by_node = (
        lcp_df.repartition("node")
        .groupBy("node")
        .agg(F.collect_list(lcp_entry).alias("shared"))
    )
    return (
        texts.drop("symbols")
        .join(lcp_by_node, "node", "left")
        .withColumn("shared", F.coalesce(F.flatten("shared"), F.array()))
        .mapInArrow(
            classify_batches,
            "high long, low long, node long, states array<int>, sizes array<int>",
        )
        .filter(F.array_max("states") > UNIQUE)
    )


def _find_false_positives(
    docs: DataFrame, states_df: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Find candidate windows that occur nowhere else.

    Returns a sparse bitmap of window starts per `node`, as (start // 64, 64-bit mask) pairs.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            hashes, positions = [], []
            arrays = [
                _iter_slices(*flatten_lists(batch[name]))
                for name in ("states", "sizes")
            ]
            for text, run_states, run_lengths in zip(
                _iter_slices(*flatten_bytes(batch["text"])), *arrays
            ):
                needs_hash = (run_states == CANDIDATE) | (run_states == WITNESS)
                starts = lengths_to_offsets(run_lengths)[:-1][needs_hash]
                counts = run_lengths[needs_hash]
                hashes.append(parser.window_hashes(text, starts, counts))
                is_candidate = np.repeat(run_states[needs_hash] == CANDIDATE, counts)
                positions.append(
                    np.where(is_candidate, concat_ranges(starts, counts), -1)
                )
            yield pa.record_batch(
                {
                    "window": np.concatenate(hashes).view(np.int64),
                    "node": np.repeat(
                        batch["node"].to_numpy(), list(map(len, positions))
                    ),
                    "start": np.concatenate(positions),
                }
            )

    states_to_check = states_df.filter(
        F.arrays_overlap("states", F.lit([CANDIDATE, WITNESS]))
    )
    start = F.col("start")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (start % 64).cast("int")
    )
    return (
        docs.join(
            broadcast_if_small(states_to_check, 128 + 8 * F.size("states")),
            _CONTENT_HASH_COLUMNS,
        )
        .dropDuplicates(["node"])
        .mapInArrow(hash_windows, "window long, node long, start long")
        .groupBy("window")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min(start).alias("start"),
        )
        .filter((F.col("n") == 1) & (start >= 0))
        .groupBy("node", F.floor(start / 64).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .groupBy("node")
        .agg(F.flatten(F.collect_list(F.array("word", "bits"))).alias("refuted"))
    )


def _build_repeat_spans(
    states_df: DataFrame, false_positives: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Merge each text's repeated windows into byte `spans`, excluding false positives."""

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            arrays = [
                _iter_slices(*flatten_lists(batch[name]))
                for name in ("states", "sizes", "refuted")
            ]
            for run_states, run_lengths, sparse_bitmap in zip(*arrays):
                may_repeat = np.repeat(run_states != UNIQUE, run_lengths)
                bitmap = np.zeros(len(may_repeat) // 64 + 1, "<i8")
                bitmap[sparse_bitmap[::2]] = sparse_bitmap[1::2]
                is_false_positive = np.unpackbits(
                    bitmap.view(np.uint8), count=len(may_repeat), bitorder="little"
                )
                spans.append(
                    parser.covered(may_repeat & (is_false_positive == 0)).tolist()
                )
            yield batch.select(_CONTENT_HASH_COLUMNS).append_column(
                "spans", pa.array(spans, _INT_LIST_TYPE)
            )

    return (
        states_df.join(false_positives, "node", "left")
        .withColumn("refuted", F.coalesce("refuted", F.array()))
        .mapInArrow(merge_windows, "high long, low long, spans array<int>")
        .filter(F.size("spans") > 0)
    )


def _iter_slices(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (values[start:end] for start, end in pairwise(offsets.tolist()))
