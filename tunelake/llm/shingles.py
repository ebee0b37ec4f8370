"""Word shingling and brute-force comparison of the few shingle sets within a single task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    chunk_ranges,
    run_starts,
    hash_words,
)

NUM_MINHASHES = 128

_PERMUTATIONS = (mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)
_CELLS_PER_STEP = 1 << 21
_TEXT_BYTES_PER_STEP = 1 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    for start, end in chunk_ranges(flatten_bytes(texts)[1], _TEXT_BYTES_PER_STEP):
        word_hashes, offsets = hash_words(texts[start:end])
        words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes.copy()
        for shift in range(1, shingle_size):
            hashes *= GOLDEN_RATIO_64
            hashes[:-shift] += word_hashes[shift:] * (words_remaining[:-shift] > shift)
        for text_hashes in np.split(mix64(hashes), offsets[1:-1]):
            sorted_hashes = np.sort(
                text_hashes[: max(len(text_hashes) - shingle_size + 1, 1)]
            )
            yield sorted_hashes[run_starts(sorted_hashes)]


def jaccard_similarities(
    left_texts: pa.Array, right_texts: pa.Array, shingle_size: int
) -> np.ndarray:
    """Compute the exact row-wise Jaccard similarity. Every text must contain at least one word."""
    similarities = []
    for left, right in zip(
        shingle_sets(left_texts, shingle_size), shingle_sets(right_texts, shingle_size)
    ):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        similarities.append(
            intersection_size / (len(left) + len(right) - intersection_size)
        )
    return np.array(similarities)


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature with a 32-bit value for each of `NUM_MINHASHES` fixed permutations.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity.
    """
    if not len(shingles):
        return np.zeros(NUM_MINHASHES, np.uint32)
    low_bits = shingles.astype(np.uint32)
    chunk_size = max(1, _CELLS_PER_STEP // len(shingles))
    min_indices = [
        (_PERMUTATIONS[start : start + chunk_size, None] * low_bits).argmin(axis=1)
        for start in range(0, NUM_MINHASHES, chunk_size)
    ]
    return (shingles[np.concatenate(min_indices)] >> 32).astype(np.uint32)


def intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each set in `rows` with each set in `columns`."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(shingles))
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shingle_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    counts = np.zeros((len(rows), len(columns)))
    chunk_size = max(1, min(len(doc_freqs), _CELLS_PER_STEP // len(sets)))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        counts += incidence[rows] @ incidence[columns].T
    return counts


def sketch_components(
    sketches: np.ndarray, offsets: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the root of each row's connected component within its bucket.

    Two rows are connected if their sketches match in at least `min_matches` positions.
    """
    roots = np.arange(len(sketches))
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows, gap = roots.copy(), 1
    while len(rows := rows[rows + gap < bucket_ends[rows]]):
        candidates = rows[roots[rows] != roots[rows + gap]]
        matches = candidates[
            (sketches[candidates] == sketches[candidates + gap]).sum(axis=1)
            >= min_matches
        ]
        roots = union_components(roots, matches, matches + gap)
        gap += 1
    return roots


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the edges (`src`, `dst`). Each root is its component's smallest index."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
