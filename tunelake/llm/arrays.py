"""Batches of texts as flat numpy arrays, for the work inside tasks."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index of the first value in each run of equal ones."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive whole pieces, each range about `size` long in all."""
    firsts = run_starts(offsets[:-1] // size)
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them. Null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, bounds, content = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists and the offsets between them."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The slices of `data` between consecutive byte offsets, without copying it."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that the column `text` has about so many bytes in each."""
    for batch in batches:
        for first, end in chunk_ranges(flatten_bytes(batch["text"])[1], text_bytes):
            yield batch.slice(first, end - first)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system. Workers outlive their tasks and would hold on to it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of bytes. No slice may be empty."""
    lengths = ends - starts
    lanes = (lengths + 7) >> 3
    offsets = lengths_to_offsets(lanes)
    lane = concat_ranges(0, lanes)
    values = eight_byte_windows(data)[np.repeat(starts, lanes) + (lane << 3)]
    values[offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    values += (lane.view(np.uint64) + 1) * GOLDEN_RATIO_64
    return mix64(np.add.reduceat(mix64(values), offsets[:-1]) + lengths.view(np.uint64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the offsets between the texts.

    Words are separated by ASCII white space, and A to Z count as lower case.
    """
    data, offsets = flatten_bytes(texts)
    data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    filled = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = filled[:-1] & filled[1:]
    joined[offsets] = False
    starts = np.flatnonzero(filled & ~joined[:-1])
    ends = np.flatnonzero(filled & ~joined[1:]) + 1
    return hash_slices(data, starts, ends), np.searchsorted(starts, offsets)
