"""Lookup tables from 64-bit hashes to counts, stored as sorted arrays in memory-mapped files.

A table is a folder of shards. Each shard contains, in order:

- a header of five 64-bit integers, which give the sizes of the following sections;
- the palette: a dictionary of the distinct combinations of counts;
- the directory: the start offset of each bucket of hashes with the same leading bits;
- the next 32 bits of every hash, sorted;
- the palette index of every hash.

An entry takes about five bytes. The false-positive rate for absent hashes is one in 2^28 lookups.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tunelake.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, run_starts
from tunelake.llm.task_files import read_file_bytes, new_file

_HEADER_BYTES = 5 * 8


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each key."""
    return (keys.astype(np.uint32) % num_shards).astype(np.min_scalar_type(num_shards))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across equal-length uint64 columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + GOLDEN_RATIO_64 + column)
    return hashes


def write_shard(
    table_uri: str, shard_id: int, keys: np.ndarray, counts: Sequence[np.ndarray]
) -> None:
    """Write a shard of keys and count columns, all uint64. Keys must be sorted ascending."""
    prefix_bits = max(0, len(keys).bit_length() - 4)
    truncated_keys = keys >> (32 - prefix_bits)
    bucket_sizes = np.bincount(
        (truncated_keys >> 32).view(np.int64), minlength=1 << prefix_bits
    )
    row_hashes = hash_rows(counts)
    distinct = np.sort(row_hashes)
    distinct = distinct[run_starts(distinct)]
    codes = np.searchsorted(distinct, row_hashes)
    representative_rows = np.zeros(len(distinct), np.int64)
    representative_rows[codes] = np.arange(len(keys))
    codes = codes.astype(np.min_scalar_type(len(distinct)))
    header = np.array(
        [len(keys), len(counts), len(distinct), prefix_bits, bucket_sizes.max()], "<i8"
    )
    palette = np.array([column[representative_rows] for column in counts], "<i8")
    directory = lengths_to_offsets(bucket_sizes).astype("<i4")
    with new_file(_shard_uri(table_uri, shard_id)) as stream:
        for section in (
            header,
            palette,
            directory,
            truncated_keys.astype("<u4"),
            codes,
        ):
            stream.write(section.tobytes())


class Shard:
    """A memory-mapped shard. `palette` has a row per count and a column per value of `codes`."""

    def __init__(self, table_uri: str, shard_id: int):
        data = read_file_bytes(_shard_uri(table_uri, shard_id))
        num_keys, num_counts, palette_size, self._bits, max_bucket_size = (
            data[:_HEADER_BYTES].view("<i8").tolist()
        )
        sizes = [
            _HEADER_BYTES,
            8 * num_counts * palette_size,
            4 * (2**self._bits + 1),
            4 * num_keys,
        ]
        _, palette, directory, hashes, codes = np.split(data, np.cumsum(sizes))
        self.palette = palette.view("<i8").reshape(num_counts, palette_size)
        self.codes = codes.view(np.min_scalar_type(palette_size))
        self._directory = directory.view("<i4")
        self._hashes = hashes.view("<u4")
        self._strides = [
            np.int32(1 << power)
            for power in reversed(range(max_bucket_size.bit_length()))
        ]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys by binary search, returning the indices of those found and their counts."""
        if not len(self.codes):
            return np.zeros(0, np.int64), self.palette
        truncated_keys = keys >> (32 - self._bits)
        bucket = (truncated_keys >> 32).view(np.int64)
        targets = truncated_keys.astype(np.uint32)
        pos = self._directory.take(bucket)
        end = self._directory.take(bucket + 1)
        for stride in self._strides:
            probe = pos + stride
            pos += stride * (
                (probe < end) & (self._hashes.take(probe, mode="clip") <= targets)
            )
        found = np.flatnonzero(
            (pos < end) & (self._hashes.take(pos, mode="clip") == targets)
        )
        return found, self.palette.take(self.codes.take(pos[found]), axis=1)


class HashTable:
    """A sharded lookup table. Workers on the same host share its pages via the OS page cache."""

    def __init__(self, table_uri: str, num_shards: int):
        self._shards = [Shard(table_uri, shard_id) for shard_id in range(num_shards)]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return an array with a row per count and a column per key. Missing keys get zeros."""
        shard_ids = assign_shards(keys, len(self._shards))
        order = np.argsort(shard_ids, kind="stable")
        counts = np.zeros((len(keys), len(self._shards[0].palette)), np.int64)
        for start, end in pairwise([*run_starts(shard_ids[order]).tolist(), len(keys)]):
            key_indices = order[start:end]
            found, values = self._shards[shard_ids[key_indices[0]]].find(
                keys[key_indices]
            )
            counts[key_indices[found]] = values.T
        return counts.T


def _shard_uri(table_uri: str, shard_id: int) -> str:
    return f"{table_uri}/shard-{shard_id:07d}.bin"
