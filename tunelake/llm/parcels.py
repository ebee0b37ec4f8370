"""Pre-aggregate small integer columns by key and compress them into one shuffle block per shard.

Shuffling one row per n-gram would take several times as many bytes as the source text.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tunelake.llm.arrays import lengths_to_offsets, run_starts
from tunelake.llm.hash_arrays import hash_rows, assign_shards

SCHEMA = "shard long, rows long, widths binary, parcel binary"
ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "rows": pa.int64(),
        "widths": pa.binary(),
        "parcel": pa.binary(),
    }
)

Columns = Sequence[np.ndarray]


def sum_by_key(keys: Columns, counts: Columns) -> tuple[np.ndarray, Columns, Columns]:
    """Group by the key columns and return hashes, keys and summed counts, sorted by hash."""
    hashes = hash_rows(keys)
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    first_indices = order[group_starts]
    zeros = np.zeros(len(group_starts), np.uint64)
    sums = [
        (
            np.add.reduceat(column[order], group_starts, dtype=np.uint64)
            if column.any()
            else zeros
        )
        for column in counts
    ]
    return hashes[first_indices], [column[first_indices] for column in keys], sums


def pack(keys: Columns, counts: Columns, n_shards: int) -> pa.Table:
    """Sum the counts by key and hash-partition the rows into one compressed block per shard.

    Within a block, the first column is sorted and delta-encoded. Each byte plane of each column is
    compressed separately, so small or frequent values take few bits.
    """
    hashes, keys, counts = sum_by_key(keys, counts)
    shard_ids = assign_shards(hashes, n_shards)
    order = np.argsort(shard_ids.astype(np.uint64) << 32 | keys[0] & 0xFFFFFFFF)
    shard_starts = run_starts(shard_ids[order])
    first_column = keys[0][order]
    deltas = np.diff(first_column, prepend=first_column[:1])
    deltas[shard_starts] = first_column[shard_starts]
    planes = [_to_byte_planes(deltas)] + [
        _to_byte_planes(column)[:, order] for column in (*keys[1:], *counts)
    ]

    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, end in pairwise([*shard_starts.tolist(), len(order)]):
        stream, chunks = compressor.compressobj(), []
        for column in planes:
            for plane in column[:, start:end]:
                chunks.append(stream.compress(plane.tobytes()))
                chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        chunks.append(stream.flush())
        values = (
            int(shard_ids[order[start]]),
            end - start,
            bytes(map(len, planes)),
            b"".join(chunks),
        )
        rows.append(dict(zip(ARROW_SCHEMA.names, values)))
    return pa.Table.from_pylist(rows, ARROW_SCHEMA)


def unpack(blocks: pa.Table, n_columns: int) -> Columns:
    """Decompress the blocks and concatenate their key and count columns in input order."""
    offsets = lengths_to_offsets(blocks["rows"].to_numpy()).tolist()
    values = np.zeros((n_columns, offsets[-1]), "<u8")
    byte_view = values.view(np.uint8).reshape(*values.shape, 8)
    decompressor = zstandard.ZstdDecompressor()
    for (start, end), row in zip(pairwise(offsets), blocks.to_pylist()):
        if end > start:
            data = decompressor.decompress(
                row["parcel"], (end - start) * sum(row["widths"])
            )
            planes = iter(np.frombuffer(data, np.uint8).reshape(-1, end - start))
            for column_index, width in enumerate(row["widths"]):
                for byte_index in range(width):
                    byte_view[column_index, start:end, byte_index] = next(planes)
            values[0, start:end] = values[0, start:end].cumsum()
    return list(values)


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into as many byte planes as its maximum needs, least significant first."""
    width = (int(column.max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(column.view(np.uint8).reshape(-1, 8)[:, :width].T)
