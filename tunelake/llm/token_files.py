"""Store a tokenized corpus in compressed binary shards that support random access for training.

Shard (`*.pfor`) layout, with all numbers little-endian:

- token IDs in patched frame-of-reference (PFOR) blocks, the last block padded with its last ID;
- the block index: each block's byte offset and the end of the last block, as 64-bit integers;
- one record per document: its ID, its token count and whether the ID is non-null;
- the trailer: the block count, the document count and the format's magic bytes.

The `manifest` Parquet table next to the shards lists each one with its `start` offset in the global
token stream. Spark commits it last, so a directory with a manifest is complete.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunk_ranges,
    release_memory,
)
from tunelake.llm.identity import DOCUMENT_KEY, select_with_document_key
from tunelake.llm.pfor import BLOCK_SIZE, pack, unpack
from tunelake.llm.task_files import read_file_bytes, new_file
from tunelake.llm.tokenizing import Encoder
from tunelake.sources.files import FileSystemClient, join_path

_FORMAT_MAGIC = b"PFORIDS1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("format", "S8")])
_TOKENS_PER_READ = 1 << 17


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each row's `text`, append `end_id` and write the IDs to a new shared directory.

    Rows are written in ascending `doc_id` order, nulls first, with ties broken by text hash.
    Duplicate rows are preserved, null or empty text produces only `end_id`, and empty input
    produces an empty manifest. Texts are never truncated. Other columns are ignored.

    Each block's bit width fits `percentile` percent of its IDs; the rest become PFOR exceptions.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark, output_dir)
    if any(fs_client.names(output_dir)):
        raise FileExistsError(f"{output_dir} is not empty")
    fs_client.make_folder(output_dir)
    uri = fs_client.qualified(output_dir)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = Encoder(tokenizer_broadcast.value)
        filename = f"shard-{TaskContext.get().partitionId():09d}.pfor"
        with new_file(f"{uri}/{filename}") as stream:
            writer = _ShardWriter(stream, percentile)
            for batch in chain([first_batch], batches):
                lengths = []
                for ids, offsets in encoder.encode(batch["text"]):
                    writer.add_ids(np.insert(ids, offsets[1:], end_id))
                    lengths.append(np.diff(offsets) + 1)
                writer.add_documents(batch["doc_id"], np.concatenate(lengths))
            n_tokens = writer.finish()
        del encoder
        release_memory()
        yield pa.record_batch({"file": [filename], "n_tokens": [n_tokens]})

    sorted_docs = (
        select_with_document_key(docs)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    shards = sorted_docs.mapInArrow(write_shard, "file string, n_tokens long")
    # The unpartitioned window is safe here: it only processes one row per task.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", start).write.parquet(join_path(output_dir, "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all stored documents: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    uri = FileSystemClient(spark, input_dir).qualified(input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = TokenShard(f"{uri}/{manifest_entry['file']}")
            for start, end in chunk_ranges(shard.offsets, _TOKENS_PER_READ):
                offsets = shard.offsets[start : end + 1]
                ids = shard.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:end],
                        "start": manifest_entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, 4 * (offsets - offsets[0])),
                    }
                )

    manifest = spark.read.parquet(join_path(input_dir, "manifest"))
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Shard reader that works without Spark. `offsets` holds the token boundaries for `doc_ids`."""

    def __init__(self, uri: str):
        self._data = read_file_bytes(uri)
        if self._data[-len(_FORMAT_MAGIC) :].tobytes() != _FORMAT_MAGIC:
            raise ValueError(f"{uri} is not a whole token shard")
        trailer_offset = len(self._data) - _TRAILER_DTYPE.itemsize
        trailer = self._data[trailer_offset:].view(_TRAILER_DTYPE)[0]
        documents_offset = (
            trailer_offset - trailer["documents"] * _DOCUMENT_DTYPE.itemsize
        )
        index_offset = documents_offset - (trailer["blocks"] + 1) * 8
        self._index = self._data[index_offset:documents_offset].view("<i8")
        documents = self._data[documents_offset:trailer_offset].view(_DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = lengths_to_offsets(documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in `[start, stop)`, decoding only the blocks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"No ids from {start} to {stop} among {self.offsets[-1]}")
        first_block = start // BLOCK_SIZE
        last_block = (stop - 1) // BLOCK_SIZE
        values = unpack(self._data, self._index[first_block : last_block + 2])
        return values[
            start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]


class _ShardWriter:
    """Streams blocks to a file, keeping only block sizes and document records in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._pending = np.zeros(0, np.uint32)
        self._sizes, self._documents = [], []

    def add_ids(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        if len(full_blocks):
            packed, block_sizes = pack(full_blocks, self._percentile)
            self._stream.write(packed)
            self._sizes.append(block_sizes)

    def add_documents(self, doc_ids: pa.Array, lengths: np.ndarray) -> None:
        columns = [doc_ids.fill_null(0), lengths, doc_ids.is_valid()]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))

    def finish(self) -> int:
        """Flush the last block, write the shard metadata and return the total token count."""
        self.add_ids(np.repeat(self._pending[-1:], BLOCK_SIZE - len(self._pending)))
        block_sizes = np.concatenate(self._sizes)
        documents = np.concatenate(self._documents)
        trailer = np.array(
            [(len(block_sizes), len(documents), _FORMAT_MAGIC)], _TRAILER_DTYPE
        )
        for section in (
            lengths_to_offsets(block_sizes).astype("<i8"),
            documents,
            trailer,
        ):
            self._stream.write(section.tobytes())
        return int(documents["n_tokens"].sum())
