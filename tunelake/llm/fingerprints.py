"""Context-triggered piecewise hashing (Kornblum, 2006): short fingerprints robust to edits.

A rolling hash over the last seven bytes triggers a chunk boundary about once per block size, and
each chunk is hashed to one character. An edit changes only the characters of the affected chunks.
The fingerprint format is `block size:signature:signature at twice the block size`.
"""

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import GOLDEN_RATIO_64, eight_byte_windows, mix64

SIGNATURE_LENGTH = 64
_WINDOW = 7
_MIN_BLOCK = 3
_ALPHABET = np.frombuffer(f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8)
_LONG_RUN = re.compile(rb"(.)\1{3,}")


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text, treating null as empty."""

    @F.arrow_udf("string")
    def piecewise_hashes(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(map(piecewise_hash, contents), pa.string())

    return piecewise_hashes(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Similarity is 1 minus the normalized edit distance of the signatures at a shared block size,
    taking the higher score if both sizes are shared. It is 0 if the block sizes differ by more than
    a factor of two.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    a_block = a[0].cast("long")
    b_block = b[0].cast("long")

    def similarity(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (
        F.when(
            a_block == b_block,
            F.greatest(similarity(a[1], b[1]), similarity(a[2], b[2])),
        )
        .when(a_block == 2 * b_block, similarity(a[1], b[2]))
        .when(2 * a_block == b_block, similarity(a[2], b[1]))
        .when(a_block != b_block, 0.0)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and `fingerprint` of every row.

    There is no shuffle, so null IDs and duplicate rows pass through. Other columns are ignored.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def piecewise_hash(content: bytes) -> str:
    """Compute the fingerprint of a single text.

    The initial block size is estimated from the text length to give a full-length signature. It is
    doubled while a signature is too long, and otherwise halved until the signature reaches half the
    maximum length. If halving makes it too long, the smallest intermediate size that fits is used.
    """
    data = np.frombuffer(bytes(_WINDOW - 1) + content, np.uint8)
    rolling_hashes = mix64(
        (eight_byte_windows(data)[: len(content)] << 8) + GOLDEN_RATIO_64
    )
    block_size = _MIN_BLOCK
    while block_size * SIGNATURE_LENGTH < len(content):
        block_size *= 2
    fine = _signature(rolling_hashes, block_size)
    coarse = _signature(rolling_hashes, 2 * block_size)
    while max(len(fine), len(coarse)) > SIGNATURE_LENGTH:
        block_size *= 2
        fine = coarse
        coarse = _signature(rolling_hashes, 2 * block_size)
    while len(fine) < SIGNATURE_LENGTH // 2 and block_size > _MIN_BLOCK:
        block_size //= 2
        fine, coarse = _signature(rolling_hashes, block_size), fine
    intermediate_size = block_size
    while len(fine) > SIGNATURE_LENGTH:
        intermediate_size = min(
            intermediate_size + 1 + block_size // 32, 2 * block_size
        )
        fine = _signature(rolling_hashes, intermediate_size)
    return f"{block_size}:{fine}:{coarse}"


def _signature(rolling_hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk, including the trailing one, to a character, and truncate runs to three."""
    if not len(rolling_hashes):
        return ""
    triggers = np.flatnonzero(rolling_hashes[:-1] < 2**64 // block_size)
    chunk_hashes = np.add.reduceat(rolling_hashes, np.concatenate([[0], triggers + 1]))
    return _LONG_RUN.sub(
        rb"\1\1\1", _ALPHABET[mix64(chunk_hashes) & 63].tobytes()
    ).decode()
