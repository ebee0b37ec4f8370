"""Batch tokenization that encodes each distinct word only once per batch."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tunelake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
)

_TEXT_BYTES_PER_CHUNK = 1 << 18
_BYTES_PER_CALL = 1 << 12

# UTF-8 leading bytes that never start a whitespace character. All non-ASCII whitespace starts with
# C2, E1, E2 or E3.
_IS_NON_WHITESPACE_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# Characters that make word-by-word encoding unsafe if they appear in an added token.
_SPLIT_POINT_PATTERN = re.compile(r"[^!-~]|[,.]")


class Encoder:
    """Produces the same token IDs as tokenizing each full text without adding special tokens.

    A byte-level tokenizer starts a new token at every space not followed by whitespace, and at a
    comma or full stop after a letter. Texts are split at these points, and identical words share
    one encoding. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token IDs and per-text offsets for each chunk of texts."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        word_offsets = np.searchsorted(boundaries, offsets)
        for start, end in chunk_ranges(offsets, _TEXT_BYTES_PER_CHUNK):
            bounds = word_offsets[start : end + 1]
            chunk_indices = word_indices[bounds[0] : bounds[-1]]
            lengths = counts[chunk_indices]
            yield ids[
                concat_ranges(starts[chunk_indices], lengths)
            ], lengths_to_offsets(lengths)[bounds - bounds[0]]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE_BYTE[
                data[1:]
            ]
            ends_word = (data[:-2] - np.uint8(ord("a")) < 26) & (data[2:] == ord(" "))
            is_boundary[1:-2] |= ends_word & (
                (data[1:-1] == ord(",")) | (data[1:-1] == ord("."))
            )
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, plus each word's start offset and token count."""
        data, offsets = flatten_bytes(words)
        has_space_prefix = np.zeros(len(words), bool)
        if self._token_bytes is not None:
            long_enough = np.diff(offsets) > 1
            starts = offsets[:-1][long_enough]
            has_space_prefix[long_enough] = (
                data[starts] == ord(" ")
            ) & _IS_NON_WHITESPACE_BYTE[data[starts + 1]]
        encoded = [
            *self._joined(words.filter(has_space_prefix)),
            *self._singly(words.filter(~has_space_prefix)),
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *(part for part, _ in encoded)])
        counts = np.concatenate([np.zeros(0, np.int64), *(part for _, part in encoded)])
        inverse_order = np.argsort(np.argsort(~has_space_prefix, kind="stable"))
        return ids, lengths_to_offsets(counts)[inverse_order], counts[inverse_order]

    def _joined(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode many concatenated words per call, recovering word boundaries from byte lengths.

        Each word must start a new token regardless of what precedes it.
        """
        data, offsets = flatten_bytes(words)
        for start, end in chunk_ranges(offsets, _BYTES_PER_CALL):
            text = data[offsets[start] : offsets[end]].tobytes().decode()
            ids = np.array(self._ids([text])[0], np.uint32)
            token_offsets = offsets[start] + lengths_to_offsets(self._token_bytes[ids])
            yield ids, np.diff(np.searchsorted(token_offsets, offsets[start : end + 1]))

    def _singly(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in chunk_ranges(flatten_bytes(words)[1], _BYTES_PER_CALL):
            ids = self._ids(words[start:end].cast(pa.string()).to_pylist())
            yield np.fromiter(chain(*ids), np.uint32), np.fromiter(
                map(len, ids), np.int64
            )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by ID, or None if texts cannot safely be split at spaces."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            t.lstrip or t.rstrip or _SPLIT_POINT_PATTERN.search(t.content)
            for t in added_tokens
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
