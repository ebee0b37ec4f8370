"""Round-trip tests for packed blocks and token files, checked against the reference tokenizer."""

import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import corpus, edge_case_rows, random_text, read_sample_rows
from tunelake.llm.pfor import BLOCK_SIZE, pack, unpack
from tunelake.llm.queries import TOKENIZER, token_files
from tunelake.llm.tables import get_tokenizer_path
from tunelake.llm.token_files import TokenShard, read_token_files, write_token_files
from tunelake.llm.tokenizing import Encoder


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
def test_packing_round_trips_for_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    blocks = np.array(
        [rng.integers(0, 2**width, BLOCK_SIZE) for width in range(33)] * 3, np.uint32
    )
    blocks[33:66, ::17] = 2**32 - 1
    blocks[66:90] += 1_000_000
    data, sizes = pack(blocks.ravel(), percentile)
    offsets = np.array([0, *accumulate(sizes)])
    assert np.array_equal(unpack(data, offsets), blocks.ravel())
    for i, block in enumerate(blocks):
        assert np.array_equal(unpack(data, offsets[i : i + 2]), block)


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    block = np.array([1000, 1001] * (BLOCK_SIZE // 2), np.uint32)
    block[4] = 1000 + 2 * 300
    header = (1000).to_bytes(4, "little") + bytes([1, 1, 2])
    assert pack(block, 90)[0].tobytes() == header + b"\x55" * 16 + b"\x04" + b"\x2c\x01"


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoding_by_distinct_words_equals_encoding_whole_texts(name):
    rng = random.Random(2)
    parts = [
        *"   \n\t\r'sa1.é🎵\x00\x1c\x85\xa0\u2003\u3000あ",
        "'ll",
        "<|endoftext|>",
        "The",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)] + [
        None
    ]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    actual = [
        ids[start:end].tolist()
        for ids, offsets in encoder.encode(pa.array(texts))
        for start, end in pairwise(offsets)
    ]
    assert actual == reference_token_ids(texts, name)


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, as_if_large, tmp_path):
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(rng, 9)) for doc_id in rng.sample(range(-50, 2**40), 2000)
    ]
    rows += edge_case_rows()
    output_dir = str(tmp_path / "the tokens")
    write_token_files(
        corpus(spark, rows), output_dir, get_tokenizer_path(TOKENIZER), end_id=70_000
    )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = reference_token_ids([text for _, text in rows])
    assert Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(actual, ids)
    ) == Counter(
        (doc_id, *token_ids, 70_000) for (doc_id, _), token_ids in zip(rows, expected)
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, ids))
    )

    shards = sorted(Path(output_dir).glob("*.pfor"))
    assert len(shards) == 3
    assert (
        TokenShard(str(shards[0])).ids(200, 700).tolist() == sum(ids[:100], [])[200:700]
    )


def test_empty_table_existing_output_and_corrupt_shard(spark, tmp_path):
    write_token_files(
        corpus(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            corpus(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER), 2
        )
    (tmp_path / "cut.pfor").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="not a whole"):
        TokenShard(str(tmp_path / "cut.pfor"))


def test_query_matches_reference_tokenizer_on_sample_corpus(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    )
    ids = [np.array([*token_ids, 2], "<u4") for token_ids in reference_token_ids(texts)]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids)))
    assert sorted(token_files(spark, small_dir).collect()) == expected
