"""Test how piecewise hashes respond to edits and how their similarity is scored."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.llm.corpora import corpus, edge_case_rows, random_text, read_sample_rows
from tunelake.llm.__main__ import main
from tunelake.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    piecewise_hash,
)


@pytest.mark.parametrize("words", [100, 1000, 200_000])
def test_insertion_changes_signature_only_for_affected_chunks(words):
    text = random_text(random.Random(words), words).encode()
    block_size, signature, _ = piecewise_hash(text).split(":")
    assert 32 <= len(signature) <= 64
    for offset in (0, len(text) // 2, len(text)):
        new_hash = piecewise_hash(text[:offset] + b"#" + text[offset:])
        new_block_size, new_signature, _ = new_hash.split(":")
        num_unchanged = len(commonprefix([signature, new_signature])) + len(
            commonprefix([signature[::-1], new_signature[::-1]])
        )
        assert new_hash != piecewise_hash(text)
        assert new_block_size == block_size and num_unchanged >= len(signature) - 4


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = random.Random(1)
    text = random_text(rng, 2000)
    replacement = random_text(rng, 2000)
    pairs = [
        (text, text[:offset] + replacement[offset : len(text)])
        for offset in (len(text), 6000, 2500, 0)
    ]
    similarity = fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    scores = [
        row[0]
        for row in create_df(spark, "a string, b string", pairs)
        .select(similarity)
        .collect()
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.55 and scores[3] < 0.2


def test_repetitive_shared_prefix_does_not_make_unrelated_texts_similar(spark):
    rng = random.Random(2)
    prefixes = [f"{random_text(rng, 8)}\n" * 70 for _ in range(100)]
    pairs = [
        (prefix + random_text(rng, 2000), prefix + random_text(rng, 2000))
        for prefix in prefixes
    ]
    similarity = fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    actual = (
        create_df(spark, "a string, b string", pairs)
        .select(similarity, fingerprint("a"))
        .collect()
    )
    assert max(score for score, _ in actual) < 0.5
    assert all(len(part) <= 64 for _, digest in actual for part in digest.split(":"))


def test_only_signatures_of_the_same_block_size_are_compared(spark):
    cases = {
        ("6:abcd:xy", "6:abce:zz"): 0.75,
        ("6:abcd:wxyz", "12:wxy:q"): 0.75,
        ("12:wx:q", "6:wx:wxyz"): 0.5,
        ("6:abcd:abcd", "24:abcd:abcd"): 0.0,
        ("3::", "3::"): 1.0,
        ("3::", "3:a:a"): 0.0,
        ("3::", None): None,
    }
    scored_df = create_df(spark, "a string, b string", cases).withColumn(
        "c", fingerprint_similarity("a", F.col("b"))
    )
    assert {(a, b): score for a, b, score in scored_df.collect()} == cases


def test_edge_case_rows_and_empty_table(spark):
    rows = edge_case_rows()
    expected = [
        (doc_id, piecewise_hash((text or "").encode())) for doc_id, text in rows
    ]
    assert fingerprint_documents(corpus(spark, rows)).collect() == expected
    assert expected[0][1] == expected[1][1] == "3::"
    assert fingerprint_documents(corpus(spark, [])).collect() == []


def test_cli_writes_one_fingerprint_per_document(spark, small_dir, tmp_path):
    main(
        ["fingerprints", "--corpus", small_dir, "--save", str(tmp_path / "out")], spark
    )
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected = {doc_id: piecewise_hash(text.encode()) for doc_id, text in rows}
    assert dict(spark.read.parquet(str(tmp_path / "out")).collect()) == expected
