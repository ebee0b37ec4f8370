"""Test the lattice against brute-force segmentation, and language ID accuracy on held-out texts."""

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
)
from tunelake.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tunelake.llm.lattice import (
    build_trie,
    expected_counts,
    split_independent_runs,
    log_likelihoods,
)
from tunelake.llm.queries import language_id

PIECES = [bytes([byte]) for byte in range(256)]
PIECES += [b"ab", b"ba", b"aba", b" a", b"abab", b"\xc3\xa9"]
LETTERS = {"aa": "aaabé", "bb": "abbbc"}


def segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def create_labelled_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 30, LETTERS[lang])) for lang in ["aa", "aa", "bb"] * 40
    ]
    rows += [(None, "zzz"), ("aa", None), ("aa", ""), ("cc", None), rows[0]]
    return fit_languages(create_labelled_df(spark, rows), PIECES, sample_size=50)


@pytest.mark.parametrize("text", ["a", "ababab", "abé aba.baba", "bb"])
def test_likelihoods_and_expected_counts_match_brute_force(text):
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2)).T
    trie = build_trie(PIECES)
    runs, _ = split_independent_runs(trie, pa.array([text]))
    paths = list(segmentations(text.encode()))
    path_probs = np.exp([log_probs[path].sum(axis=0) for path in paths])
    assert log_likelihoods(trie, runs, log_probs).sum(axis=0) == pytest.approx(
        np.log(path_probs.sum(0))
    )
    expected = (
        path_probs[:, 0]
        @ [np.bincount(path, minlength=len(PIECES)) for path in paths]
        / path_probs[:, 0].sum()
    )
    actual = expected_counts(trie, runs, np.full(len(runs), 3), log_probs[:, 0])
    assert actual == pytest.approx(3 * expected)


def test_prediction_uses_full_text_and_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mixed_language_text = f"{random_text(rng, 3000, LETTERS['aa'])} {random_text(rng, 9000, LETTERS['bb'])}"
    rows = [
        (1, mixed_language_text),
        (2, "a" * 100_000),
        (3, "12 + 3 🎵"),
        *edge_case_rows(),
    ]
    predictions = identify_languages(corpus(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row[1:] for row in predictions[:6]] == [
        ("bb", 1.0),
        ("aa", 1.0),
        *[("und", 0.0)] * 4,
    ]
    assert all(
        row.lang_pred in LETTERS and 0.5 <= row.score <= 1 for row in predictions[6:]
    )


def test_unknown_scripts_fall_back_to_prior(spark, model):
    [row] = identify_languages(corpus(spark, [(1, "ЖЖЖЖ")]), model).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(82 / 122))


def test_filter_keeps_high_confidence_rows_in_requested_languages(spark, model):
    docs = corpus(
        spark, [(1, "aaé aéa"), (2, "bbc cbb"), (3, "ΩΩ"), (4, None), (None, "éaa")]
    )
    assert [row.doc_id for row in filter_by_language(docs, model, 0.9).collect()] == [
        1,
        2,
        None,
    ]
    filtered_df = filter_by_language(docs, model, languages=["bb"])
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2]


def test_ties_and_empty_tables(spark):
    tied_model = fit_languages(
        create_labelled_df(spark, [("yy", "ab"), ("xx", "ab")]), PIECES, iterations=1
    )
    assert identify_languages(corpus(spark, [(1, "ab")]), tied_model).collect() == [
        (1, "xx", 0.5)
    ]
    assert identify_languages(corpus(spark, []), tied_model).collect() == []
    empty_model = fit_languages(create_labelled_df(spark, []), PIECES)
    assert identify_languages(corpus(spark, [(1, "ab")]), empty_model).collect() == [
        (1, "und", 0.0)
    ]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = language_id(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
