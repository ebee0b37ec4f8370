"""Test the n-gram model against an in-memory reference implementation, and test its storage."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import corpus, edge_case_rows, random_text, read_sample_rows
from tunelake.llm import parcels
from tunelake.llm.hash_arrays import HashTable, assign_shards, write_shard
from tunelake.llm.kneser_ney import fit_ngrams, load_ngrams, score_texts
from tunelake.llm.queries import ngram_scores

START, END = "start", "end"


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == n])
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        discounts = {
            n: self.discounts([counts_of_counts[n, k] for k in range(5)])
            for n in range(order + 1)
        }
        self.kept = Counter()
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram, count in counts.items():
            discount = discounts[len(ngram)][min(count, 3) - 1]
            self.kept[ngram] = count - discount
            self.total[ngram[:-1]] += count
            self.freed[ngram[:-1]] += discount

    @staticmethod
    def discounts(t: list[int]) -> list[float]:
        if all(t[1:]):
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1.0, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START, *tokens(text)]
        return [
            tuple(padded[max(0, end - self.order) : end])
            for end in range(2, len(padded) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokens(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            pytest.approx(base_score),
            pytest.approx(score),
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    rows = [(n, random_text(rng, rng.randint(1, 60), "aAbcd", 3)) for n in range(200)]
    train_rows = rows[:150] + edge_case_rows()
    fit_ngrams(
        corpus(spark, train_rows), str(tmp_path / "a model"), order, shard_tokens=9000
    )
    model = load_ngrams(spark, str(tmp_path / "a model"))
    assert min(model.shards, model.word_shards) > 1

    rows += edge_case_rows() + edge_case_rows(8000)
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    actual = [row[:5] for row in score_texts(corpus(spark, rows), model).collect()]
    assert actual == [(doc_id, *reference.scores(text)) for doc_id, text in rows]


def test_reference_probabilities_sum_to_one():
    rng = random.Random(5)
    reference = ReferenceKneserNey(
        [random_text(rng, 40, "abc", 3) for _ in range(50)], 3
    )
    for context in [(START,), (START, b"a"), (b"a", b"b"), (b"new", b"c")]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"new"]
        )
        assert total == pytest.approx(1)


def test_model_fit_on_empty_table_has_no_known_tokens(spark, tmp_path):
    model = fit_ngrams(corpus(spark, []), str(tmp_path))
    assert score_texts(corpus(spark, []), model).collect() == []
    assert score_texts(corpus(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    with pytest.raises(FileExistsError):
        fit_ngrams(corpus(spark, []), str(tmp_path))


def test_query_fits_only_on_training_fold(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in rows if doc_id not in held_out], 3
    )
    scores_by_id = {row.doc_id: row for row in ngram_scores(spark, small_dir).collect()}
    for doc_id, text in rows:
        row = scores_by_id[doc_id]
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.scores(text)
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out,
            reference.words.total(),
        )


def test_hash_table_returns_stored_values_and_zero_for_missing_keys(tmp_path):
    keys = np.random.default_rng(1).integers(0, 2**64, 40_000, np.uint64)
    stored_keys = np.sort(keys[:30_000])
    for shard_id in range(3):
        shard_keys = stored_keys[assign_shards(stored_keys, 3) == shard_id]
        write_shard(
            str(tmp_path),
            shard_id,
            shard_keys,
            [shard_keys % 70_000 + 1, shard_keys % 3],
        )
    expected = np.array([keys % 70_000 + 1, keys % 3]) * (
        np.arange(len(keys)) < len(stored_keys)
    )
    assert np.array_equal(HashTable(str(tmp_path), 3).find(keys), expected)


def test_pack_unpack_sums_values_for_large_and_small_keys():
    keys = np.random.default_rng(2).choice(
        np.array([0, 5, 2**40, 2**64 - 1], np.uint64), (2, 900)
    )
    packed = parcels.pack(list(keys), [np.zeros(900, bool), np.ones(900, bool)], 4)
    first_keys, second_keys, zeros, counts = parcels.unpack(packed, 4)
    assert (
        dict(zip(zip(first_keys, second_keys), counts)) == Counter(zip(*keys))
        and not zeros.any()
    )
