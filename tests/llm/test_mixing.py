"""Tests for domain classification on held-out texts and token totals from fitted sampling rates."""

import random
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.llm.corpora import (
    corpus,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
)
from tests.task_counts import measure_task_counts
from tunelake.llm import mixing
from tunelake.llm.domains import fit_domains
from tunelake.llm.mixing import MissedTargetsWarning, fit_mixture, tempered_weights
from tunelake.llm.queries import (
    DOMAIN_WEIGHTS,
    SOURCE_EXPONENT,
    domain_mix,
    fit_target_mixture,
)
from tunelake.operators import sizing

LETTERS = {"web": "aaabbcd", "news": "abbbccd", "code": "abccddd"}
DOMAINS = ["web"] * 7 + ["news"] * 2 + ["code"]


def create_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), domain=pa.string())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randint(5, 60), LETTERS[name], 3) for name in DOMAINS * 200
    ]
    return [*enumerate(texts), *edge_case_rows()]


@pytest.fixture(scope="module")
def classifier(spark, rows):
    labels = [
        *enumerate(DOMAINS * 100),
        (0, "web"),
        (None, "web"),
        (5, None),
        (6, "poems"),
    ]
    return fit_domains(
        corpus(spark, rows), create_labels_df(spark, labels), [*LETTERS, "unseen"]
    )


def expected_tokens(rates: list, domain: str) -> float:
    return sum(
        row.n_rows * row.n_tokens * row.rate * row.posteriors[domain] for row in rates
    )


def test_posteriors_are_soft_and_accurate_on_held_out_texts(spark, rows, classifier):
    memberships = classifier.memberships(corpus(spark, rows)).collect()
    assert classifier.domains == tuple(LETTERS)
    assert sum(row.n_rows for row in memberships) == len(rows) == len(memberships) + 1
    assert all(sum(row.posteriors) == pytest.approx(1) for row in memberships)
    held_out = [row for row in memberships if row.doc_id in range(1000, 2000)]
    predictions = [classifier.domains[np.argmax(row.posteriors)] for row in held_out]
    assert (
        np.mean([DOMAINS[row.doc_id % 10] for row in held_out] == np.array(predictions))
        > 0.85
    )
    assert sum(max(row.posteriors) < 0.9 for row in held_out) > 100
    [null_text_row] = [row for row in memberships if row.doc_id == 9000]
    assert (null_text_row.n_tokens, null_text_row.posteriors) == (
        0,
        pytest.approx([0.7, 0.2, 0.1]),
    )


def test_totals_match_targets_and_rows_are_sampled_at_fitted_rates(
    spark, rows, classifier
):
    source = F.get(
        F.lit(["large"] * 4 + ["small", "unlisted", None]), F.col("doc_id") % 7
    )
    docs = corpus(spark, rows).withColumn("source", source)
    weights = {"web": 2, "news": 1, "code": 1}
    mixture = fit_mixture(
        docs, classifier, weights, {"large": 2, "small": 1}, budget=0.9
    )
    rates = mixture.rates.collect()
    budget = 0.9 * sum(len((text or "").split()) for _, text in rows)
    assert mixture.match and all(0 <= row.rate <= 4 for row in rates)
    for domain, weight in weights.items():
        assert expected_tokens(rates, domain) / budget == pytest.approx(
            weight / 4, abs=1e-4
        )
    tokens_by_source = Counter()
    for row in rates:
        tokens_by_source[row.source] += row.n_rows * row.n_tokens * row.rate
    assert tokens_by_source["large"] == pytest.approx(
        2 * tokens_by_source["small"], 1e-3
    )

    assert all(abs(row.copies - row.rate) < 1 for row in rates)
    assert sum(row.copies for row in rates) == pytest.approx(
        sum(row.rate for row in rates), 0.03
    )
    sampled_df = mixture.resample(docs)
    expected_counts = Counter()
    for row in rates:
        expected_counts[row.doc_id] += row.copies * row.n_rows
    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected_counts


def test_infeasible_targets_yield_least_squares_rates(spark, rows, classifier):
    weights = {"web": 0, "news": 1, "code": 3}
    mixture = fit_mixture(
        corpus(spark, rows), classifier, weights, budget=0.5, max_rate=1
    )
    rates = mixture.rates.collect()
    posteriors = np.array([[row.posteriors[name] for name in weights] for row in rates])
    tokens = posteriors * np.array([[row.n_rows * row.n_tokens] for row in rates])

    def residuals(rate: np.ndarray) -> np.ndarray:
        return (rate @ tokens - list(mixture.wanted.values())) / tokens.sum(axis=0)

    optimal_rates = np.zeros(len(rates))
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates - posteriors @ residuals(optimal_rates), 0, 1
        )
    loss, min_loss = (
        residuals(r) ** 2 @ tokens.sum(axis=0)
        for r in ([x.rate for x in rates], optimal_rates)
    )
    assert not mixture.match and loss <= 1.011 * min_loss


def test_empty_corpus_and_missing_labels(spark):
    docs = corpus(spark, [(1, "a b"), (2, None)])
    weights = {"web": 1, "news": 1}
    untrained_model = fit_domains(docs, create_labels_df(spark, []), list(weights))
    rates = fit_mixture(docs, untrained_model, weights).rates.collect()
    assert [(row.posteriors["web"], row.rate) for row in rates] == [(0.5, 1.0)] * 2
    empty_df = corpus(spark, [])
    assert (
        fit_mixture(empty_df, untrained_model, weights).resample(empty_df).collect()
        == []
    )


def test_query_matches_target_weights_on_sample_corpus(spark, medium_dir):
    result = domain_mix(spark, medium_dir).toPandas()
    for domain, weight in DOMAIN_WEIGHTS.items():
        share = (
            result.rate * result.n_tokens * result[f"p_{domain}"]
        ).sum() / result.n_tokens.sum()
        assert share == pytest.approx(weight, abs=1e-4)
    sizes = Counter()
    for source, text in read_sample_rows(medium_dir, "documents", "source", "text"):
        sizes[source] += len(text.encode())
    total = sum(size**SOURCE_EXPONENT for size in sizes.values())
    shares = (result.rate * result.n_tokens).groupby(
        result.source
    ).sum() / result.n_tokens.sum()
    for source, size in sizes.items():
        assert shares[source] == pytest.approx(size**SOURCE_EXPONENT / total, abs=1e-4)


def test_many_labelled_duplicates_do_not_bias_classifier(spark, rows):
    duplicates = [
        (doc_id, f"{rows[0][1]} {rows[1][1]} a") for doc_id in range(20_000, 23_000)
    ]
    labels = [
        *enumerate(DOMAINS * 100),
        *[(doc_id, "code") for doc_id, _ in duplicates],
    ]
    model = fit_domains(
        corpus(spark, rows + duplicates), create_labels_df(spark, labels), list(LETTERS)
    )
    assert np.exp(model.log_priors) == pytest.approx([700, 200, 101])


def test_many_small_sources_each_match_target_weight(spark, as_if_large):
    texts = ["a " * (1 + i % 5) for i in range(12_000)]
    docs = corpus(spark, enumerate(texts)).withColumn(
        "source", F.col("doc_id").cast("string")
    )
    untrained_model = fit_domains(docs, create_labels_df(spark, []), ["web"])
    mixture = fit_mixture(
        docs, untrained_model, {"web": 1}, tempered_weights(docs, 0.7)
    )
    sizes = np.array([len(text.split()) for text in texts])
    targets = sizes.sum() * sizes**0.7 / (sizes**0.7).sum()
    rates = [row.rate for row in mixture.rates.orderBy("doc_id").collect()]
    assert mixture.match and np.allclose(rates * sizes, targets, rtol=0.01)
    assert mixture.sources.count() == len(texts)


def make_stub_classifier(spark, documents: list[tuple]) -> SimpleNamespace:
    """Build a stub classifier that returns the given (source, n_tokens, posteriors) rows."""
    columns = "doc_id long, text_hash long, n_rows long, source string, n_tokens long"
    rows = [(doc_id, 0, 1, *document) for doc_id, document in enumerate(documents)]
    memberships_df = create_df(spark, f"{columns}, posteriors array<double>", rows)
    return SimpleNamespace(
        domains=tuple(LETTERS), memberships=lambda *_: memberships_df
    )


def test_slow_gradient_descent_converges_to_minimum_loss(spark):
    posteriors = np.array([[4, 1, 5], [6, 2, 2], [1, 4, 5], [7, 1, 2]]) / 10
    tokens = np.array([1000, 1000, 1000, 10])
    stub = make_stub_classifier(
        spark, [(None, *row) for row in zip(tokens.tolist(), posteriors.tolist())]
    )
    mixture = fit_mixture(corpus(spark, []), stub, {"web": 4, "news": 1, "code": 6})
    sizes = tokens @ posteriors
    targets = np.array(list(mixture.wanted.values()))
    optimal_rates = np.ones(4)
    for _ in range(50_000):
        optimal_rates = np.clip(
            optimal_rates
            - posteriors @ ((optimal_rates * tokens @ posteriors - targets) / sizes),
            0,
            4,
        )
    totals = list(mixture.expected.values()), optimal_rates * tokens @ posteriors
    loss, min_loss = (((total - targets) ** 2 / sizes).sum() for total in totals)
    assert not mixture.match and loss <= 1.011 * min_loss


def test_warns_when_target_weights_are_missed(spark, small_dir):
    docs = corpus(spark, [(-1, "a b c d")]).withColumn("source", F.lit("only"))
    with pytest.warns(
        MissedTargetsWarning, match=r"domain clean: [\d.]+ of 3.7 .* source only"
    ):
        fit_target_mixture(docs, small_dir, 1.0, max_rate=1.0)


def test_training_examples_sharing_only_a_passage_are_not_deduplicated(spark):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    texts = [f"{passage} {random_text(rng, 20)}" for _ in range(50)]
    docs = corpus(spark, enumerate([*texts, *texts[:10]]))
    model = fit_domains(
        docs, create_labels_df(spark, [(n, "web") for n in range(60)]), ["web"]
    )
    assert np.exp(model.log_priors) == pytest.approx([50])


def test_few_sources_yield_same_rates_without_per_iteration_joins(spark, monkeypatch):
    rng = np.random.default_rng(1)
    sources = ["a", "b", "b", "unlisted", None] * 20
    stub = make_stub_classifier(
        spark, [(name, 10, rng.dirichlet([0.3] * 3).tolist()) for name in sources]
    )
    join_spy = Mock(wraps=mixing.lookup_join)
    monkeypatch.setattr(mixing, "lookup_join", join_spy)

    def fit_and_collect() -> list[float]:
        weights = {"web": 3, "news": 2, "code": 2}, {"a": 1, "b": 1, "absent": 0}
        mixture = fit_mixture(corpus(spark, []), stub, *weights)
        totals = [row.expected for row in mixture.sources.orderBy("source").collect()]
        return [row.rate for row in mixture.rates.orderBy("doc_id").collect()] + totals

    inline_result = fit_and_collect()
    assert join_spy.call_count <= 2
    monkeypatch.setattr(mixing, "_FEW_SOURCES", 0)
    assert fit_and_collect() == pytest.approx(inline_result, abs=1e-9)
    assert join_spy.call_count > 6


@pytest.mark.parametrize("tasks", [1, 2])
def test_task_count_per_iteration_scales_with_document_count(
    spark, settings, monkeypatch, tasks
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    settings(no_coalesce_conf | {"spark.sql.shuffle.partitions": "19"})
    monkeypatch.setattr(sizing, "_MIN_ROWS_PER_TASK", 100 // tasks)
    rng = np.random.default_rng(1)
    documents = [(name, 10, rng.dirichlet([0.3] * 3).tolist()) for name in "abbb" * 25]
    original_measure = mixing._InlineRateOptimizer.measure
    task_counts = []

    def measure_spy(*args):
        totals = []
        task_counts.append(
            measure_task_counts(spark, lambda: totals.append(original_measure(*args)))
        )
        return totals[0]

    monkeypatch.setattr(mixing._InlineRateOptimizer, "measure", measure_spy)
    weights = {"web": 3, "news": 2, "code": 2}, {"a": 1, "b": 1}
    mixture = fit_mixture(
        corpus(spark, []),
        make_stub_classifier(spark, documents),
        *weights,
        tolerance=1e-7,
    )
    assert mixture.match and len(task_counts) > mixing._STEPS_PER_SPOOL
    assert max(set().union(*task_counts)) == tasks
