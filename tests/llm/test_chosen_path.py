"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.comparison import bag
from tests.llm.corpora import (
    Rows,
    corpus,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tunelake.llm import chosen_path
from tunelake.llm.chosen_path import JoinSettings, drop_near_duplicates, jaccard_classes
from tunelake.llm.queries import jaccard_join


def brute_force(rows: Rows) -> Counter:
    """Return each row's id, class id and link count by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))}
        )
    neighbors = defaultdict(set)
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if 5 * overlap >= 4 * (len(shingles_a) + len(shingles_b) - overlap):
            neighbors[a].add(b)
            neighbors[b].add(a)
    result = Counter()
    for index, (doc_id, _) in enumerate(rows):
        members, expanded = set(), {index}
        while expanded != members:
            members, expanded = expanded, expanded.union(
                *(neighbors[member] for member in expanded)
            )
        class_id = min({rows[member][0] for member in members} - {None}, default=None)
        result[doc_id, class_id, len(neighbors[index])] += 1
    return result


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(("count_links", "edges"), [(True, 10**6), (False, 0)])
def test_classes_and_links_match_brute_force(
    spark, as_if_large, monkeypatch, count_links, edges
):
    monkeypatch.setattr(chosen_path, "_EDGES_PER_TASK", edges)
    rng = random.Random(1)
    original = random_text(rng, 200)
    boilerplate = random_text(rng, 40)
    chain = random_text(rng, 300).split()
    texts = [replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(150)]
    texts += [f"{boilerplate} {random_text(rng, 30)}" for _ in range(150)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 200, 8)]
    texts += ["One  two", "one\ntwo", "one two three"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (None, original)]
    settings = JoinSettings(recall=0.9999, bucket_limit=8, block_size=40)
    classes_df = jaccard_classes(corpus(spark, rows), settings, count_links)
    expected = [
        (*row[:2], row[2] if count_links else None)
        for row in brute_force(rows).elements()
    ]
    assert bag(classes_df, "doc_id", "class_id", "n_links") == Counter(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    """Comparing all 800 million pairs would take too long for this test to finish."""
    text = random_text(random.Random(4), 60)
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", f"'{text} page' || id AS text"
    )
    assert bag(jaccard_classes(docs), "class_id", "n_links") == {(0, 39_999): 40_000}


def test_meets_recall_at_threshold_and_links_no_pairs_below_it(spark):
    rng, rows = random.Random(2), []
    for pair in range(1200):
        words = [f"w{rng.getrandbits(50)}" for _ in range(54)]
        # The truncated copy keeps 40 (at the threshold) or 39 (below it) of the 50 shingles.
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 44 - pair // 1000])),
        ]
    linked = (
        jaccard_classes(corpus(spark, rows))
        .filter("n_links = 1 AND NOT is_first")
        .collect()
    )
    assert len(linked) >= 990
    assert all(row.doc_id < 2000 and row.class_id == row.doc_id - 1 for row in linked)


def test_higher_recall_requires_more_runs():
    runs = [JoinSettings(recall=recall).runs(5) for recall in (0.5, 0.9, 0.99, 0.9999)]
    assert runs == sorted(set(runs)) and JoinSettings(threshold=1).runs(5) == 1
    with pytest.raises(ValueError):
        JoinSettings(recall=1)


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, "x"),
        (8, None),
    ]
    docs = corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8]


def test_empty_table(spark):
    assert jaccard_classes(corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    assert bag(jaccard_join(spark, small_dir)) == expected
