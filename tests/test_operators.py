"""Test distributed operators against brute-force implementations on random data with a hot key."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import create_df
from tests.comparison import bag
from tunelake.operators import edit_distance
from tunelake.operators.communities import detect_communities
from tunelake.operators.components import connected_components
from tunelake.operators.copies import number_copies
from tunelake.operators.edit_distance import (
    generate_candidate_pairs,
    edit_distance_join,
)
from tunelake.operators.joins import filter_new_rows
from tunelake.operators.ordering import (
    exact_median,
    with_next_value,
    with_running_total,
)
from tunelake.operators.pagerank import pagerank
from tunelake.operators.set_similarity import find_similar_sets


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def sequences(rng) -> dict:
    """Return distinct values in ascending order for each key."""
    sizes = {"hot": 300, "few": 7, "two": 2, "one": 1, None: 12}
    return {
        key: sorted(rng.sample(range(-500, 500), size)) for key, size in sizes.items()
    }


def create_key_value_df(spark, values_by_key: dict):
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    return create_df(spark, "key string, value bigint", reversed(rows))


def test_next_value_crosses_bucket_boundaries(spark, sequences):
    bucket = F.floor(F.col("value") / 20)
    value = F.col("value")
    result_df = with_next_value(
        create_key_value_df(spark, sequences), ["key"], bucket, ["value"], value, "next"
    )
    assert bag(result_df) == {
        (key, value, next_value): 1
        for key, values in sequences.items()
        for value, next_value in zip(values, [*values[1:], None], strict=True)
    }


def test_running_total_crosses_bucket_boundaries(spark, sequences):
    bucket = F.floor(F.col("value") / 20)
    amount = F.col("value")
    result_df = with_running_total(
        create_key_value_df(spark, sequences), ["key"], bucket, ["value"], amount, "sum"
    )
    assert bag(result_df) == {
        (key, value, total): 1
        for key, values in sequences.items()
        for value, total in zip(values, accumulate(values), strict=True)
    }


def test_median_is_exact_with_duplicates(spark, rng):
    values = {
        str(key): rng.choices(range(-6, 7), k=rng.randint(1, 9)) for key in range(200)
    }
    medians_df = exact_median(
        create_key_value_df(spark, values | {"none": [None]}), ["key"], "value", 4
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in values.items()
    }


def test_duplicates_are_numbered_across_chunks(spark):
    counts = {"hot": 35, "full": 20, "chunk": 10, "single": 1, None: 11}
    df = create_df(spark, "key string", [(key,) for key in Counter(counts).elements()])
    expected = {
        (key, index + 1): 1 for key, count in counts.items() for index in range(count)
    }
    assert bag(number_copies(df, chunk=10)) == expected


def test_filter_new_rows_uses_null_safe_equality(spark):
    existing_df = create_key_value_df(spark, {"a": [1, None], None: [2]})
    incoming_df = create_key_value_df(spark, {"a": [None, 0, 0], None: [2], "": [2]})
    assert bag(filter_new_rows(incoming_df, existing_df, ["key", "value"])) == {
        ("a", 0): 2,
        ("", 2): 1,
    }


@pytest.mark.parametrize("max_distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 1000])
def test_edit_distance_join_finds_all_pairs_within_max_distance(
    spark, rng, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(edit_distance, "_CROWD", crowd)

    def generate_rows() -> list[tuple]:
        texts = {"".join(rng.choices("ab🎵", k=rng.randint(0, 9))) for _ in range(250)}
        return [("x", ""), *[(rng.choice("xxxy"), text) for text in sorted(texts)]]

    left_rows = generate_rows()
    right_rows = generate_rows()
    joined_df = edit_distance_join(
        create_df(spark, "key string, one string", left_rows),
        "one",
        create_df(spark, "key string, other string", right_rows),
        "other",
        ["key"],
        max_distance,
    )
    assert set(bag(joined_df, "key", "one", "other", "distance")) == {
        (left_key, left_text, right_text, distance)
        for (left_key, left_text), (right_key, right_text) in product(
            left_rows, right_rows
        )
        if left_key == right_key
        and (distance := brute_force.edit_distance(left_text, right_text))
        <= max_distance
    }


def test_common_prefix_yields_few_candidates_per_title(spark):
    def count_candidates_per_title(num_titles: int) -> float:
        right_df = spark.range(num_titles).selectExpr(
            "'Symphony No. ' || left(md5(string(id)), 10) other"
        )
        left_df = right_df.selectExpr("left(other, 22) AS one")
        return (
            generate_candidate_pairs(left_df, "one", right_df, "other", [], 2).count()
            / num_titles
        )

    assert (
        1
        <= count_candidates_per_title(20_000)
        <= 3 * count_candidates_per_title(2000)
        <= 200
    )


def test_community_detection_raises_on_non_convergence(spark):
    ring_edges_df = spark.range(200).selectExpr(
        "id AS a", "(id + 1) % 200 AS b", "1 AS weight"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        detect_communities(ring_edges_df, max_passes=1)


def test_similar_sets_have_exact_scores_and_high_recall(spark, rng):
    sets = {
        owner: set(rng.sample(range(14), rng.randint(2, 9))) for owner in range(120)
    }
    sets |= {120: set(range(3000)), 121: set(range(1500)), 122: set(range(1500))}
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    actual = bag(
        find_similar_sets(
            create_df(spark, "owner int, item int", rows), 0.5, min_size=4
        )
    )
    expected = {
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 4], 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.5
    }
    assert set(actual) <= expected and set(actual.values()) == {1}
    assert len(actual) >= 0.97 * len(expected) > 100


def test_connected_components_handles_long_chains_and_stars(spark, rng):
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, node) for node in range(1001, 1200)] + [(5000, 5000)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    labels_df = connected_components(create_df(spark, "a int, b int", edges))
    nodes_by_component = brute_force.group_by_key(
        labels_df.select("component", "node").collect()
    )
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


@pytest.mark.parametrize("hub_share", [0, 1])
def test_pagerank_is_within_tolerance_with_sinks_cycles_and_hub(
    spark, monkeypatch, rng, hub_share
):
    monkeypatch.setattr("tunelake.operators.pagerank._HUB_TASK_SHARE", hub_share)
    weights = Counter(
        (rng.randrange(60), rng.choice([0, rng.randrange(80)])) for _ in range(300)
    )
    weights.update(
        [(70, 70), (71, 72), (72, 71), (90, 91), (91, 92), (92, 90), (5, 90)]
    )
    weights.update((0, node) for node in range(80))
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = pagerank(
        create_df(spark, "node bigint", [(node,) for node in range(100)]),
        create_df(spark, "source bigint, target bigint, weight bigint", edges),
    )
    expected = brute_force.pagerank(range(100), edges)
    assert dict(scores_df.collect()) == pytest.approx(expected, rel=0.001)


def test_hub_does_not_merge_communities(spark):
    cliques = [range(start, start + 8) for start in (0, 10, 20, 30)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(node, 99, 4) for clique in cliques for node in clique]
    labels_df = detect_communities(
        create_df(spark, "a int, b int, weight bigint", edges)
    ).filter("node != 99")
    nodes_by_community = brute_force.group_by_key(
        labels_df.select("community", "node").collect()
    )
    assert set(map(frozenset, nodes_by_community.values())) == set(
        map(frozenset, cliques)
    )
