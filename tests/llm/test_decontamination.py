"""Test phrase search and decontamination against a brute-force scan and reference SQL."""

import hashlib
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import Rows, corpus, edge_case_rows, random_text, table
from tunelake.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from tunelake.llm.phrase_index import build_postings
from tunelake.llm.queries import benchmark_contamination
from tunelake.llm.sql import BENCHMARK_HITS


def create_benchmark_df(spark, rows: Rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: Rows, items: Rows) -> Counter:
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    result = Counter()
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        hit_items = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in items_by_ngram:
                    hit_positions.update(range(start, start + size))
                    hit_items |= items_by_ngram[words[start : start + size]] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, hit_items))).encode()
        ).hexdigest()
        result[
            doc_id,
            len(words),
            len(hit_positions),
            len(hit_items),
            digest,
            bool(hit_positions),
        ] += 1
    return result


def test_report_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.randint(5, 16), "abc", 1))
        for item_id in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ZWölf"),
        (23, "βάρκες 12"),
        (24, "ho " * 12),
    ]
    items += [(None, "x"), (3, "a second text"), items[0]]
    texts = [random_text(rng, rng.randint(1, 300), "abc", 1) for _ in range(40)]
    texts += [
        f"Before:{text}, after".upper().replace(" ", "_-\n") for _, text in items[:14]
    ]
    texts += ["ho " * 9, "ho " * 500, f"{items[2][1]} {items[10][1]}", "a second text"]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = measure_contamination(
        corpus(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert Counter(row[:6] for row in actual) == brute_force(rows, items)
    assert all(row.n_near_items >= row.n_items for row in actual)


def test_proximity_search_matches_insertions_and_swaps_within_slop(spark):
    texts = [
        "x rare b c d",
        "rare b x x c d",
        "rare c b d",
        "rare b x x x c d",
        "b c d b c d",
    ]
    postings = build_postings(corpus(spark, enumerate(texts)))
    matches_df = find_benchmark_matches(
        postings, create_benchmark_df(spark, [(7, "Rare b c d")]), slop=2
    )
    assert sorted(
        matches_df.select("doc_id", "item_id", "start", "length", "exact").collect()
    ) == [
        (0, 7, 1, 4, True),
        (1, 7, 0, 4, False),
        (2, 7, 0, 4, False),
    ]


def test_drops_only_contaminated_rows(spark):
    docs = corpus(
        spark, [(1, "a b c"), (1, "a c b"), (None, "A, B"), (None, None), (1, "a c b")]
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, [(1, "a b")]))
    assert clean_df.columns == docs.columns
    assert Counter(row.text for row in clean_df.collect()) == {"a c b": 2, None: 1}


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark(spark, rows, items):
    actual = measure_contamination(
        corpus(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert Counter(row[:6] for row in actual) == brute_force(rows, items)


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    report_df = benchmark_contamination(spark, small_dir).drop("n_near_items")
    assert_matches_sql(report_df, connection, BENCHMARK_HITS)
    assert not report_df.filter("contaminated").isEmpty()


def test_large_input_partition_is_indexed_in_small_segments(spark):
    docs = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat(repeat('a', 399), ' '), 100) AS text"
    )
    postings = build_postings(docs).selectExpr("spark_partition_id() AS segment")
    sizes = [size for _, size in postings.groupBy("segment").count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 15_000
