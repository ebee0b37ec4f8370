"""Compare suffix sorting and repeated-substring removal with brute-force results."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pytest

from tests.llm.corpora import (
    Rows,
    corpus,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tunelake.llm.queries import repeat_removal
from tunelake.llm.repeats import remove_repeated_substrings
from tunelake.llm.suffix_array import adjacent_lcp, sort_suffixes
from tunelake.llm.workspace import workspace


def brute_force(rows: Rows, min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[offset : offset + min_length])
            for offset in range(len(text) - min_length + 1)
        ]

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(
            bound for run in re.finditer(b"x+", removal_mask) for bound in run.span()
        )
        deduped = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        result.append((doc_id, len(text), spans, deduped))
    return result


def assert_exact(spark, rows: Rows, min_length: int) -> None:
    actual = remove_repeated_substrings(corpus(spark, rows), min_length).collect()
    actual = [
        (doc_id, size, tuple(spans), bytes(deduped))
        for doc_id, size, spans, deduped in actual
    ]
    assert Counter(actual) == Counter(brute_force(rows, min_length))


def strings_and_suffixes(spark):
    rng = random.Random(1)
    strings = [rng.choices([-5, 0, 7], k=rng.randint(1, 25)) for _ in range(30)]
    strings += [[7] * 26, [7] * 20, [0, 7] * 12, strings[0]]
    # Each node holds two strings, separated by one unused position.
    suffixes = {
        (i // 2, i % 2 * (len(strings[i - 1]) + 1) + offset): string[offset:]
        for i, string in enumerate(strings)
        for offset in range(len(string))
    }
    rows = [(*location, suffix[0]) for location, suffix in suffixes.items()]
    return spark.createDataFrame(rows, "node long, position int, symbol long"), suffixes


def test_suffixes_are_sorted_across_tasks(spark, as_if_large):
    symbols_df, suffixes = strings_and_suffixes(spark)
    with workspace(spark) as spool:
        ranked = sort_suffixes(spool(symbols_df), 27, spool).orderBy("rank").collect()
    assert [suffixes[row.node, row.position] for row in ranked] == sorted(
        suffixes.values()
    )


def test_adjacent_lcp_is_correct_up_to_max_depth(spark, as_if_large):
    symbols_df, suffixes = strings_and_suffixes(spark)
    with workspace(spark) as spool:
        actual = (
            adjacent_lcp(spool(symbols_df), 5, spool)
            .groupBy("node", "position")
            .max("common")
        )
        actual = {(node, position): lcp for node, position, lcp in actual.collect()}
    expected = Counter()
    for pair in pairwise(sorted(suffixes, key=suffixes.get)):
        expected |= Counter(
            dict.fromkeys(pair, len(commonprefix([suffixes[p][:5] for p in pair])))
        )
    assert actual == expected


def test_repeat_removal_is_byte_exact_near_min_length(spark, as_if_large):
    rng = random.Random(2)
    source = random_text(rng, 500)
    texts = []
    for _ in range(150):
        offset = rng.randrange(len(source) - 420)
        size = rng.randint(340, 400)
        prefix = random_text(rng, rng.randint(0, 9))
        texts.append(prefix + source[offset : offset + size] + random_text(rng, 3))
    for size in (399, 400, 401):
        passage = random_text(rng, 200, "klmno")[:size]
        texts += [f"<{passage}>", f"[{passage}]", passage[:250], passage[250:]]
    repeated = random_text(rng, 150, "pqrs")
    texts += [
        f"{repeated}#{repeated}",
        "ab" * 200,
        "ab" * 201,
        "q" * 400,
        "w" * 401,
        repeated.upper(),
    ]
    assert_exact(spark, [*enumerate(texts + texts[-1:]), *edge_case_rows()], 400)


def test_short_repeats_in_a_small_alphabet(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 400))) for _ in range(60)]
    assert_exact(spark, list(enumerate(texts)), 18)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_corpus_and_texts_below_min_length(spark, rows):
    assert_exact(spark, rows, 400)


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force(
        read_sample_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    assert sorted(repeat_removal(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans) // 2,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in expected
    )
