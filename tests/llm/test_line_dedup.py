"""Test line deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Rows,
    corpus,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tunelake.llm.line_dedup import dedup_lines
from tunelake.llm.queries import line_dedup


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_mismatch = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_mismatch is None:
        return True
    offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        is_within_edit_distance(
            a[first_mismatch + i :], b[first_mismatch + j :], max_edits - 1
        )
        for i, j in offsets
    )


def brute_force(rows: Rows, max_edits: int, min_chars: int = 10) -> Counter:
    seen_lines, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        output_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            candidates = (
                other for other in seen_lines if min(len(line), len(other)) >= min_chars
            )
            if line in seen_lines:
                n_exact += 1
            elif line.strip(" \t\r") and any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                n_near += 1
            else:
                output_lines.append(line)
            if line.strip(" \t\r"):
                seen_lines.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(output_lines),
            len(lines),
            n_exact,
            n_near,
        )
    return Counter(results[row] for row in rows)


def add_typos(rng: random.Random, line: str, max_edits: int) -> str:
    """Apply up to `max_edits` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        pos = rng.choice(
            [0, len(line) - 1, len(line) // 2, *rng.sample(range(len(line)), 2)]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "sizes"), [(1, [*range(7, 45), *range(45, 260, 9)]), (2, range(7, 75, 3))]
)
def test_result_matches_brute_force(spark, as_if_large, edits, sizes):
    rng = random.Random(edits)
    originals = [random_text(rng, 90, "ab", 3)[:size] for size in sizes]
    lines = [add_typos(rng, line, rng.randint(0, 3)) for line in originals * 7] + [
        "",
        " ",
    ] * 9
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    actual = dedup_lines(corpus(spark, rows), edits).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, edits)
    assert sum(row.n_near for row in actual) > 50


def test_edge_case_rows_and_single_edit_in_very_long_line(spark):
    rows = edge_case_rows()
    longest = max((text or "" for _, text in rows), key=len)
    rows += [
        (9900, longest[:70_001] + longest[70_002:]),
        (9901, "x\n\nx"),
        (None, "x\nnew"),
    ]
    assert Counter(
        map(tuple, dedup_lines(corpus(spark, rows)).collect())
    ) == brute_force(rows, 1)


def test_keeps_earliest_line_of_large_near_duplicate_cluster(spark):
    docs = corpus(
        spark, [(n, f"Page {chr(0x4E00 + n)} of the report") for n in range(5000)]
    )
    assert dedup_lines(docs).filter(F.col("text") != "").select("doc_id").collect() == [
        (0,)
    ]


def test_empty_table(spark):
    assert dedup_lines(corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert Counter(map(tuple, line_dedup(spark, small_dir).collect())) == brute_force(
        rows, 1
    )
