"""Tests for the corpus pipeline on sample data with injected test cases and edge-case rows."""

from itertools import pairwise

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import edge_case_rows, read_sample_rows, table
from tunelake.sources.scratch import spooled


def create_documents_df(spark, rows):
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    return docs.withColumn("source", docs["lang"])


def run_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(spooled(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text", "lang")
    _, text, lang = max(rows, key=lambda row: len(set(row[1].split())))
    [(benchmark_text,), *_] = read_sample_rows(small_dir, "benchmark", "text")
    rows += [(5000, "12 34", lang), (5001, text, None), (5002, f"{text} more", lang)]
    rows += [(5003, benchmark_text, lang), *[(*row, None) for row in edge_case_rows()]]
    docs = create_documents_df(spark, rows)

    results = run_stages(spark, docs, small_dir)
    assert all(result.columns == docs.columns for result in results[:-1])
    ids = [[row.doc_id for row in result.collect()] for result in results]
    assert all(set(after) <= set(before) for before, after in pairwise(ids))
    language_filtered, duplicates, contaminated, unsampled, _ = (
        set(old) - set(new) for old, new in pairwise(ids)
    )
    assert {5000, 9000, 9001} <= language_filtered and len(
        language_filtered & set(range(200))
    ) <= 2
    assert {5001, 5002} <= duplicates and 5003 in contaminated and unsampled
    assert len(ids[-1]) == len(ids[-2]) > 80


def test_all_stages_handle_empty_corpus(spark, small_dir):
    assert (
        run_stages(spark, create_documents_df(spark, []), small_dir)[-1].collect() == []
    )


def test_run_returns_contiguous_token_stream(spark, small_dir):
    rows = sorted(corpus_pipeline.run(spark, small_dir).collect())
    assert rows[0].start == 0
    assert all(
        prev.start + prev.n_tokens == curr.start for prev, curr in pairwise(rows)
    )
