"""Document keys for joining results back to corpus rows without shuffling the text.

A document is identified by its `doc_id` and its text. Rows with a shared or null id are therefore
evaluated on their own text, while exact duplicates count as one document and get the same result.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.workspace import broadcast_if_small

DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text_hash`, `text` and any `extra_cols`."""
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select(F.col("doc_id").cast("long"), text_hash, "text", *extra_cols)


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition that joins a corpus of any schema to results keyed by `DOCUMENT_KEY`."""
    text_hash_matches = F.xxhash64(docs["text"]) == results["text_hash"]
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & text_hash_matches


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialised `rejected` table, preserving all columns."""
    rejected = broadcast_if_small(rejected.select(*DOCUMENT_KEY))
    return docs.join(rejected, document_join_condition(docs, rejected), "left_anti")


def hash128(value: Column | str) -> list[Column]:
    """Return a 128-bit hash of `value` as two 64-bit columns, `high` and `low`."""
    return [F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
