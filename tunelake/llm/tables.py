"""Read the tables in a corpus directory and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources.files import join_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that training data must not contain: `item_id` and `text`."""
    return spark.read.parquet(join_path(data_dir, "benchmark.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, `quality` (0/1) and `toxic` (0/1)."""
    return spark.read.parquet(join_path(data_dir, "labels.parquet"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(join_path(data_dir, "pages.parquet"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
