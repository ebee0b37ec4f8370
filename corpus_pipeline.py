"""Convert raw documents into training tokens in five stages.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tunelake.llm import tables
from tunelake.llm.chosen_path import drop_near_duplicates
from tunelake.llm.decontamination import drop_contaminated
from tunelake.llm.language_id import fit_languages, filter_by_language, read_vocabulary
from tunelake.llm.queries import (
    LANGUAGE_VOCABULARY,
    round_trip_tokens,
    fit_target_mixture,
)
from tunelake.session import create_session
from tunelake.sources.scratch import spooled

# Fraction of the cleaned corpus's tokens to sample. A much higher value would need oversampling.
TOKEN_BUDGET = 0.6


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's languages.

    Null and empty texts are dropped. Rows with a null `lang` are scored but not used for training.
    """
    vocabulary = read_vocabulary(tables.get_tokenizer_path(LANGUAGE_VOCABULARY))
    return filter_by_language(docs, fit_languages(docs, vocabulary))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    The document with the smallest id is kept (nulls last). Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain ten consecutive words of a benchmark item.

    Rows with a duplicate or null id are checked independently, each on its own text.
    """
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target source and domain weights.

    A document with a null `source` counts only toward the domain weights.
    """
    return fit_target_mixture(docs, sf_dir, TOKEN_BUDGET, max_rate=1.0).resample(docs)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position in them (null ids first)."""
    return round_trip_tokens(docs, token_dir)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet.

    Token files are written to `token_dir`, or to the shared scratch directory by default.
    """
    docs = tables.read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = spooled(stage(spark, docs, sf_dir))
    return (
        final_stage(spark, docs, sf_dir, token_dir)
        if token_dir
        else final_stage(spark, docs, sf_dir)
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--tokens", required=True, help="a new folder for the token files"
    )
    options = parser.parse_args()
    written = run(create_session("corpus pipeline"), options.corpus, options.tokens)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
