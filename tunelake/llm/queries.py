"""Queries that run each corpus operator with production settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import tables
from tunelake.llm.chosen_path import jaccard_classes
from tunelake.llm.decontamination import measure_contamination
from tunelake.llm.domains import fit_domains
from tunelake.llm.fingerprints import fingerprint_documents
from tunelake.llm.kneser_ney import fit_ngrams, score_texts
from tunelake.llm.language_id import fit_languages, identify_languages, read_vocabulary
from tunelake.llm.line_dedup import dedup_lines
from tunelake.llm.mixing import Mixture, fit_mixture, tempered_weights
from tunelake.llm.repeats import remove_repeated_substrings
from tunelake.llm.token_files import read_token_files, write_token_files
from tunelake.llm.url_rules import (
    ALLOW,
    BLOCK,
    apply_listed_rules,
    classify_urls,
    mine_rules,
    extract_url_part,
)
from tunelake.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Target share of tokens for each domain in the mixture.
DOMAIN_WEIGHTS = {"clean": 0.93, "low_quality": 0.05, "toxic": 0.02}

# Each source's mixture weight is its size raised to this power.
SOURCE_EXPONENT = 0.7

# Manually curated URL rules: (host, path prefix, verdict).
URL_LIST = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's offset, length and checksum."""
    return round_trip_tokens(tables.read_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    clusters = jaccard_classes(tables.read_documents(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links")


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and its sampling rate in the target mixture."""
    rates = fit_target_mixture(
        tables.read_documents(spark, data_dir), data_dir, 1.0, max_rate=4.0
    ).rates
    posteriors = [
        F.zeroifnull(F.col("posteriors")[domain]).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    return rates.select("doc_id", "source", "n_tokens", *posteriors, "rate", "copies")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedup_lines(tables.read_documents(spark, data_dir))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trigram model on six sevenths of the corpus and score every document with it."""
    docs = tables.read_documents(spark, data_dir)
    model = fit_ngrams(docs.filter(~_is_held_out(7)), new_scratch_path(spark, "ngrams"))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", _is_held_out(7), *count_cols, "base_score", "score", "perplexity"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's piecewise hash."""
    return fingerprint_documents(tables.read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word and item overlap with the benchmark."""
    return measure_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document stats and a hash of the remainder."""
    return remove_repeated_substrings(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with the manual rules, falling back to mined rules.

    Rules are mined from the manual verdicts. Pages that match no manual rule are labelled using the
    rating of the document whose id appears in the URL path.
    """
    pages = tables.read_pages(spark, data_dir)
    manual_rules = spark.createDataFrame(
        list(URL_LIST), "host string, path string, verdict string"
    )
    rule_labels = apply_listed_rules(pages, manual_rules).select("url", "verdict")
    path_doc_id = F.regexp_extract(
        extract_url_part("url", "path"), r"/(\d+)", 1
    ).try_cast("long")
    rating_labels = (
        pages.select("url", path_doc_id.alias("doc_id"))
        .join(rated_domains(spark, data_dir), "doc_id")
        .select("url", F.when(F.col("domain") == "clean", ALLOW).otherwise(BLOCK))
    )
    labelled_urls = rule_labels.union(
        rating_labels.join(rule_labels, "url", "left_anti")
    )
    return classify_urls(pages, manual_rules, mine_rules(labelled_urls))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on three quarters of the corpus and apply it to every document."""
    docs = tables.read_documents(spark, data_dir)
    vocabulary = read_vocabulary(tables.get_tokenizer_path(LANGUAGE_VOCABULARY))
    model = fit_languages(docs.filter(~_is_held_out(4)), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(4), "lang_pred", "score"
    )


def fit_target_mixture(
    docs: DataFrame, data_dir: str, budget: float, max_rate: float
) -> Mixture:
    """Fit sampling rates to tempered source weights and `DOMAIN_WEIGHTS`, using `data_dir` labels.

    If the weights are infeasible, emit a `MissedTargetsWarning` and return the closest rates.
    """
    classifier = fit_domains(
        docs, rated_domains(docs.sparkSession, data_dir), list(DOMAIN_WEIGHTS)
    )
    source_weights = tempered_weights(docs, SOURCE_EXPONENT)
    mixture = fit_mixture(
        docs, classifier, DOMAIN_WEIGHTS, source_weights, budget, max_rate
    )
    mixture.warn_if_missed()
    return mixture


def rated_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `domain` of each rated `doc_id`, or null where the ratings are inconclusive."""
    quality, toxic = F.col("quality"), F.col("toxic")
    domain = (
        F.when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((quality == 1) & (toxic == 0), "clean")
    )
    return tables.read_labels(spark, data_dir).select("doc_id", domain.alias("domain"))


def round_trip_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files (to scratch by default), read them back and summarize each document."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, tables.get_tokenizer_path(TOKENIZER), END_ID)
    tokenized_docs = read_token_files(docs.sparkSession, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the fold held out from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
