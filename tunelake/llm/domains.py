"""Naive Bayes domain classifier, trained on a labelled table with DataFrame operations.

Each text is represented as a set of words. Only words whose frequency differs significantly between
domains get individual weights, since noise from the other words would dominate in long texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.identity import DOCUMENT_KEY, select_with_document_key
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled

# Minimum G statistic, per domain, for a word to be selected as a feature.
_SIGNIFICANCE = 7.0
# Minimum Jaccard similarity of five-word shingles for two examples to be near duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_EXAMPLES_PER_TASK = 2_000


@dataclass(frozen=True)
class DomainClassifier:
    """Scores a domain as its log prior + a base weight per distinct word + `weights` by `word`."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    per_word: tuple[float, ...]
    weights: DataFrame

    def memberships(self, docs: DataFrame, source: Column | None = None) -> DataFrame:
        """Return each document's `n_rows`, `n_tokens` (word count) and per-domain `posteriors`.

        A null or empty text has no tokens and gets the priors. Duplicate rows are collapsed into
        one document, which keeps their minimum `source`.
        """
        words = F.col("words")
        passthrough_cols = [*DOCUMENT_KEY, "source", "n_tokens", "n_distinct"]
        doc_words = (
            select_with_document_key(
                docs,
                F.lit(source).cast("string").alias("source"),
                _split_words().alias("words"),
            )
            .withColumns({"n_tokens": F.size(words), "words": F.array_distinct(words)})
            .withColumn("n_distinct", F.size(words))
            .select(*passthrough_cols, F.posexplode_outer(words).alias("place", "word"))
        )
        is_first = F.zeroifnull("place") == 0
        domain_ids = range(len(self.domains))
        weight_sums = [
            F.zeroifnull(F.sum(F.col("weights")[k])) / F.count_if(is_first)
            for k in domain_ids
        ]
        scores = [
            self.log_priors[k] + self.per_word[k] * F.col("n_distinct") + weight_sums[k]
            for k in domain_ids
        ]
        exp_scores = F.transform(
            "scores", lambda score: F.exp(score - F.array_max("scores"))
        )
        normalizer = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        return (
            # The weights are capped at `max_words` rows, so they are safe to broadcast.
            doc_words.withColumn("word", F.xxhash64("word"))
            .join(F.broadcast(self.weights), "word", "left")
            .filter(is_first | F.col("weights").isNotNull())
            .groupBy(*DOCUMENT_KEY, "n_tokens", "n_distinct")
            .agg(
                F.min("source").alias("source"),
                F.count_if(is_first).alias("n_rows"),
                F.array(*scores).alias("scores"),
            )
            .withColumn("odds", exp_scores)
            .withColumn("posteriors", F.transform("odds", lambda x: x / normalizer))
            .select(
                *DOCUMENT_KEY,
                "source",
                "n_rows",
                F.col("n_tokens").cast("long"),
                "posteriors",
            )
        )


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    sample_size: int = 20_000,
    max_words: int = 50_000,
) -> DomainClassifier:
    """Train a classifier for `domains` on (`doc_id`, `domain`) labels and the documents' full text.

    At most `sample_size` labels are used, sampled by hash. Labels with a null or unlisted domain
    are ignored, and duplicate labels and texts count once. Domains without examples are dropped,
    unless no domain has any, in which case all are equally likely for every text.
    """
    sample = (
        labels.select("doc_id", "domain")
        .filter(F.col("domain").isin(list(domains)))
        .distinct()
        .orderBy(F.xxhash64("doc_id", "domain"))
        .limit(sample_size)
    )
    with workspace(docs.sparkSession) as base_spool:

        def spool(df: DataFrame) -> DataFrame:
            """Coalesce and spool. Shuffle partitions are sized for the corpus, not the sample."""
            return base_spool(df.coalesce(1 + sample_size // _EXAMPLES_PER_TASK))

        examples = docs.select("doc_id", "text").join(
            broadcast_if_small(spool(sample)), "doc_id"
        )
        examples = spool(_deduplicate_examples(examples, spool))
        class_sizes = dict(
            examples.groupBy("domain").count().collect()
        ) or dict.fromkeys(domains, 1)
        domains = tuple(domain for domain in domains if domain in class_sizes)
        domain_counts = F.array(
            *[F.count_if(F.col("domain") == domain) for domain in domains]
        )
        word_counts = spool(
            examples.select(
                "domain", F.explode(F.array_distinct(_split_words())).alias("word")
            )
            .groupBy(F.xxhash64("word").alias("word"))
            .agg(domain_counts.alias("counts"), F.count("*").alias("total"))
        )
        totals = [total + 1 for total in _domain_totals(word_counts, len(domains))]
        proportions = [total / sum(totals) for total in totals]
        features = spooled(
            _select_discriminative_words(word_counts, proportions, max_words)
        )

    feature_totals = _domain_totals(features, len(domains))
    base_weights = tuple(
        math.log(1 - count / total) for count, total in zip(feature_totals, totals)
    )
    # Additive smoothing: one pseudocount per word, split across domains in proportion to size.
    weights = [
        F.log((F.col("counts")[k] + proportions[k]) / totals[k]) - base_weights[k]
        for k in range(len(domains))
    ]
    return DomainClassifier(
        domains,
        tuple(math.log(class_sizes[domain]) for domain in domains),
        base_weights,
        features.select("word", F.array(*weights).alias("weights")),
    )


def _split_words() -> Column:
    return F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s"), "")


def _deduplicate_examples(examples: DataFrame, spool: Spool) -> DataFrame:
    """Keep about one (`domain`, `text`) row per group of near duplicates.

    Their repeated words would otherwise look discriminative. Near duplicates usually share the
    minimum or maximum hash of their five-word shingles, so each example is compared with the first
    that shares one or both. It is dropped only if it is verified as similar to such an original,
    which is then kept.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
    hashes = F.array_distinct(
        F.transform(starts, lambda pos: F.xxhash64(F.slice(words, pos, 5)))
    )
    hash_bounds = {"lowest": F.array_min("hashes"), "highest": F.array_max("hashes")}
    shingled = spool(
        examples.select(F.xxhash64("domain", "text").alias("example"), "domain", "text")
        .distinct()
        .withColumn("words", _split_words())
        .withColumn("hashes", hashes)
        .withColumns(hash_bounds)
        .drop("words")
    )
    blocking_keys = [
        F.xxhash64("domain", *cols) for cols in (["lowest"], ["highest"], hash_bounds)
    ]
    keyed = shingled.select("example", F.explode(F.array(*blocking_keys)).alias("key"))
    candidates = spool(
        lookup_join(
            keyed, keyed.groupBy("key").agg(F.min("example").alias("original")), ["key"]
        )
        .filter(F.col("example") != F.col("original"))
        .select("example", "original")
        .distinct()
    )
    shingle_sets = shingled.select("example", "hashes")
    original_ids = candidates.select("original").distinct()
    originals = spool(
        shingle_sets.toDF("original", "others").join(original_ids, "original")
    )
    overlap = F.size(F.array_intersect("hashes", "others"))
    duplicates = spool(
        shingle_sets.join(candidates, "example")
        .join(broadcast_if_small(originals, 64 + 8 * F.size("others")), "original")
        .filter(
            overlap / (F.size("hashes") + F.size("others") - overlap)
            >= _NEAR_DUPLICATE_THRESHOLD
        )
        .groupBy("example")
        .agg(F.min("original").alias("original"))
    )
    ids_to_drop = duplicates.select("example").subtract(
        duplicates.select("original").distinct()
    )
    return shingled.join(ids_to_drop, "example", "left_anti").select("domain", "text")


def _domain_totals(word_counts: DataFrame, num_domains: int) -> list[int]:
    sums = word_counts.agg(
        *[F.sum(F.col("counts")[k]) for k in range(num_domains)]
    ).first()
    return [total or 0 for total in sums]


def _select_discriminative_words(
    word_counts: DataFrame, proportions: Sequence[float], max_words: int
) -> DataFrame:
    """Select the words whose domain distribution deviates most from `proportions`, by G-test."""
    g_statistic = F.lit(0.0)
    for k, proportion in enumerate(proportions):
        observed = F.col("counts")[k]
        g_statistic += (
            2
            * observed
            * F.log(F.greatest(observed, F.lit(1)) / (F.col("total") * proportion))
        )
    significant = word_counts.filter(g_statistic >= _SIGNIFICANCE * len(proportions))
    return significant.orderBy(g_statistic.desc(), "word").limit(max_words)
