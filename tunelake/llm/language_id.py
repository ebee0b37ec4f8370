"""Language identification using unigram models that marginalise over all segmentations of a text.

Each language has its own distribution over the pieces of a fixed, public vocabulary, fitted by
expectation maximisation (EM; Kudo, 2018). A text is assigned to the language with the highest
probability summed over all of its segmentations. The vocabulary itself is never modified.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    flatten_bytes,
    chunk_ranges,
    release_memory,
    split_batches,
)
from tunelake.llm.lattice import (
    Trie,
    build_trie,
    expected_counts,
    split_independent_runs,
    log_likelihoods,
)
from tunelake.llm.workspace import workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Weight of the uniform distribution mixed into each model, so unseen pieces favour no language.
_SMOOTHING = 0.01
_TEXT_BYTES_PER_STEP = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of shape (pieces, languages), and the log prior of each language."""

    trie: Trie
    languages: tuple[str, ...]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its posterior, `score`.

        The result is `und` with a score of 0 if the text is null or contains no letters, or if the
        model has no languages. Ties are broken alphabetically.
        """
        # The broadcast size is bounded by the vocabulary size times `MAX_LANGUAGES`.
        model_bc = spark.sparkContext.broadcast(
            (tuple(self.trie), self.log_probs, self.log_priors)
        )
        labels = pa.array([*self.languages, UNDETERMINED])

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            trie, log_probs, log_priors = model_bc.value
            label_ids = np.full(len(texts), len(log_priors))
            scores = np.zeros(len(texts))
            has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            chunks = (
                chunk_ranges(flatten_bytes(texts)[1], _TEXT_BYTES_PER_STEP)
                if len(log_priors)
                else []
            )
            for start, end in chunks:
                rows = np.flatnonzero(has_letter[start:end])
                log_joint = log_priors + _text_log_likelihoods(
                    Trie(*trie), texts[start:end], log_probs
                )
                odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))[rows]
                label_ids[start + rows], scores[start + rows] = odds.argmax(
                    axis=1
                ), 1 / odds.sum(axis=1)
            release_memory()
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["lang_pred", "score"]
            )

        return predict_language(text)


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a byte-level vocabulary file of `<base64 piece> <rank>` lines."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


def fit_languages(
    labelled: DataFrame,
    pieces: Sequence[bytes],
    sample_size: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on rows with non-null `text` and `lang`. Other columns are ignored.

    Languages with more than `sample_size` rows are downsampled by text hash to roughly that many
    full texts. Rows are not deduplicated, and empty input gives a model with no languages.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("lang", "text").dropna()
    lang_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    trie = build_trie(pieces)
    log_probs = np.full(
        (len(pieces), len(lang_counts)), -np.log(len(pieces)), np.float32
    )
    if lang_counts:
        lang_idx = (
            F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
        )
        is_sampled = (
            F.pmod(F.xxhash64("text"), F.lit(list(lang_counts.values()))[lang_idx])
            < sample_size
        )
        sample = labelled.filter(is_sampled).select(lang_idx.alias("language"), "text")
        trie_bc = spark.sparkContext.broadcast(tuple(trie))
        with workspace(spark) as spool:
            runs = spool(_count_runs(sample, trie_bc))
            for _ in range(iterations):
                log_probs = _run_em_step(runs, trie_bc, log_probs)
    return LanguageModel(
        trie, tuple(lang_counts), log_probs, np.log(list(lang_counts.values()))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

    There is no shuffle, so null ids and duplicate rows are preserved. See `LanguageModel.predict`
    for how null text, empty text and ties are handled.
    """
    prediction = model.predict(docs.sparkSession, F.col("text")).alias("predicted")
    return docs.select("doc_id", prediction).select("doc_id", "predicted.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows with no letters are always dropped.
    All columns are preserved.
    """
    prediction = model.predict(docs.sparkSession, F.col("text"))
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _count_runs(sample: DataFrame, trie_bc: Broadcast) -> DataFrame:
    def count_batch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            for language, rows in _split_by_language(batch):
                runs, _ = split_independent_runs(Trie(*trie_bc.value), rows["text"])
                distinct_runs, counts = runs.value_counts().flatten()
                languages = np.full(len(distinct_runs), language, np.int32)
                yield pa.record_batch(
                    {"language": languages, "run": distinct_runs, "n": counts}
                )

    partial_counts = sample.mapInArrow(
        count_batch_runs, "language int, run binary, n long"
    )
    return partial_counts.groupBy("language", "run").agg(F.sum("n").alias("n"))


def _run_em_step(
    runs: DataFrame, trie_bc: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. The driver collects at most one value per piece and language."""
    log_probs_bc = runs.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(log_probs.T)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*trie_bc.value)
        totals = np.zeros(log_probs_bc.value.shape)
        for batch in batches:
            for language, rows in _split_by_language(batch):
                weights = rows["n"].to_numpy()
                lang_log_probs = log_probs_bc.value[language]
                totals[language] += expected_counts(
                    trie, rows["run"], weights, lang_log_probs
                )
        language, piece = np.nonzero(totals)
        yield pa.record_batch(
            {"language": language, "piece": piece, "n": totals[language, piece]}
        )

    partial_counts = runs.mapInArrow(run_e_step, "language long, piece long, n double")
    aggregated = partial_counts.groupBy("piece", "language").agg(F.sum("n")).toArrow()
    piece, language, count = (column.to_numpy() for column in aggregated.columns)
    counts = np.zeros(log_probs.shape)
    counts[piece, language] = count
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts)).astype(
        np.float32
    )


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _text_log_likelihoods(
    trie: Trie, texts: pa.Array, log_probs: np.ndarray
) -> np.ndarray:
    """Return a log-likelihood matrix of shape (texts, languages)."""
    runs, offsets = split_independent_runs(trie, texts)
    runs = runs.dictionary_encode()
    run_ids = runs.indices.to_numpy()
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(texts), log_probs.shape[1]))
    for language, run_scores in enumerate(
        log_likelihoods(trie, runs.dictionary, log_probs).T
    ):
        totals[nonempty_idx, language] = np.add.reduceat(
            run_scores.take(run_ids), offsets[nonempty_idx]
        )
    return totals
