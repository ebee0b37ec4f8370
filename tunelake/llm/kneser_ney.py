"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), unpruned.

Text is tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end token.

Spark counts the highest-order n-grams. Each task aggregates one shard of one order, writes it as a
sorted hash array, and emits partial counts for the next lower order: every n-gram adds one left
extension to its suffix and one successor to its prefix. An entry therefore holds an n-gram's
adjusted count and its context statistics: the sum of its successors' counts and the number of
successors with counts of 1, 2 and 3+. To avoid skew from frequent words or phrases, shards are
partitioned by the hash of the full n-gram and counts are pre-aggregated before every shuffle.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import parcels
from tunelake.llm.arrays import split_batches, hash_words
from tunelake.llm.hash_arrays import HashTable, Shard, hash_rows, write_shard
from tunelake.llm.task_files import read_file_bytes, is_local_file, new_file
from tunelake.sources.files import FileSystemClient

# Word id 0 is reserved for out-of-vocabulary words, and id 1 for the start token.
_START, _FIRST_WORD = 1, 2
_END_HASH = 0
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_TEXT_BYTES_PER_STEP = 4 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """The storage location and summary statistics of a model's tables.

    `discounts` holds each order's discounts for counts of 1, 2 and 3+. `root` holds the successor
    statistics of the empty context.
    """

    folder: str
    order: int
    tokens: int
    words: int
    word_shards: int
    shards: int
    discounts: list[list[float]]
    root: list[int]


def load_ngrams(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that `fit_ngrams` wrote to `folder`."""
    folder = FileSystemClient(spark, folder).qualified(folder)
    metadata = json.loads(read_file_bytes(f"{folder}/model.json").tobytes())
    return NgramModel(**metadata | {"folder": folder})


def fit_ngrams(
    docs: DataFrame, folder: str, order: int = 3, shard_tokens: int = 750_000
) -> NgramModel:
    """Fit a model on the full `text` of every row and write it to a new folder on shared storage.

    Null or empty text yields only the end token. Rows are not deduplicated, and empty input gives
    a model with an empty vocabulary. `shard_tokens` limits per-task memory, not model size.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    fs = FileSystemClient(spark, folder)
    if any(fs.names(folder)):
        raise FileExistsError(f"{folder} is not empty")
    folder = fs.qualified(folder)
    for n in range(order + 1):
        fs.make_folder(_table(folder, n))

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_shards = 1 + total_bytes // (8 * shard_tokens)
    counts_df = texts.mapInArrow(partial(_count_words, word_shards), parcels.SCHEMA)
    _apply_per_shard(
        counts_df, word_shards, partial(_write_vocabulary_shard, folder, word_shards)
    ).count()
    vocab_size, n_tokens, *_ = _collect_count_stats(spark, folder, [0], word_shards)[0]

    shards = 1 + n_tokens // shard_tokens
    count_fn = partial(_count_ngrams, folder, word_shards, order, shards)
    counts_df = texts.mapInArrow(count_fn, parcels.SCHEMA)
    for n in range(order, 0, -1):
        counts_df = _apply_per_shard(
            counts_df,
            shards,
            partial(_write_ngram_shard, folder, shards, n, n == order),
        )
    counts_df.count()

    count_stats = _collect_count_stats(spark, folder, list(range(1, order + 1)), shards)
    n_distinct, total, n_singletons, n_doubletons, *_ = count_stats[0]
    root = [total, n_singletons, n_doubletons, n_distinct - n_singletons - n_doubletons]
    discounts = [_estimate_discounts(stats[2:]) for stats in count_stats]
    model = NgramModel(
        folder, order, n_tokens, vocab_size, word_shards, shards, discounts, root
    )
    with new_file(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

    `score` is the log10 probability of the full text, and `base_score` is the same under a unigram
    model with add-one smoothing. All out-of-vocabulary words map to one token. Null or empty text
    yields only the end token. There is no shuffle, so null ids and duplicate rows are preserved.
    Other columns are ignored.
    """
    is_local = is_local_file(model.folder)
    if not is_local:
        docs.sparkSession.sparkContext.addFile(model.folder, recursive=True)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = (
            model.folder
            if is_local
            else SparkFiles.get(model.folder.rpartition("/")[2])
        )
        vocabulary = HashTable(_table(folder, 0), model.word_shards)
        tables = [
            HashTable(_table(folder, n + 1), model.shards) for n in range(model.order)
        ]
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            hashes, offsets = _tokenize(batch["text"])
            counts, ids = vocabulary.find(hash_rows([hashes]))
            base_scores = np.log10((counts + 1) / (model.tokens + model.words + 1))
            scores = np.log10(
                _probabilities(model, tables, _ngram_windows(ids, offsets, model.order))
            )
            sums = [
                np.add.reduceat(values, offsets[:-1])
                for values in (counts > 0, base_scores, scores)
            ]
            names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            yield pa.record_batch([batch["doc_id"], np.diff(offsets), *sums], names)

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, _SCORES_SCHEMA
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _table(folder: str, n: int) -> str:
    return f"{folder}/{n}-grams" if n else f"{folder}/vocabulary"


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts)
    return np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


def _ngram_windows(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one column of word ids per position."""
    columns = [ids.astype(np.uint64)]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][offsets[:-1]] = _START
    return columns


def _probabilities(
    model: NgramModel, tables: list[HashTable], windows: list[np.ndarray]
) -> np.ndarray:
    """Compute token probabilities, interpolating from a uniform base up to the highest order."""
    probs = np.full(len(windows[0]), 1 / (model.words + 1))
    total = model.root[0]
    backoff_mass = np.dot(model.discounts[0], model.root[1:])
    for n, table in enumerate(tables, 1):
        start_hash = hash_rows([np.array([_START], np.uint64)] * n)
        counts, *context_stats = table.find(
            np.append(start_hash, hash_rows(windows[-n:]))
        )
        discounted = counts[1:] - np.take(
            [0, *model.discounts[n - 1]], counts[1:], mode="clip"
        )
        np.divide(discounted + backoff_mass * probs, total, out=probs, where=total > 0)
        if n < model.order:
            # A token's context is the previous n-gram, or the start padding for a first token.
            context_idx = np.arange(len(probs)) * (windows[-2] != _START)
            backoff_mass = sum(
                discount * count
                for discount, count in zip(model.discounts[n], context_stats[1:])
            )
            total = context_stats[0][context_idx]
            backoff_mass = backoff_mass[context_idx]
    return probs


def _count_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * _TEXT_BYTES_PER_STEP):
        words, counts = np.unique(_tokenize(batch["text"])[0], return_counts=True)
        yield from parcels.pack(
            [words], [counts.astype(np.uint64)], shards
        ).to_batches()


def _write_vocabulary_shard(
    folder: str, shards: int, number: int, arrived: pa.Table
) -> pa.Table:
    """Write each word's count and id. Frequent words get small ids, which compress well."""
    words, counts = parcels.unpack(arrived, 2)
    hashes, _, (counts,) = parcels.sum_by_key([words], [counts])
    rank = np.argsort(np.argsort(~counts, kind="stable"))
    ids = (_FIRST_WORD + number + shards * rank).astype(np.uint64)
    write_shard(_table(folder, 0), number, hashes, [counts, ids])
    return arrived.slice(0, 0)


def _count_ngrams(
    folder: str,
    word_shards: int,
    order: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = HashTable(_table(folder, 0), word_shards)
    for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
        hashes, offsets = _tokenize(batch["text"])
        ngrams = _ngram_windows(vocabulary.find(hash_rows([hashes]))[1], offsets, order)
        yield from parcels.pack(
            ngrams, [np.ones(len(hashes), bool)], shards
        ).to_batches()


def _write_ngram_shard(
    folder: str, shards: int, n: int, highest: bool, number: int, arrived: pa.Table
) -> pa.Table:
    """Write one shard of order `n` and return packed partial counts for order `n - 1`."""
    columns = parcels.unpack(arrived, n + (1 if highest else 5))
    hashes, words, (counts, *context_stats) = parcels.sum_by_key(
        columns[:n], columns[n:]
    )
    del columns
    # N-grams with repeated start tokens only pass raw counts of leading words to lower orders.
    is_padded = words[1] == _START if n > 1 else np.False_
    adjusted = counts * ~is_padded
    write_shard(_table(folder, n), number, hashes, [adjusted, *context_stats])
    if n == 1:
        return arrived.slice(0, 0)
    continuation_counts = parcels.pack(
        words[1:], [np.where(is_padded, counts, adjusted > 0)], shards
    )
    successor_stats = [
        np.zeros(len(adjusted), bool),
        adjusted,
        adjusted == 1,
        adjusted == 2,
        adjusted > 2,
    ]
    return pa.concat_tables(
        [continuation_counts, parcels.pack(words[:-1], successor_stats, shards)]
    )


def _apply_per_shard(
    counts_df: DataFrame, shards: int, write_fn: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply `write_fn` to each shard. Placeholder rows ensure empty shards are written too."""
    placeholders = counts_df.sparkSession.range(shards).select(
        "id", F.lit(0), F.lit(b""), F.lit(b"")
    )

    def process_shard(arrived: pa.Table) -> pa.Table:
        return write_fn(arrived["shard"][0].as_py(), arrived)

    return (
        counts_df.union(placeholders)
        .groupBy("shard")
        .applyInArrow(process_shard, parcels.SCHEMA)
    )


def _collect_count_stats(
    spark: SparkSession, folder: str, orders: list[int], shards: int
) -> list[list[int]]:
    """Return each table's number of nonzero counts, their sum, and counts of counts for 1 to 4."""

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n, shard_id in zip(batch["n"].to_pylist(), batch["id"].to_pylist()):
                shard = Shard(_table(folder, n), shard_id)
                counts, frequencies = shard.palette[0], np.bincount(shard.codes)
                stat_columns = [counts > 0, counts, *(counts == k for k in range(1, 5))]
                rows.append(
                    {
                        "n": n,
                        "figures": [
                            int(frequencies @ column) for column in stat_columns
                        ],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows)

    shards_df = spark.range(shards).withColumn("n", F.explode(F.lit(orders)))
    shard_stats = shards_df.mapInArrow(
        compute_shard_stats, "n long, figures array<long>"
    )
    totals = shard_stats.groupBy("n").agg(
        *[F.sum(F.col("figures")[k]) for k in range(6)]
    )
    return [list(row[1:]) for row in sorted(totals.collect())]


def _estimate_discounts(count_freqs: list[int]) -> list[float]:
    """Estimate three discounts from counts of counts 1 to 4, or use defaults for sparse data."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS
