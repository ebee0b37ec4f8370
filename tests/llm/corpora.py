"""Builders for small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash high low node group size copies rate score position term line place word words "
    "n_tokens lang_pred fingerprint tokens verdict rule host path start count spans"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, plus extras that collide with operator columns."""
    data = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in types
    }
    return spark.createDataFrame(data).coalesce(3).withColumns(extra_columns)


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def random_text(
    rng: random.Random,
    num_words: int,
    alphabet: str = "abcdefghé",
    max_word_length: int = 5,
) -> str:
    lengths = (rng.randint(1, max_word_length) for _ in range(num_words))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "Zwölf 🎵 Βάρκες\r\n12",
        random_text(rng, 40_000),
        "z" * 30_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = first_id + 50, random_text(rng, 30)
    duplicate_id_rows = [(first_id + 51, random_text(rng, 20)) for _ in range(2)]
    return [
        *rows,
        (None, random_text(rng, 25)),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
    ]


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    data = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*data.to_pydict().values()))
