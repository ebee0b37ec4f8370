"""Count, generate and number duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.sizing import get_shuffle_partitions

COPIES_PER_CHUNK = 50_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`. Nulls compare equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def explode_copies(
    df: DataFrame, output_col: str = "copy", chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `copies` times, numbered from 1 in `output_col`.

    Rows with more than `chunk` copies are split across tasks, each generating one range of copy
    numbers. The other rows are not shuffled.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first")
    single_chunk_rows = df.filter(copies.between(1, chunk)).withColumn(
        "_first", F.lit(1)
    )
    multi_chunk_rows = (
        df.filter(copies > chunk)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_numbers = F.sequence(chunk_start, F.least(copies, chunk_start + (chunk - 1)))
    return (
        single_chunk_rows.unionByName(multi_chunk_rows)
        .withColumn(output_col, F.explode(copy_numbers))
        .drop("copies", "_first")
    )


def number_copies(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Number each set of identical rows from 1 in `copy`, keeping all rows.

    Duplicates are counted before the shuffle and regenerated after it to avoid skewed tasks.
    """
    return explode_copies(count_copies(df), chunk=chunk)
