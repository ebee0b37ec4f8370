"""Order-dependent computations within groups that may be too large for one task.

A plain window sorts a whole group in one task. These operators work in two stages instead: first
within each `bucket` of a group, then across one or two rows per bucket. A bucket must be a
contiguous range of the sort order, such as the hour of a timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the smallest row per key, comparing the other columns left to right with nulls last."""
    value_cols = [name for name in df.columns if name != key]
    sort_fields = [
        field
        for name in value_cols
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    min_rows = df.groupBy(key).agg(F.min(F.struct(*sort_fields)).alias("_row"))
    return min_rows.select(
        key, *[F.col("_row")[name].alias(name) for name in value_cols]
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    fill_col: str,
) -> DataFrame:
    """Fill nulls in `fill_col` with the last preceding non-null value in the group, if any.

    Rows are ordered by ascending `bucket`, then by `order_by` within each bucket.
    """
    bucket_keys = [*keys, "_bucket"]
    df = df.withColumn("_bucket", bucket)
    last_non_null = F.max(F.when(F.isnotnull(fill_col), F.struct(*order_by, fill_col)))[
        fill_col
    ]
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_values = (
        df.groupBy(*bucket_keys)
        .agg(last_non_null.alias("_last"))
        .select(
            *bucket_keys,
            F.last("_last", ignorenulls=True).over(preceding_window).alias("_carried"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_filled = df.withColumn(
        fill_col, F.last(fill_col, ignorenulls=True).over(bucket_window)
    )
    filled = lookup_join(bucket_filled, carryover_values, bucket_keys).withColumn(
        fill_col, F.coalesce(fill_col, "_carried")
    )
    return filled.drop("_bucket", "_carried")


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the next row's `value` as `output_col`, which is null for the last row of each group.

    `value` itself must never be null.
    """
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    flagged = df.select(
        "*",
        F.lead(value).over(bucket_window).alias(output_col),
        (F.row_number().over(bucket_window) == 1).alias("_opens"),
    ).withColumn("_closes", F.col(output_col).isNull())
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    bucket_last_rows = (
        flagged.filter(F.col("_opens") | F.col("_closes"))
        .withColumn(output_col, F.lead(value).over(group_window))
        .filter("_closes")
    )
    return (
        flagged.filter(~F.col("_closes"))
        .unionByName(bucket_last_rows)
        .drop("_opens", "_closes")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` per group, including the current row, as `output_col`.

    Rows are ordered by ascending `bucket`, then by `order_by` within each bucket.
    """
    bucket_keys = [*keys, "_bucket"]
    df = df.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *bucket_keys,
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_offset"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_totals = df.withColumn(output_col, F.sum(amount).over(bucket_window))
    totals = lookup_join(partial_totals, offsets, bucket_keys).withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return totals.drop("_bucket", "_offset")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the exact `median` of an integer column per group, ignoring nulls.

    For an even count, the two middle values are averaged. Spark's built-in exact percentile is
    avoided because it holds all values of a group in one task.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    bucket = F.floor(F.col(value_col) / bucket_width)
    cumulative_counts = with_running_total(
        counts, keys, bucket, [value_col], F.col("count"), "_reached"
    )
    preceding_count = F.col("_reached") - F.col("count")
    group_size = F.col("_size")
    return (
        lookup_join(cumulative_counts, group_sizes, keys)
        .filter(
            (2 * preceding_count <= group_size) & (2 * F.col("_reached") >= group_size)
        )
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
