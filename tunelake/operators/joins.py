"""Skew-tolerant joins between large DataFrames and per-key lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.sources.scratch import checkpoint, spooled


def lookup_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate with null-safe equality, letting Spark split hot keys.

    Adaptive query execution splits a skewed join only if each side reads directly from its own
    shuffle. An aggregate joined on its grouping columns reuses its partitioning instead, so all
    rows of a hot key end up in one task. Null-safe equality partitions on different expressions, so
    the aggregate is reshuffled, or broadcast if it is small enough.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        per_key.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in the much larger `existing` table. Nulls compare equal.

    The existing keys are first filtered to the incoming keys, so for a small batch the table is
    scanned but never shuffled. The incoming keys are deduplicated because Spark cannot split a hot
    key on the right side of a semi join.
    """
    matched_keys = lookup_join(
        existing.select(*keys), rows.select(*keys).distinct(), keys, "left_semi"
    )
    return lookup_join(rows, matched_keys, keys, "left_anti")


def with_group_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's `value_col` total, without moving a group to one task."""
    rows = checkpoint(rows)
    totals = rows.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    with_share = lookup_join(rows, totals, keys).withColumn(
        output_col, F.col(value_col) / F.col("_total")
    )
    return with_share.drop("_total")


def split_large_groups(
    rows: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups (at most `max_group_size` rows) and large groups.

    The second result is None if there are no large groups. Counting reads only the key columns,
    and the split lets small groups use a cheaper query plan.
    """
    hot_keys = spooled(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_group_size)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return rows, None
    return lookup_join(rows, hot_keys, keys, "left_anti"), lookup_join(
        rows, hot_keys, keys, "left_semi"
    )
