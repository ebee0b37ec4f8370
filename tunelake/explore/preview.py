"""Helpers for previewing and sampling a feed or table."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import is_non_empty
from tunelake.schemas import INT, TEXT, record


def first_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Return up to `n` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.limit(n)


def show_rows(df: DataFrame, n: int = 20) -> None:
    """Print `n` rows without truncating their values."""
    df.show(n, truncate=False)


def preview_as_pandas(df: DataFrame, n: int = 20) -> pd.DataFrame:
    """Collect up to `n` arbitrary rows into a pandas DataFrame, for use in notebooks."""
    return first_rows(df, n).toPandas()


def describe_schema(df: DataFrame) -> DataFrame:
    """Return a DataFrame's schema as rows of `field`, `data_type` and `position`."""
    fields = [
        (name, data_type, position)
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.sparkSession.createDataFrame(
        fields, record(field=TEXT, data_type=TEXT, position=INT)
    )


def sample_by_listener(events: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample about `fraction` of the identified users and return all of their events.

    Sampling uses a hash of the user ID, so it is deterministic, consistent across deliveries and
    needs no shuffle. A larger fraction includes all users sampled by a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "userId"), 11) / 2.0**53
    )
    return events.where(is_non_empty("userId") & (normalized_hash < fraction))
