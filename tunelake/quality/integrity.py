"""Checks for the primary and foreign key constraints that the star schema doesn't enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import empty_as_null
from tunelake.sources.scratch import spooled
from tunelake.star.tables import StarSchema


def check_referential_integrity(star: StarSchema) -> DataFrame:
    """Count the rows `checked` and the `orphans` in both directions of each relationship.

    Rows with a null key or an empty artist id always count as orphans.
    """
    fact = spooled(star.songplays.select("user_id", "ts"))
    checks = [
        _check_foreign_key(
            "songs", star.songs, "artists", star.artists, empty_as_null("artist_id")
        ),
        _check_foreign_key("fact", fact, "users", star.users, F.col("user_id")),
        _check_foreign_key("fact", fact, "time", star.time, F.col("ts")),
    ]
    return reduce(DataFrame.unionByName, checks)


def _check_foreign_key(
    left_name: str, left: DataFrame, right_name: str, right: DataFrame, key: Column
) -> DataFrame:
    """Count orphans on both sides with one aggregation by key, which reduces hot keys early."""

    def tag_keys(df: DataFrame, in_left: int, in_right: int) -> DataFrame:
        return df.select(
            key.alias("key"),
            F.lit(in_left).alias("here"),
            F.lit(in_right).alias("there"),
        )

    def count_orphans(check_name: str, source_col: str, target_col: str) -> Column:
        is_orphan = F.col("key").isNull() | (F.col(target_col) == 0)
        return F.struct(
            F.lit(check_name).alias("check_name"),
            F.coalesce(F.sum(source_col), F.lit(0)).alias("checked"),
            F.coalesce(F.sum(F.when(is_orphan, F.col(source_col))), F.lit(0)).alias(
                "orphans"
            ),
        )

    checks = F.array(
        count_orphans(f"{left_name}_to_{right_name}", "here", "there"),
        count_orphans(f"{right_name}_to_{left_name}", "there", "here"),
    )
    return (
        tag_keys(left, 1, 0)
        .unionByName(tag_keys(right, 0, 1))
        .groupBy("key")
        .agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
        .agg(checks.alias("directions"))
        .select(F.inline("directions"))
    )


def find_key_conflicts(
    songs: DataFrame, artists: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the duplicate ids in each dimension and the columns in which their rows differ."""
    return (
        _find_dimension_conflicts("songs", songs, "song_id")
        .unionByName(_find_dimension_conflicts("artists", artists, "artist_id"))
        .unionByName(_find_dimension_conflicts("users", users, "user_id"))
    )


def _find_dimension_conflicts(
    dimension: str, df: DataFrame, id_column: str
) -> DataFrame:
    def name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    attributes = [name for name in df.columns if name != id_column]
    return (
        df.groupBy(F.col(id_column).alias("id"))
        .agg(
            F.count("*").alias("row_count"),
            F.concat_ws(",", *map(name_if_conflicting, attributes)).alias("differing"),
        )
        .filter(F.col("row_count") > 1)
        .select(F.lit(dimension).alias("dimension"), "*")
    )
