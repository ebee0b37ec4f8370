"""Temp views that let analysts query the feeds and star schema tables with SQL."""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunelake.sources import feeds
from tunelake.sources.lake import Lake
from tunelake.sources.table import IncompleteTableError
from tunelake.star.tables import StarSchema

# Example Spark SQL query. The day is derived from `ts` to avoid joining the time dimension.
DAILY_REPORT = """
SELECT year, month, day(date_from_unix_date(try_cast(floor(ts / 86400000) AS int))) AS day, level,
       count(*) AS fact_rows,
       count(DISTINCT song_id) AS songs,
       count(DISTINCT artist_id) AS artists,
       count(DISTINCT user_id) AS users
FROM songplays_table
GROUP BY ALL
"""

# Example queries: the first needs only the feeds, the second only the stored catalog tables.
MATCHES_IN_FEEDS = """
SELECT artist_id, count(*) AS pairs, count(DISTINCT song_id) AS songs
FROM log_feed JOIN catalog_feed ON song = title AND artist = artist_name AND length = duration
WHERE page = 'NextSong'
GROUP BY artist_id
"""

SONGS_UNDER_ALL_NAMES = """
SELECT artist_id, count(*) AS pairs, count(DISTINCT song_id) AS songs
FROM songs_table JOIN artists_table USING (artist_id)
GROUP BY artist_id
"""

_VIEW_NAMES = (
    "catalog_feed",
    "log_feed",
    *(f"{name}_table" for name in StarSchema._fields),
)


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temp views, replacing any existing views with the same names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_feeds(catalog: DataFrame, events: DataFrame) -> None:
    """Register the raw feeds as `catalog_feed` and `log_feed`."""
    register_views({"catalog_feed": catalog, "log_feed": events})


def register_star(star: StarSchema) -> None:
    """Register the five tables under their directory names, such as `songplays_table`."""
    register_views({f"{name}_table": df for name, df in star._asdict().items()})


def run_sql(
    spark: SparkSession,
    statement: str,
    input_root: str | None = None,
    lake_root: str | None = None,
    catalog_pattern: str = feeds.CATALOG_PATTERN,
    log_pattern: str = feeds.LOG_PATTERN,
    options: feeds.ReadOptions = feeds.DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Run a SQL statement over the feeds and stored tables that exist under the given roots.

    Missing or partially written sources are not registered as views, so a statement fails on
    them only if it references them.
    """
    readers = {}
    if input_root:
        for name, reader, pattern in (
            ("catalog_feed", feeds.read_catalog, catalog_pattern),
            ("log_feed", feeds.read_log, log_pattern),
        ):
            readers[name] = partial(reader, spark, input_root, pattern, options)
    if lake_root:
        readers |= {t.name: t.read for t in Lake(spark, lake_root).tables if t.exists()}
    for name in _VIEW_NAMES:
        spark.catalog.dropTempView(name)
    for name, reader in readers.items():
        with suppress(FileNotFoundError, IncompleteTableError):
            reader().createTempView(name)
    return spark.sql(statement)
