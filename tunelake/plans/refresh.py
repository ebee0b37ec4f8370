"""Rebuild the star schema from the complete feeds. Every write fully overwrites its table.

The five writes do not share a transaction. To recover from a run interrupted between writes, rerun
it. If it was given a `run_id`, which identifies one fixed input, the retry skips the tables that
the first attempt completed. Until then, reads of a partially written table fail.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.concurrency import run_concurrently
from tunelake.operators.sizing import bounded_writes
from tunelake.sources import feeds
from tunelake.sources.feeds import (
    CATALOG_PATTERN,
    DEFAULT_READ_OPTIONS,
    LOG_PATTERN,
    ReadOptions,
)
from tunelake.sources.lake import Lake
from tunelake.sources.scratch import spooled
from tunelake.sources.table import Table
from tunelake.star import dimensions, facts
from tunelake.star.plays import plays


def full_refresh(
    lake: Lake,
    input_root: str,
    catalog_pattern: str = CATALOG_PATTERN,
    log_pattern: str = LOG_PATTERN,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
    run_id: str | None = None,
) -> None:
    """Load the JSON catalog, then load the JSON log against the stored songs and artists.

    Both feeds are parsed once up front and materialized in the shared scratch folder, so invalid
    input fails before any table is overwritten and executor loss doesn't trigger a second parse.
    """
    catalog = feeds.read_catalog(lake.spark, input_root, catalog_pattern, options)
    events = feeds.read_log(lake.spark, input_root, log_pattern, options)
    refresh(lake, spooled(catalog), spooled(select_required_plays(events)), run_id)


def load_catalog(
    lake: Lake,
    input_root: str,
    pattern: str = CATALOG_PATTERN,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> None:
    """Overwrite the songs and artists tables from the JSON catalog."""
    store_catalog(
        lake, spooled(feeds.read_catalog(lake.spark, input_root, pattern, options))
    )


def load_log(
    lake: Lake,
    input_root: str,
    pattern: str = LOG_PATTERN,
    options: ReadOptions = DEFAULT_READ_OPTIONS,
) -> None:
    """Overwrite users, time and songplays from the JSON log and the stored songs and artists."""
    events = feeds.read_log(lake.spark, input_root, pattern, options)
    store_log(lake, spooled(select_required_plays(events)))


def select_required_plays(events: DataFrame) -> DataFrame:
    """Select the log rows and columns needed to build users, time and songplays."""
    fields = dict.fromkeys(["page", *dimensions.USER_FIELDS, *facts.PLAY_FIELDS])
    return plays(events).select(*fields)


def refresh(
    lake: Lake, catalog: DataFrame, events: DataFrame, run_id: str | None = None
) -> None:
    """Overwrite all five tables from typed records."""
    store_catalog(lake, catalog, run_id)
    store_log(lake, events, run_id)


def store_catalog(lake: Lake, catalog: DataFrame, run_id: str | None = None) -> None:
    """Overwrite the songs and artists tables from typed catalog records."""
    run_concurrently(
        lake.spark,
        _make_write_task(lake.songs, dimensions.songs(catalog), run_id),
        _make_write_task(lake.artists, dimensions.artists(catalog), run_id),
    )


def store_log(lake: Lake, events: DataFrame, run_id: str | None = None) -> None:
    """Overwrite users, time and songplays from typed events and the stored songs and artists."""
    writes = plan_log_writes(lake, events, run_id)
    with bounded_writes(events):
        run_concurrently(lake.spark, *writes)


def plan_log_writes(
    lake: Lake, events: DataFrame, run_id: str | None
) -> list[Callable[[], None]]:
    """Return the independent write tasks that `store_log` runs: users, time and songplays."""
    songs = lake.songs.read()
    artists = lake.artists.read()

    def write_songplays() -> None:
        if not (run_id and lake.songplays.has_applied(_change_id(run_id))):
            _make_write_task(
                lake.songplays, facts.songplays(events, songs, artists), run_id
            )()

    return [
        _make_write_task(lake.users, dimensions.users(events), run_id),
        _make_write_task(lake.time, dimensions.time(events), run_id),
        write_songplays,
    ]


def is_complete(lake: Lake, run_id: str) -> bool:
    """Check whether all five tables were written by this run."""
    return all(table.has_applied(_change_id(run_id)) for table in lake.tables)


def count_rows_by_table(lake: Lake) -> DataFrame:
    """Return each table's `row_count` and distinct `id_count` (song ids for the fact table)."""
    id_columns = ("song_id", "artist_id", "user_id", "ts", "song_id")
    table_counts = [
        table.read().select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("id_count"),
        )
        for table, id_column in zip(lake.tables, id_columns, strict=True)
    ]
    return reduce(DataFrame.unionByName, table_counts)


def count_rows_by_month(lake: Lake) -> DataFrame:
    """Return the `row_count` of each month partition in the time and songplays tables."""
    time, songplays = (
        table.read().select(F.lit(table.name).alias("table_name"), "year", "month")
        for table in (lake.time, lake.songplays)
    )
    return (
        time.unionByName(songplays)
        .groupBy(*time.columns)
        .agg(F.count("*").alias("row_count"))
    )


def _make_write_task(
    table: Table, df: DataFrame, run_id: str | None
) -> Callable[[], None]:
    return partial(table.overwrite, df, _change_id(run_id) if run_id else None)


def _change_id(run_id: str) -> str:
    """Prefix the run id so it can't collide with a delivery that has the same id, such as a date."""
    return f"refresh-{run_id}"
