"""Run the batch jobs on a folder of feed extracts, using a new lake in the shared scratch folder.

Each job returns its output, read back from the lake.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.plans import erasure, incremental, mart, refresh, upserts
from tunelake.sources import extracts
from tunelake.sources.archive import ARCHIVE_READ_OPTIONS, restored_root
from tunelake.sources.lake import Lake
from tunelake.sources.scratch import new_scratch_path
from tunelake.star import dimensions
from tunelake.star import queries as star

DORMANT_BEFORE_MS = int(datetime(2020, 2, 15, tzinfo=timezone.utc).timestamp()) * 1000


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch folder."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON catalog and return the stored songs and artists, tagged with `table_name`."""
    lake = create_scratch_lake(spark)
    root = restored_root(extracts.song_lines(spark, data_dir))
    refresh.load_catalog(lake, root, options=ARCHIVE_READ_OPTIONS)
    songs, artists = (
        table.read().select(F.lit(table.name).alias("table_name"), "*")
        for table in (lake.songs, lake.artists)
    )
    return songs.unionByName(artists, allowMissingColumns=True)


def log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON catalog, then the JSON log, and return the stored fact table."""
    lake = create_scratch_lake(spark)
    root = _restore_feeds(spark, data_dir)
    refresh.load_catalog(lake, root, options=ARCHIVE_READ_OPTIONS)
    refresh.load_log(lake, root, options=ARCHIVE_READ_OPTIONS)
    return lake.songplays.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five tables from the JSON feeds and return their row and distinct id counts."""
    lake = create_scratch_lake(spark)
    refresh.full_refresh(
        lake, _restore_feeds(spark, data_dir), options=ARCHIVE_READ_OPTIONS
    )
    return refresh.count_rows_by_table(lake)


def refresh_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a lake from only the late log and return the row count of each remaining month."""
    lake = _build_lake(spark, data_dir)
    catalog = extracts.song_records(spark, data_dir)
    refresh.refresh(lake, catalog, extracts.late_log_events(spark, data_dir))
    return refresh.count_rows_by_month(lake)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh interrupted after the users write, restart it and return row counts."""
    lake = _build_lake(spark, data_dir)
    run_id = "with-late-log"
    catalog = extracts.song_records(spark, data_dir)
    events = extracts.read_all_log_events(spark, data_dir)

    refresh.store_catalog(lake, catalog, run_id)
    write_users, *_skipped_writes = refresh.plan_log_writes(lake, events, run_id)
    write_users()

    refresh.refresh(lake, catalog, events, run_id)
    return refresh.count_rows_by_table(lake).select("table_name", "row_count")


def songplays_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late log to a lake, simulate a scheduler retry and return the fact table."""
    lake = _build_lake(spark, data_dir)
    late_events = extracts.late_log_events(spark, data_dir)
    for _ in range(2):
        incremental.add_log_delivery(lake, late_events, "late-log")
    return lake.songplays.read()


def songplays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog delivery, simulate a retry and return the backfilled fact rows."""
    lake = _build_lake(spark, data_dir)
    records = extracts.song_updates(spark, data_dir)
    events = extracts.log_events(spark, data_dir)
    for _ in range(2):
        incremental.add_catalog_delivery(lake, records, events, "new-songs")
    return incremental.read_backfilled_songplays(lake, "new-songs")


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current users, upsert the late log, simulate a retry and return the table."""
    table = upserts.current_users_table(spark, new_scratch_path(spark, "current-users"))
    upserts.upsert_users(table, extracts.log_events(spark, data_dir), "log")
    for _ in range(2):
        upserts.upsert_users(
            table, extracts.late_log_events(spark, data_dir), "late-log"
        )
    return table.read().drop("bucket")


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs, upsert the catalog delivery, simulate a retry and return the table."""
    table = create_scratch_lake(spark).songs
    table.overwrite(star.songs_table(spark, data_dir))
    for _ in range(2):
        upserts.upsert_songs(
            table, extracts.song_updates(spark, data_dir), "corrections"
        )
    return table.read()


def listening_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, then publish and return its listening mart."""
    lake = _build_lake(spark, data_dir)
    mart.publish_mart(lake)
    return mart.mart_table(lake).read()


def erase_dormant_users(
    spark: SparkSession, data_dir: str, cutoff_ms: int = DORMANT_BEFORE_MS
) -> DataFrame:
    """Build a lake, erase users inactive since the cutoff and count each remaining user's rows."""
    lake = _build_lake(spark, data_dir)
    erasure.erase_dormant_users(lake, extracts.log_events(spark, data_dir), cutoff_ms)
    users, songplays = (
        table.read().select(F.lit(table.name).alias("table_name"), "user_id")
        for table in (lake.users, lake.songplays)
    )
    return (
        users.union(songplays)
        .groupBy(*users.columns)
        .agg(F.count("*").alias("row_count"))
    )


def roundtrip_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back songs, partitioned by year and artist. Empty artist ids become null."""
    table = create_scratch_lake(spark).songs
    table.overwrite(star.songs_table(spark, data_dir))
    return table.read()


def roundtrip_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the artist dimension as an unpartitioned table."""
    table = create_scratch_lake(spark).artists
    table.overwrite(star.artists_table(spark, data_dir))
    return table.read()


def roundtrip_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the fact table, partitioned by year and month."""
    table = create_scratch_lake(spark).songplays
    table.overwrite(star.songplays_table(spark, data_dir))
    return table.read()


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, overwrite all its partitions from the late log and return it."""
    table = create_scratch_lake(spark).time
    for read_events in (extracts.log_events, extracts.late_log_events):
        table.overwrite(dimensions.time(read_events(spark, data_dir)))
    return table.read()


def _restore_feeds(spark: SparkSession, data_dir: str) -> str:
    lines = extracts.song_lines(spark, data_dir).unionByName(
        extracts.log_lines(spark, data_dir)
    )
    return restored_root(lines)


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_scratch_lake(spark)
    catalog = extracts.song_records(spark, data_dir)
    events = extracts.log_events(spark, data_dir)
    refresh.refresh(lake, catalog, events)
    return lake
