"""Replay source extracts through the streaming jobs, writing to the shared scratch directory.

Each job receives two batches of the columns it reads and restarts from its checkpoint between them.
The results are read from the job's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.queries import create_scratch_lake
from tunelake.plans.refresh import store_catalog
from tunelake.sources.extracts import (
    late_log_events,
    log_events,
    log_lines,
    song_records,
    song_updates,
)
from tunelake.sources.scratch import new_scratch_path
from tunelake.streaming import star
from tunelake.streaming.hourly import HourlyPlays
from tunelake.streaming.ingest import LogIngest, count_daily_page_views
from tunelake.streaming.replay import replay, split_into_two_batches
from tunelake.streaming.spells import ListeningSpells
from tunelake.streaming.trending import TrendingSongs


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log lines and count the stored events by day and page."""
    job = LogIngest(spark, new_scratch_path(spark, "ingest"))
    replay(job.start, split_into_two_batches(log_lines(spark, data_dir)))
    return count_daily_page_views(job.events.read())


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by streaming the log into a lake preloaded with the catalog."""
    lake = create_scratch_lake(spark)
    store_catalog(lake, song_records(spark, data_dir))
    events = log_events(spark, data_dir).select(*star.FACT_FIELDS)
    replay(partial(star.start_songplays, lake), split_into_two_batches(events))
    return lake.songplays.read()


def stream_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both log batches into the user and time dimensions and return the user dimension."""
    lake = create_scratch_lake(spark)
    batches = [
        batch.select(*star.DIMENSION_FIELDS)
        for batch in _read_log_batches(spark, data_dir)
    ]
    replay(partial(star.start_users_and_time, lake), batches)
    return lake.users.read()


def stream_play_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to catalog records, with catalog updates arriving after half of the plays."""
    job = star.PlayCatalogJoin(spark, new_scratch_path(spark, "two-feeds"))
    catalog_batches = [song_records(spark, data_dir), song_updates(spark, data_dir)]
    events = log_events(spark, data_dir).select(*star.FACT_FIELDS)
    replay(job.start, split_into_two_batches(events), catalog_batches)
    return job.matches.read()


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals over both log batches, deduplicating redelivered events."""
    job = HourlyPlays(spark, new_scratch_path(spark, "hourly"))
    replay(job.start, _read_log_batches(spark, data_dir))
    return job.totals()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's listening sessions."""
    job = ListeningSpells(spark, new_scratch_path(spark, "spells"))
    replay(
        job.start,
        split_into_two_batches(
            log_events(spark, data_dir).select("page", "ts", "userId")
        ),
    )
    return job.spells()


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten songs in each 24-hour sliding window."""
    job = TrendingSongs(spark, new_scratch_path(spark, "trending"))
    events = log_events(spark, data_dir).select("page", "ts", "artist", "song")
    replay(job.start, split_into_two_batches(events))
    return job.charts()


def _read_log_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [log_events(spark, data_dir), late_log_events(spark, data_dir)]
