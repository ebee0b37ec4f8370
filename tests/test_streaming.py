"""Test streaming jobs with mid-batch failures, late events and tables shared with batch jobs."""

import os
from collections.abc import Callable
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    epoch_ms,
    create_catalog_df,
    data_files,
    create_log_df,
    play,
    song,
    write_feed,
)
from tests.comparison import bag
from tests.crashes import crash_before_marking, crash_while_staging
from tunelake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tunelake.plans import refresh
from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA
from tunelake.sources.json_lines import parse_records
from tunelake.sources.table import Table
from tunelake.streaming.batches import read_line_stream
from tunelake.streaming.hourly import HourlyPlays
from tunelake.streaming.ingest import LogIngest
from tunelake.streaming.spells import ListeningSpells
from tunelake.streaming.star import (
    PlayCatalogJoin,
    start_songplays,
    start_users_and_time,
)
from tunelake.streaming.trending import TrendingSongs

MONDAY = epoch_ms("2020-01-06")


class StreamingHarness:
    """Manage JSON input directories, their file streams and job checkpoints for a test."""

    def __init__(self, spark, folder):
        self.folder, self.numbers = folder, count()
        for feed in ("log", "catalog"):
            (folder / feed).mkdir()
        self.lines = read_line_stream(spark, str(folder / "log"))
        self.events = parse_records(self.lines, LOG_EVENT_SCHEMA)
        self.catalog = parse_records(
            read_line_stream(spark, str(folder / "catalog")), CATALOG_RECORD_SCHEMA
        )

    def deliver(self, *lines, feed: str = "log") -> None:
        write_feed(self.folder, {f"{feed}/2020/01/{next(self.numbers)}.json": lines})

    def run(self, start_query: Callable, *streams, name: str = "job") -> None:
        start_query(
            *(streams or [self.events]), str(self.folder / name)
        ).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def test_ingest_partitions_by_event_month(spark, lake, inbox):
    job = LogIngest(spark, lake.root)
    # The JSON line is deliberately truncated to simulate a malformed record.
    inbox.deliver(
        play(), play(), play(ts=epoch_ms("2019-11-30")), play(ts=None), '{"ts": 1', " "
    )
    with crash_while_staging("broken_lines"):
        inbox.run(job.start, inbox.lines)
    inbox.run(job.start, inbox.lines)
    assert bag(job.events.read(), "year", "month") == {
        (2020, 1): 2,
        (2019, 11): 1,
        (None, None): 1,
    }
    [malformed_row] = job.quarantine.read().collect()
    assert malformed_row.line == '{"ts": 1' and malformed_row.path.endswith(
        "log/2020/01/0.json"
    )


def test_new_file_with_old_modification_time_is_ingested(spark, lake, inbox):
    job = LogIngest(spark, lake.root)
    inbox.deliver(play())
    inbox.run(job.start, inbox.lines)
    inbox.deliver(play())
    os.utime(inbox.folder / "log/2020/01/1.json", (MONDAY / 1000, MONDAY / 1000))
    inbox.run(job.start, inbox.lines)
    assert job.events.read().count() == 2


def test_running_query_processes_backlog_in_small_batches(spark, lake, inbox):
    job = LogIngest(spark, lake.root)
    lines_df = read_line_stream(spark, str(inbox.folder / "log"), 1)
    for _ in range(3):
        inbox.deliver(play())
    query = job.start(
        lines_df, str(inbox.folder / "job"), {"processingTime": "100 milliseconds"}
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.events.read().count() == len(data_files(job.events.path)) == 3


def test_streams_append_to_lake_built_by_batch_refresh(spark, lake, inbox):
    refresh.refresh(
        lake, create_catalog_df(spark, song()), create_log_df(spark, play(ts=1))
    )
    inbox.deliver(play(ts=1), play(ts=2, level="paid"))
    for start_query, table in (
        (start_songplays, lake.songplays),
        (start_users_and_time, lake.time),
    ):
        with crash_before_marking(table.name):
            inbox.run(partial(start_query, lake), name=table.name)
        inbox.run(partial(start_query, lake), name=table.name)
    assert bag(lake.songplays.read(), "ts") == {(1,): 2, (2,): 1}
    assert bag(lake.time.read(), "ts") == {(1,): 1, (2,): 1}
    assert bag(lake.users.read(), "level") == {("free",): 1, ("paid",): 1}

    inbox.run(partial(start_songplays, lake), name="a second stream")
    assert lake.songplays.read().count() == 5


def test_play_matches_late_arriving_catalog_record(spark, lake, inbox):
    job = PlayCatalogJoin(spark, lake.root)
    run_job = partial(inbox.run, job.start, inbox.events, inbox.catalog)
    inbox.deliver(play(userId="early"))
    run_job()
    assert job.matches.read().isEmpty()

    inbox.deliver(song(), feed="catalog")
    inbox.deliver(play(userId="together"))
    with crash_while_staging("seen_records"):
        run_job()
    inbox.deliver(play(userId="late"))
    run_job()
    assert bag(job.matches.read(), "user_id") == {
        ("early",): 1,
        ("together",): 1,
        ("late",): 1,
    }


@pytest.mark.parametrize("crash", [crash_while_staging, crash_before_marking])
def test_hourly_totals_include_late_plays_and_ignore_duplicates(
    spark, lake, inbox, crash
):
    job = HourlyPlays(spark, lake.root)
    inbox.deliver(
        play(ts=MONDAY), play(ts=MONDAY), play(ts=MONDAY + 400 * DAY_MS, length=None)
    )
    inbox.run(job.start)
    inbox.deliver(play(ts=MONDAY), play(ts=MONDAY, status=500))
    with crash("hourly_plays"):
        inbox.run(job.start)
    inbox.run(job.start)
    assert bag(
        job.totals().select(F.unix_millis("hour_start"), "plays", "seconds")
    ) == {
        (MONDAY, 2, 401.0): 1,
        (MONDAY + 400 * DAY_MS, 1, 0.0): 1,
    }


def test_late_play_merges_sessions_across_week_boundary(spark, lake, inbox):
    job = ListeningSpells(spark, lake.root)
    gap_ms = 30 * MINUTE_MS
    inbox.deliver(
        *[play(ts=MONDAY + offset) for offset in (-gap_ms, gap_ms, 2 * gap_ms + 1)]
    )
    inbox.run(job.start)
    assert job.spells().count() == 3

    inbox.deliver(play(ts=MONDAY))
    with crash_before_marking("listening_spells"):
        inbox.run(job.start)
    inbox.run(job.start)
    assert bag(job.spells(), "start_ts", "end_ts", "plays") == {
        (MONDAY - gap_ms, MONDAY + gap_ms, 3): 1,
        (MONDAY + 2 * gap_ms + 1, MONDAY + 2 * gap_ms + 1, 1): 1,
    }


def test_late_play_does_not_rewrite_other_week_partitions(spark, lake, inbox):
    job = ListeningSpells(spark, lake.root)
    inbox.deliver(*[play(ts=MONDAY + 7 * week * DAY_MS) for week in range(4)])
    inbox.run(job.start)
    files_before = data_files(lake.root)
    inbox.deliver(play(ts=MONDAY + 1), play(ts=MONDAY, userId="new"))
    inbox.run(job.start)
    assert len(files_before.items() - data_files(lake.root).items()) == 1
    assert bag(job.spells(), "user_id", "plays") == {
        ("1", 1): 3,
        ("1", 2): 1,
        ("new", 1): 1,
    }


def test_new_catalog_record_scans_only_matching_play_bucket(spark, lake, inbox):
    job = PlayCatalogJoin(spark, lake.root, buckets=4)
    run_job = partial(inbox.run, job.start, inbox.events, inbox.catalog)
    inbox.deliver(play(), *[play(song=str(i)) for i in range(20)])
    run_job()
    files = list(Path(lake.root, "seen_plays").rglob("*.parquet"))
    other_bucket_files = [path for path in files if b"Alpha" not in path.read_bytes()]
    for path in other_bucket_files:
        path.write_text("Corrupted for the test: reading this file fails.")
    inbox.deliver(song(), feed="catalog")
    run_job()
    assert (len(other_bucket_files), job.matches.read().count()) == (3, 1)


def test_songs_table_is_reloaded_only_after_change(spark, lake, inbox, monkeypatch):
    original_read, tables_read = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(table.name) or original_read(table),
    )
    for song_id in ("S1", None, None, "S2"):
        if song_id:
            refresh.store_catalog(lake, create_catalog_df(spark, song(song_id=song_id)))
        inbox.deliver(play())
        inbox.run(partial(start_songplays, lake))
    assert tables_read.count("songs_table") == 2
    assert bag(lake.songplays.read(), "song_id") == {("S1",): 3, ("S2",): 1}


def test_late_plays_promote_unranked_song_into_chart(spark, lake, inbox):
    job = TrendingSongs(spark, lake.root, places=1)
    new_year_ms = epoch_ms("2020-01-01")
    inbox.deliver(
        *[play(ts=new_year_ms, song=title) for title in ("Alpha", "Alpha", "Beta")]
    )
    inbox.run(job.start)
    inbox.deliver(*[play(ts=new_year_ms - 1, song="Beta")] * 2)
    with crash_while_staging("trending_songs"):
        inbox.run(job.start)
    inbox.run(job.start)
    offset_hours = (F.unix_millis("window_start") - new_year_ms) / HOUR_MS
    assert sorted(
        bag(job.charts().select(offset_hours, "song", "plays")).elements()
    ) == [
        (-24, "Beta", 2),
        (-18, "Beta", 3),
        (-12, "Beta", 3),
        (-6, "Beta", 3),
        (0, "Alpha", 2),
    ]


@pytest.mark.parametrize(
    ("kind", "result"),
    [(HourlyPlays, "totals"), (ListeningSpells, "spells"), (TrendingSongs, "charts")],
)
def test_batch_without_plays_produces_empty_table(spark, lake, inbox, kind, result):
    job = kind(spark, lake.root)
    inbox.deliver(play(page="Home"))
    inbox.run(job.start)
    assert getattr(job, result)().isEmpty()
