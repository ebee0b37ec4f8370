"""Tests for rare but valid feed values: nanosecond timestamps and both lowercase Greek sigmas."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.builders import arrow_table, epoch_ms, create_catalog_df, play, song
from tests.comparison import bag
from tunelake.explore import queries as explore
from tunelake.plans import queries as plans
from tunelake.quality.identity import artist_clusters
from tunelake.reports import queries as reports
from tunelake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA
from tunelake.star import queries as star
from tunelake.streaming import queries as streaming

NOON = epoch_ms("2020-01-15 12:00")
NANOS = 1_583 * 10**15


@pytest.fixture(scope="module")
def nanos_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("nanos")
    tables = {
        "song_records": ([song()], CATALOG_RECORD_SCHEMA),
        "log_events": ([play(ts=NOON), play(ts=NANOS, level="paid")], LOG_EVENT_SCHEMA),
        "late_log_events": ([play(ts=NANOS + 1, userId="2")], LOG_EVENT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (plans.users_upsert, "level last_ts", {("paid", NANOS), ("free", NANOS + 1)}),
        (
            star.user_level_history,
            "user_id level",
            {("1", "free"), ("1", "paid"), ("2", "free")},
        ),
        (star.plays_with_time, "ts year", {(NOON, 2020), (NANOS, None)}),
        (star.time_table, "ts month", {(NOON, 1), (NANOS, None)}),
        (plans.songplays_incremental_load, "ts", {(NOON,), (NANOS,), (NANOS + 1,)}),
        (
            streaming.stream_listening_sessions,
            "start_ts plays",
            {(NOON, 1), (NANOS, 1)},
        ),
        (reports.active_listeners_rolling, "listeners_28d", [(1,), (1,)]),
        (explore.sql_over_views, "day fact_rows", {(15, 1), (None, 1)}),
        (reports.tier_conversion, "free_users converted", {(1, 1)}),
        (reports.peak_concurrent_plays, "peak_ts", {(NOON,), (NANOS,)}),
        (streaming.stream_hourly_plays, "level", [("free",), ("free",), ("paid",)]),
        (streaming.stream_trending_songs, "plays", [(1,)] * 5),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_play_with_nanosecond_timestamp_is_retained(
    spark, nanos_dir, query, columns, expected
):
    assert bag(query(spark, nanos_dir), *columns.split()) == Counter(expected)


def test_artist_names_with_different_sigma_forms_are_not_merged(spark):
    records = song(artist_name="οδος"), song(artist_id="A2", artist_name="οδοσ")
    assert bag(artist_clusters(create_catalog_df(spark, *records)), "cluster_size") == {
        (1,): 2
    }
