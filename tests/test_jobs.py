"""Tests for batch job output, preservation of unaffected data, and failure recovery."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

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
from tests.crashes import crash_at, crash_before_marking, crash_while_staging
from tunelake.plans import compaction, erasure, incremental, refresh, upserts
from tunelake.sources.feeds import ReadOptions
from tunelake.sources.lake import Lake
from tunelake.sources.table import IncompleteTableError
from tunelake.star.tables import build_star_schema, read_star_schema

JANUARY, FEBRUARY, MARCH = (epoch_ms(f"2020-0{month}-10") for month in (1, 2, 3))


def assert_lake_matches_feeds(
    lake: Lake, records: list[dict], events: list[dict]
) -> None:
    """Assert that the lake tables equal the star schema built from the given feeds."""
    expected = build_star_schema(
        create_catalog_df(lake.spark, *records), create_log_df(lake.spark, *events)
    )
    assert list(map(bag, read_star_schema(lake))) == list(map(bag, expected))


def count_files_per_partition(table_path: str) -> Counter:
    return Counter(name.rpartition("/")[0] for name in data_files(table_path))


def test_full_refresh_writes_five_tables_with_expected_partitions(spark, tmp_path):
    records = [song(artist_id="007")]
    events = [play(), play(ts=MARCH, song="Unknown")]
    files = {"song-data/A/B/C/a.json": records, "log_data/2020/01/a.json": events}
    lake = Lake(spark, (tmp_path / "lake").as_uri())
    refresh.full_refresh(lake, f"file://{write_feed(tmp_path / 'in', files)}")
    assert_lake_matches_feeds(lake, records, events)
    assert set(count_files_per_partition(str(tmp_path / "lake"))) == {
        "songs_table/year=2001/artist_id=007",
        "artists_table",
        "users_table",
        "time_table/year=2020/month=1",
        "time_table/year=2020/month=3",
        "songplays_table/year=2020/month=1",
    }


def test_refresh_removes_stale_partitions_and_keeps_empty_tables_readable(spark, lake):
    refresh.refresh(
        lake, create_catalog_df(spark, song()), create_log_df(spark, play(ts=JANUARY))
    )
    refresh.refresh(
        lake,
        create_catalog_df(spark),
        create_log_df(spark, play(ts=MARCH, userId=None)),
    )
    assert_lake_matches_feeds(lake, [], [play(ts=MARCH, userId=None)])
    assert not list(Path(lake.root).rglob("month=1"))
    assert bag(refresh.count_rows_by_table(lake), "row_count") == {(0,): 4, (1,): 1}


def test_invalid_input_does_not_modify_lake(spark, lake, tmp_path):
    refresh.store_catalog(lake, create_catalog_df(spark, song()))
    files_before = data_files(lake.root)
    # The truncated line is synthetic test data.
    root = write_feed(
        tmp_path / "in", {"song-data/A/A/A/a.json": [song(), '{"song_id']}
    )
    with pytest.raises(FileNotFoundError):
        refresh.full_refresh(lake, root)
    with pytest.raises(PySparkException):
        refresh.load_catalog(lake, root, options=ReadOptions(strict=True))
    assert data_files(lake.root) == files_before


def test_failed_catalog_load_does_not_truncate_fact_table(spark, lake):
    refresh.refresh(
        lake, create_catalog_df(spark, song()), create_log_df(spark, play())
    )
    with pytest.raises(Exception, match="TASK_WRITE_FAILED"):
        refresh.store_catalog(lake, create_catalog_df(spark, song(artist_id="x" * 300)))
    with pytest.raises(IncompleteTableError, match="songs_table"):
        refresh.store_log(lake, create_log_df(spark, play()))
    assert lake.songplays.read().count() == 1


def test_refresh_resumes_without_rewriting_completed_tables(spark, lake):
    catalog = create_catalog_df(spark, song())
    events = [play(), play(userId="2", ts=MARCH)]
    refresh.refresh(lake, catalog, create_log_df(spark, play()), "first")
    with crash_before_marking("time_table"):
        refresh.refresh(lake, catalog, create_log_df(spark, *events), "second")
    assert not refresh.is_complete(lake, "first") and not refresh.is_complete(
        lake, "second"
    )

    committed_files = data_files(lake.users.path)
    refresh.refresh(lake, catalog, create_log_df(spark, *events), "second")
    assert refresh.is_complete(lake, "second")
    assert data_files(lake.users.path) == committed_files
    assert_lake_matches_feeds(lake, [song()], events)


def test_incremental_log_load_matches_full_refresh_after_crash_and_retry(spark, lake):
    initial_events = [play(ts=JANUARY, gender=None), play(ts=FEBRUARY)]
    late_events = [
        play(ts=FEBRUARY),
        play(ts=MARCH, level="paid"),
        play(ts=None, userId="2"),
    ]
    refresh.refresh(
        lake, create_catalog_df(spark, song()), create_log_df(spark, *initial_events)
    )
    files_before = data_files(lake.songplays.path)

    with crash_while_staging("time_table"):
        incremental.add_log_delivery(lake, create_log_df(spark, *late_events), "late")
    for _ in range(2):
        incremental.add_log_delivery(lake, create_log_df(spark, *late_events), "late")
    assert_lake_matches_feeds(lake, [song()], initial_events + late_events)
    assert files_before.items() <= data_files(lake.songplays.path).items()
    assert count_files_per_partition(lake.songplays.path)["year=2020/month=1"] == 1


def test_backfill_adds_only_previously_unmatched_plays(spark, lake):
    events = create_log_df(
        spark, play(), play(song="Beta", userId="2"), play(artist="Annie", userId="3")
    )
    refresh.refresh(lake, create_catalog_df(spark, song()), events)
    records = create_catalog_df(
        spark, song(song_id="S2", title="Beta", artist_name="Annie"), song()
    )

    with crash_before_marking("songs_table"):
        incremental.add_catalog_delivery(lake, records, events, "new")
    incremental.add_catalog_delivery(lake, records, events, "new")
    expected = {("1", "S1"): 1, ("2", "S2"): 1, ("3", "S1"): 2}
    assert bag(lake.songplays.read(), "user_id", "song_id") == expected
    assert (lake.songs.read().count(), lake.artists.read().count()) == (3, 2)

    incremental.add_catalog_delivery(lake, records, events, "sent-again")
    assert bag(lake.songplays.read(), "user_id", "song_id") == expected


def test_song_upsert_moves_rows_and_preserves_unaffected_partitions(spark, lake):
    existing_songs = [
        song(artist_id="a/b c"),
        song(song_id="S2", artist_id="", year=None),
        song(song_id="S3", artist_id=None, year=None),
        song(song_id="S4", artist_id="other"),
    ]
    refresh.store_catalog(lake, create_catalog_df(spark, *existing_songs))
    unaffected_files = {
        name: mtime
        for name, mtime in data_files(lake.songs.path).items()
        if "other" in name
    }
    updates_df = create_catalog_df(
        spark,
        song(year=1999),
        song(year=2000),
        song(song_id="S5", artist_id="", year=None),
    )
    for batch_id in ("fix", "fix", "sent-again"):
        upserts.upsert_songs(lake.songs, updates_df, batch_id)
    assert bag(lake.songs.read(), "song_id", "year", "artist_id") == {
        ("S1", 1999, "A1"): 1,
        ("S1", 2000, "A1"): 1,
        ("S2", None, None): 1,
        ("S3", None, None): 1,
        ("S4", 2001, "other"): 1,
        ("S5", None, None): 1,
    }
    assert unaffected_files.items() <= data_files(lake.songs.path).items()


def test_user_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = {
        "old": create_log_df(
            spark, play(ts=1, level="paid", lastName="Roe"), play(userId="2", ts=5)
        ),
        "new": create_log_df(spark, play(ts=2), play(userId="2", ts=5, level="paid")),
    }
    for order in (["old", "new"], ["new", "old"]):
        table = upserts.current_users_table(spark, str(tmp_path / order[0]))
        for batch_id in order:
            upserts.upsert_users(table, batches[batch_id], batch_id)
        assert bag(table.read(), "user_id", "level", "last_name", "last_ts") == {
            ("1", "free", None, 2): 1,
            ("2", "paid", None, 5): 1,
        }


@pytest.mark.parametrize("crash", [crash_while_staging, crash_before_marking])
def test_compaction_sizes_files_per_partition_and_recovers_from_crash(
    spark, lake, crash
):
    table, target_bytes = lake.songplays, 60_000
    fact_df = spark.range(6000, numPartitions=12).selectExpr(
        "id DIV 2 AS ts",
        "2020 year",
        "if(id % 100 = 0, 1, 2) month",
        "md5(string(id)) user_agent",
    )
    fact_df.write.partitionBy("year", "month").parquet(table.path)
    rows_before = bag(table.read())

    with crash(table.name):
        compaction.compact_songplays(spark, table.path, target_bytes)
    compaction.compact_songplays(spark, table.path, target_bytes)
    assert bag(table.read()) == rows_before
    file_counts = count_files_per_partition(table.path)
    assert (
        file_counts["year=2020/month=1"] == 1
        and 3 <= file_counts["year=2020/month=2"] <= 5
    )

    compacted_files = data_files(table.path)
    compaction.compact_songplays(spark, table.path, target_bytes)
    assert data_files(table.path) == compacted_files


def test_compaction_handles_out_of_range_timestamps_and_raises_at_max_passes(
    spark, lake
):
    table = lake.songplays
    events = create_log_df(spark, play(), play(ts=1_583 * 10**15))
    fact_df = build_star_schema(create_catalog_df(spark, song()), events).songplays
    for change_id in "ab":
        table.append(fact_df, change_id)
    with pytest.raises(RuntimeError, match="did not settle"):
        compaction.compact(table, max_passes=1)
    assert list(count_files_per_partition(table.path).values()) == [1, 1]
    assert bag(table.read()) == bag(fact_df.union(fact_df))


def test_user_upsert_keeps_initial_bucket_count(spark, tmp_path):
    table = upserts.current_users_table(spark, str(tmp_path / "users"))
    for ts, num_buckets in ((1, 2), (2, 50)):
        events = create_log_df(
            spark, *[play(userId=str(user), ts=ts) for user in range(30)]
        )
        upserts.upsert_users(table, events, f"at-{ts}", num_buckets)
    assert (
        bag(table.read(), "last_ts") == {(2,): 30}
        and len(count_files_per_partition(table.path)) == 2
    )


@pytest.mark.parametrize(
    "crash",
    [
        lambda: crash_while_staging("songplays_table"),
        lambda: crash_at("copy", lambda path: True),
        lambda: crash_at("touch", lambda path: path.endswith("users_table/_SUCCESS")),
    ],
    ids=["staging", "emptying a month", "rewriting users"],
)
def test_erasure_purges_dormant_users_and_preserves_unaffected_files(
    spark, lake, crash
):
    retained_plays = [play(ts=JANUARY, userId=user) for user in ("back", "", None)] + [
        play(ts=MARCH)
    ]
    erased_plays = [play(ts=JANUARY, userId="gone"), play(ts=FEBRUARY, userId="gone")]
    events = create_log_df(
        spark,
        *retained_plays,
        *erased_plays,
        play(ts=MARCH, userId="back", page="Home"),
    )
    refresh.refresh(lake, create_catalog_df(spark, song()), events)
    with crash_while_staging("songplays_table"):
        incremental.add_songplays(lake, create_log_df(spark, *erased_plays), "stopped")
    partition_paths = [f"songplays_table/year=2020/month={month}" for month in (1, 2)]
    rewritten_paths = "users_table", "songplays_table/_pending", *partition_paths
    unaffected_files = {
        item
        for item in data_files(lake.root).items()
        if not item[0].startswith(rewritten_paths)
    }

    with crash():
        erasure.erase_dormant_users(lake, events, MARCH)
    erasure.erase_dormant_users(lake, events, MARCH)
    expected = build_star_schema(
        create_catalog_df(spark, song()), create_log_df(spark, *retained_plays)
    )
    assert bag(lake.songplays.read()) == bag(expected.songplays)
    assert bag(lake.users.read()) == bag(expected.users)
    assert unaffected_files <= data_files(lake.root).items()
    for path in Path(lake.root).rglob("*.parquet"):
        assert "gone" not in pq.ParquetFile(path).read().to_pydict().get("user_id", [])


def test_compaction_handles_empty_table(spark, lake):
    lake.songplays.overwrite(
        build_star_schema(create_catalog_df(spark), create_log_df(spark)).songplays
    )
    compaction.compact(lake.songplays)
    assert lake.songplays.read().isEmpty()
