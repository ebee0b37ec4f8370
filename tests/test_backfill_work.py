"""Test that catalog backfills avoid redundant computation, using synthetic songs and plays."""

from functools import partial

import pytest

from tests.builders import create_catalog_df, create_log_df, play, song
from tests.comparison import bag
from tests.passes import count_input_scans
from tests.task_counts import measure_task_counts
from tunelake.plans import refresh
from tunelake.plans.incremental import add_catalog_delivery, read_backfilled_songplays
from tunelake.star import matching


def test_new_artists_are_computed_once_and_retry_runs_no_jobs(spark, lake):
    events = create_log_df(spark, play(), play(song="Beta"))
    refresh.refresh(lake, create_catalog_df(spark, song()), events)
    records = create_catalog_df(spark, song(song_id="S2", title="Beta", artist_id="A2"))
    load_delivery = partial(
        add_catalog_delivery, lake, events=events, delivery_id="new"
    )

    # Two scans find the new artists, one matches the songs, and two sample and write them.
    assert count_input_scans(records, load_delivery) <= 5
    assert not measure_task_counts(spark, partial(load_delivery, records))
    assert bag(lake.songplays.read(), "song_id") == {("S1",): 1, ("S2",): 1}


@pytest.mark.parametrize("few_names", [1, 32])
def test_null_join_keys_never_match_and_duplicates_are_preserved(
    spark, lake, monkeypatch, few_names
):
    monkeypatch.setattr(matching, "_FEW_NAMES", few_names)
    backfill_plays = [play(song="Beta", userId=None)] * 2 + [
        play(artist="Annie", userId="2")
    ]
    plays_with_nulls = [
        play(song=None),
        play(artist=None),
        play(length=None),
        play(song="Beta", ts=None),
    ]
    events = create_log_df(
        spark, play(), *backfill_plays, *plays_with_nulls, play(song="Gamma")
    )
    refresh.refresh(lake, create_catalog_df(spark, song()), events)
    records = create_catalog_df(
        spark,
        *[song(song_id="S2", title="Beta")] * 2,
        song(song_id="S3", artist_location="Oslo"),
        song(song_id=None, title="Gamma", artist_name="Annie"),
        *[song(title="Gamma", artist_id=missing_id) for missing_id in ("", None)],
        song(title=None, artist_name=None),
        song(duration=None),
    )

    add_catalog_delivery(lake, create_catalog_df(spark), events, "empty")
    add_catalog_delivery(lake, records, events, "new")
    assert not bag(read_backfilled_songplays(lake, "empty"))
    assert bag(read_backfilled_songplays(lake, "new"), "user_id", "song_id") == {
        (None, "S2"): 8,
        ("2", "S1"): 1,
        ("2", "S3"): 1,
    }
