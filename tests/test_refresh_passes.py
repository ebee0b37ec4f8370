"""Test how many times a refresh scans the log. All data is synthetic."""

from functools import partial

from tests.builders import create_catalog_df, create_log_df, play, song
from tests.comparison import bag
from tests.passes import count_input_scans
from tunelake.plans import refresh


def test_missing_artist_ids_do_not_add_log_scans(spark, lake):
    songs_without_artist_id = [
        song(artist_id=missing_id, artist_name=f"Guest {i}")
        for missing_id in ("", None)
        for i in range(40)
    ]
    unmatched_plays = [
        play(artist="Guest 1"),
        play(artist=None),
        play(song=None),
        play(ts=None),
    ]
    events_df = create_log_df(spark, play(), play(), *unmatched_plays)

    baseline_scans = count_input_scans(
        events_df, partial(refresh.refresh, lake, create_catalog_df(spark, song()))
    )
    catalog_df = create_catalog_df(
        spark,
        song(),
        song(),
        song(title=None, artist_name=None),
        *songs_without_artist_id,
    )
    actual_scans = count_input_scans(
        events_df, partial(refresh.refresh, lake, catalog_df)
    )

    assert bag(lake.songplays.read(), "song_id", "artist_id") == {("S1", "A1"): 4}
    assert bag(lake.artists.read(), "artist_id") == {("A1",): 2, ("",): 40}
    assert actual_scans == baseline_scans
