"""Regression tests for star schema rules that are easy to change by accident."""

import pytest
from pyspark.sql import functions as F

from tests.builders import epoch_ms, create_catalog_df, create_log_df, play, song
from tests.comparison import bag
from tunelake import schemas
from tunelake.sources.extracts import log_events, song_records
from tunelake.star import dimensions, facts, history, matching, plays, queries
from tunelake.star.tables import build_star_schema


def test_tables_match_declared_schemas(spark):
    star = build_star_schema(
        create_catalog_df(spark, song()), create_log_df(spark, play())
    )
    expected_schemas = (
        schemas.SONGS_SCHEMA,
        schemas.ARTISTS_SCHEMA,
        schemas.USERS_SCHEMA,
        schemas.TIME_SCHEMA,
        schemas.SONGPLAYS_SCHEMA,
    )
    for table_df, schema in zip(star, expected_schemas, strict=True):
        assert table_df.schema.simpleString() == schema.simpleString()


def test_songs_keep_duplicates_and_empty_ids_while_artists_are_deduplicated(spark):
    catalog_df = create_catalog_df(
        spark,
        song(),
        song(),
        song(song_id="", year=0, artist_location=""),
        song(song_id=None, artist_id="A2"),
        song(song_id="S3", artist_id=None),
    )
    assert bag(dimensions.songs(catalog_df), "song_id", "year") == {
        ("S1", 2001): 2,
        ("", 0): 1,
        ("S3", 2001): 1,
    }
    assert bag(dimensions.artists(catalog_df), "artist_id", "artist_location") == {
        ("A1", None): 1,
        ("A1", ""): 1,
        ("A2", None): 1,
    }


def test_users_are_derived_from_plays_with_one_row_per_level(spark):
    events_df = create_log_df(
        spark,
        play(),
        play(),
        play(level="paid", song="Unknown", ts=None),
        play(userId=""),
        play(userId=None),
        play(userId="2", page="Home"),
        play(userId="3", page="nextsong"),
    )
    assert bag(dimensions.users(events_df), "user_id", "level") == {
        ("1", "free"): 1,
        ("1", "paid"): 1,
        ("", "free"): 1,
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_dimension_uses_utc_regardless_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    date_parts = {
        "2018-11-01 20:57:10.796": (20, 1, 44, 11, 2018, 5),
        "2018-12-31 23:59:59.999": (23, 31, 1, 12, 2018, 2),
        "2020-02-29 00:00:00.000": (0, 29, 9, 2, 2020, 7),
        "2020-03-08 02:30:00.000": (2, 8, 10, 3, 2020, 1),
        "2021-01-01 00:00:00.000": (0, 1, 53, 1, 2021, 6),
        "1969-12-31 23:59:59.999": (23, 31, 1, 12, 1969, 4),
    }
    events_df = create_log_df(
        spark,
        play(ts=None),
        *[play(ts=epoch_ms(time)) for time in [*date_parts, *date_parts]],
    )
    expected = {
        (epoch_ms(time), time[:19], *values): 1 for time, values in date_parts.items()
    }
    assert bag(dimensions.time(events_df)) == expected


@pytest.mark.parametrize(
    ("records", "event", "fact_rows", "direct_rows"),
    [
        pytest.param([song()], play(), 1, 1, id="plain"),
        pytest.param([song(), song()], play(), 2, 2, id="repeated record"),
        pytest.param(
            [song(), song(title="Beta", artist_location="Oslo")],
            play(),
            2,
            1,
            id="two homes",
        ),
        pytest.param(
            [song(), song(title="Beta", artist_name="Annie")],
            play(artist="Annie"),
            1,
            0,
            id="other name of the artist",
        ),
        pytest.param([song(artist_id=None)], play(), 0, 1, id="no artist id"),
        pytest.param([song(artist_id="")], play(), 0, 1, id="empty artist id"),
        pytest.param([song(song_id=None)], play(), 0, 1, id="no song id"),
        pytest.param([song()], play(userId=None), 1, 1, id="no user"),
        pytest.param([song()], play(ts=None), 0, 1, id="no time"),
        pytest.param([song()], play(ts=1_583 * 10**15), 1, 1, id="time in nanoseconds"),
        pytest.param([song()], play(song="alpha"), 0, 0, id="case"),
        pytest.param([song()], play(length=200.50001), 0, 0, id="length"),
        pytest.param([song(title=None)], play(song=None), 0, 0, id="null title"),
    ],
)
def test_play_to_catalog_join_row_counts(spark, records, event, fact_rows, direct_rows):
    catalog_df = create_catalog_df(spark, *records)
    events_df = create_log_df(spark, event)
    assert bag(build_star_schema(catalog_df, events_df).songplays).total() == fact_rows
    assert bag(facts.direct_songplays(events_df, catalog_df)).total() == direct_rows


@pytest.mark.parametrize("few_names", [0, 10**6])
def test_fact_table_is_unchanged_when_catalog_is_too_large_to_broadcast(
    spark, settings, monkeypatch, messy_dir, few_names
):
    expected = bag(queries.songplays_table(spark, messy_dir))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(matching, "_FEW_NAMES", few_names)
    assert bag(queries.songplays_table(spark, messy_dir)) == expected


def test_computed_months_match_time_dimension_join(spark, messy_dir):
    events_df = log_events(spark, messy_dir)
    joined_df = plays.plays(events_df).join(dimensions.time(events_df), "ts")
    columns = "ts", "year", "month", "song"
    assert bag(plays.plays_with_month(events_df), *columns) == bag(joined_df, *columns)


def test_songplay_ids_are_unique_and_independent_of_row_order_and_time_zone(
    spark, settings, messy_dir
):
    catalog_df = song_records(spark, messy_dir)
    events_df = log_events(spark, messy_dir)
    fact_df = facts.direct_songplays(events_df, catalog_df)
    with_ids_df = facts.with_songplay_id(fact_df)
    expected = bag(with_ids_df)
    assert (
        len({row[0] for row in expected} - {None})
        == fact_df.count()
        > fact_df.distinct().count()
    )
    assert bag(with_ids_df.drop("songplay_id")) == bag(fact_df)

    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    reordered_df = facts.direct_songplays(
        events_df.repartition(5).sort(F.desc("song")), catalog_df
    )
    assert bag(facts.with_songplay_id(reordered_df)) == expected


def test_level_history_merges_consecutive_equal_levels_across_hours(spark):
    levels = {
        "10:00": "free",
        "11:10": "free",
        "11:20": "paid",
        "12:00": "paid",
        "14:00": "paid",
        "15:00": "free",
    }
    timestamps = {time: epoch_ms(f"2020-01-01 {time}") for time in levels}
    events_df = create_log_df(
        spark,
        play(ts=timestamps["12:00"], level="free"),
        *[play(ts=timestamps[time], level=level) for time, level in levels.items()],
    )
    assert sorted(bag(history.level_history(events_df)).elements()) == [
        ("1", 1, "free", timestamps["10:00"], timestamps["11:20"]),
        ("1", 2, "paid", timestamps["11:20"], timestamps["15:00"]),
        ("1", 3, "free", timestamps["15:00"], None),
    ]
