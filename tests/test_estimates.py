"""Compare approximate and sampled results with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import create_log_df, play
from tests.comparison import bag, connect
from tunelake.reports import queries, sketches
from tunelake.star.sql import (
    ALL_LOG_EVENTS,
    KNOWN_USER_PLAYS,
    PLAYS,
    TIMESTAMPED_PLAYS,
    UTC,
    YEAR_MONTH,
)


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    expected = {row[:-1]: row[-1] for row in exact}
    assert len(estimated) == len(expected)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_artist_listeners(spark, data_dir):
    exact = connect(data_dir).sql(f"""
        SELECT artist, count(*), count(DISTINCT userId)
        FROM ({PLAYS}) WHERE userId <> '' AND artist IS NOT NULL GROUP BY artist
    """)
    estimated = queries.approx_artist_listeners(spark, data_dir)
    assert_close_counts(estimated.collect(), exact.fetchall())


def test_listeners_by_period(spark, data_dir):
    exact = connect(data_dir).sql(f"""
        WITH log_events AS ({ALL_LOG_EVENTS}), played AS ({KNOWN_USER_PLAYS})
        SELECT grain, date_trunc(grain, {UTC})::DATE, count(*), count(DISTINCT userId)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM played) GROUP BY 1, 2
        UNION ALL SELECT 'all', min({UTC})::DATE, count(*), count(DISTINCT userId) FROM played
    """)
    estimated = queries.approx_listeners_rollup(spark, data_dir)
    assert_close_counts(estimated.collect(), exact.fetchall())


def test_sketch_merge_is_idempotent_per_delivery(spark, tmp_path):
    sketch_table = sketches.daily_listeners_table(spark, str(tmp_path))
    for delivery_id in ("a", "b", "b"):
        sketches.merge_into_daily_listeners(
            sketch_table, create_log_df(spark, play()), delivery_id
        )
    assert sketch_table.read().count() == 1
    assert bag(
        sketches.estimate_listeners_by_period(sketch_table.read()), "plays", "listeners"
    ) == {(2, 1): 4}


def test_length_quantiles(spark, data_dir):
    groups = connect(data_dir).sql(f"""
        SELECT {YEAR_MONTH}, level, list(length ORDER BY length)
        FROM ({TIMESTAMPED_PLAYS}) WHERE length IS NOT NULL GROUP BY 1, 2, 3
    """)
    exact = {row[:3]: row[3] for row in groups.fetchall()}
    for row in queries.approx_play_length_quantiles(spark, data_dir).collect():
        lengths = exact.pop(row[:3])
        assert row.plays == len(lengths)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(lengths, value) + 1
            max_rank = bisect_right(lengths, value)
            tolerance = 0.001 * row.plays + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.plays <= max_rank + tolerance
            )
    assert not exact


def test_heavy_songs(spark, data_dir):
    counts = connect(data_dir).sql(f"""
        SELECT artist, song, count(*) FROM ({PLAYS})
        WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2
    """)
    exact = {row[:2]: row[2] for row in counts.fetchall()}
    total = sum(exact.values())
    estimated = {
        row[:2]: row.plays
        for row in queries.approx_heavy_songs(spark, data_dir).collect()
    }
    assert estimated.keys() >= {
        song for song, plays in exact.items() if plays >= 0.005 * total
    }
    for song, plays in estimated.items():
        assert (
            exact[song] >= 0.004 * total and abs(plays - exact[song]) <= 0.001 * total
        )


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    events = spark.range(200_000, numPartitions=8).selectExpr(
        "'NextSong' AS page",
        "'Ann' AS artist",
        "if(id % 200 = 0, 'Hit', string(id)) AS song",
    )
    [heavy_hitter] = sketches.heavy_songs(events).collect()
    assert heavy_hitter.song == "Hit" and math.isclose(
        heavy_hitter.plays, 1000, abs_tol=200
    )
    assert sketches.heavy_songs(events.filter("song = ''")).isEmpty()
