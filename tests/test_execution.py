"""Properties of the physical plans that matter on a large cluster."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import play, write_feed
from tunelake.operators.joins import lookup_join
from tunelake.quality import queries as quality
from tunelake.reports import queries as reports
from tunelake.sources import feeds
from tunelake.star import matching
from tunelake.star import queries as star


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query without collecting its rows and return the final adaptive plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def get_join_row_counts(df: DataFrame) -> Iterator[int]:
    """Execute a query and yield the output row count of each join."""
    get_executed_plan(df)
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if "Join" in node.nodeName():
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def skewed_plays(spark, settings) -> DataFrame:
    """Return plays with a third of the rows on one song, and lower the AQE size thresholds."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
    )
    return spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS song",
        "song AS artist",
        "double(song) AS length",
        "md5(string(id)) AS userAgent",
    )


@pytest.mark.parametrize(
    "query",
    [
        star.songplays_table,
        star.songplays_with_id,
        star.time_table,
        star.event_time_columns,
        quality.tolerant_song_match,
        quality.title_typo_candidates,
        reports.weekly_song_chart,
        reports.active_listeners_rolling,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(star.time_table(spark, small_dir))
    assert "EqualTo(page,NextSong)" in plan and "IsNotNull(ts)" in plan
    assert "ReadSchema: struct<ts:bigint,page:string>" in plan


def test_small_catalog_is_broadcast_without_shuffling_plays(spark, small_dir):
    plan = get_executed_plan(star.songplays_table(spark, small_dir))
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 1
    )


@pytest.mark.parametrize(
    ("title", "artist_id", "name"),
    [
        pytest.param("'Intro'", "id", "id", id="many artists with one title"),
        pytest.param("id", "'A'", "id", id="one artist with many songs and names"),
        pytest.param("id", "id", "'Various'", id="many artists with one name"),
    ],
)
def test_join_row_counts_do_not_exceed_play_count(
    spark, monkeypatch, title, artist_id, name
):
    catalog = spark.range(2000).selectExpr(
        f"string({title}) AS title",
        f"string({artist_id}) AS artist_id",
        f"string({name}) AS artist_name",
        "string(id) AS song_id",
        "60D AS duration",
    )
    plays = matching.rename_to_log_columns(catalog).select(*matching.RECORDING_KEYS)
    monkeypatch.setattr(matching, "spooled", lambda df: df)
    matched_df = matching.match_dimensions(plays, catalog.drop("artist_name"), catalog)
    assert max(get_join_row_counts(matched_df)) == matched_df.count() == 2000


def test_json_is_parsed_once_with_filter_and_projection(spark, tmp_path):
    events = feeds.read_log(
        spark, write_feed(tmp_path, {"log_data/2020/01/a.json": [play()]})
    )
    plan = get_executed_plan(
        events.filter("page = 'NextSong' AND ts > 0").select("song", "artist")
    )
    assert plan.count("from_json") == 1


def test_month_filter_prunes_partitions(spark, lake, small_dir):
    lake.time.overwrite(star.time_table(spark, small_dir))
    plan = get_executed_plan(lake.time.read().filter("year = 2020 AND month = 2"))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 2", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(reports.top_artists_by_location(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_large_catalog_join_shuffles_plays_once_and_handles_skew(spark, skewed_plays):
    ids = spark.range(1000).selectExpr("string(id) AS artist_id")
    songs = ids.selectExpr(
        "*", "artist_id song_id", "artist_id title", "double(title) duration"
    )
    artists = ids.selectExpr("*", "artist_id AS artist_name")
    plan = get_executed_plan(matching.match_dimensions(skewed_plays, songs, artists))
    assert (
        "skew=true" in plan and plan.count("AQEShuffleRead coalesced and skewed") == 1
    )


def test_lookup_join_with_aggregate_handles_skew(skewed_plays):
    play_counts = skewed_plays.groupBy("song").agg(F.count("*"))
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_plays, play_counts, ["song"])
    )
