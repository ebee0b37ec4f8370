"""Tests for previews, sampling, schema inference and views."""

import math

from pyspark.sql import functions as F

from tests.builders import create_catalog_df, create_df, create_log_df, play, song
from tests.comparison import bag, connect
from tunelake.explore import preview, profile, queries, views
from tunelake.sources.extracts import log_events
from tunelake.star.tables import build_star_schema


def test_preview_returns_untruncated_input_rows(spark, small_dir, capsys):
    rows = bag(queries.preview_rows(spark, small_dir))
    assert rows.total() == 5 and rows <= bag(log_events(spark, small_dir))

    events = create_log_df(spark, play(song="A title far longer than a column"))
    assert preview.preview_as_pandas(events, 3).shape == (1, 18)
    preview.show_rows(events)
    assert "A title far longer than a column" in capsys.readouterr().out


def test_schema_is_described_in_column_order(spark):
    schema_df = preview.describe_schema(create_df(spark, "b double, a string", []))
    assert bag(schema_df) == {("b", "double", 1): 1, ("a", "string", 2): 1}


def test_discovered_schema_matches_spark_inference(spark, medium_dir):
    discovered_df = (
        queries.infer_feed_schemas(spark, medium_dir).where("feed = 'log'").drop("feed")
    )
    outer_type = F.substring_index("data_type", "<", 1)
    inferred_df = queries.describe_schema(spark, medium_dir).withColumn(
        "data_type", outer_type
    )
    assert bag(inferred_df) == bag(discovered_df)


def test_types_are_inferred_from_all_json_literals(spark):
    lines = [
        '{"whole": 1, "huge": 123456789012345678901234, "point": 2.0, "power": 1e3, "none": null}',
        '{"whole": null, "point": 3, "mixed": 1, "Flag": true, "list": [], "nested": {"a": 1}}',
        '{"mixed": "1", "list": [1, "a"], "nested": {}}',
        '{"cut_off": 1, "who',
    ]
    fields = profile.discovered_fields(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    assert [row[:2] for row in fields.sort("position").collect()] == [
        ("Flag", "boolean"),
        ("huge", "bigint"),
        ("list", "array"),
        ("mixed", "string"),
        ("nested", "struct"),
        ("none", "string"),
        ("point", "double"),
        ("power", "double"),
        ("whole", "bigint"),
    ]


def test_profile_of_empty_feed_lists_every_column(spark):
    profile_df = profile.column_profile(create_catalog_df(spark)).drop("column_name")
    assert bag(profile_df) == {(0, 0, 0, 0, None, None): 10}


def test_sample_keeps_full_history_for_about_ten_percent_of_users(spark, large_dir):
    user_counts = connect(large_dir).sql("""
        SELECT userId, count(*), count(*) FILTER (page = 'NextSong')
        FROM log_events WHERE userId <> '' GROUP BY userId
    """)
    users = set(user_counts.fetchall())
    sample = bag(queries.sample_listeners(spark, large_dir))
    assert sample.keys() <= users
    assert abs(sample.total() - len(users) / 10) <= 1.2 * math.sqrt(len(users))


def test_samples_are_nested_and_exclude_anonymous_users(spark):
    events = create_log_df(
        spark, *[play(userId=user) for user in [None, "", *map(str, range(200))]]
    )
    empty_sample, small_sample, half_sample, full_sample = (
        bag(preview.sample_by_listener(events, fraction), "userId")
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert (
        not empty_sample
        and empty_sample < small_sample < half_sample < full_sample
        and full_sample.total() == 200
    )


def test_feed_and_star_schema_views_can_be_registered_and_replaced(spark):
    view_names = "catalog_feed log_feed songs_table artists_table users_table time_table songplays_table"
    for row_count in (1, 0):
        catalog = create_catalog_df(spark, *[song()] * row_count)
        events = create_log_df(spark, *[play()] * row_count)
        views.register_feeds(catalog, events)
        views.register_star(build_star_schema(catalog, events))
        assert {spark.table(name).count() for name in view_names.split()} == {row_count}


def test_sql_over_views_runs_custom_statement(spark, small_dir):
    result_df = queries.sql_over_views(
        spark, small_dir, "SELECT count(*) FROM log_feed"
    )
    assert result_df.first()[0] == log_events(spark, small_dir).count()


def test_inference_uses_numeric_notation_and_tolerates_duplicate_keys(spark):
    lines = [
        '{"dup":{"a":1,"a":2},"beside":1}',
        '{"whole":'
        + "9" * 40
        + ',"pointed":10000000000000000000.0,"raised":1e2,"huge":1e999}',
        r'{"digits":"12","like\"this":"{}","twice":1,"twice":2.5,"list":[{"a":"]"}]}',
    ]
    fields = profile.discovered_fields(
        create_df(spark, "line string", [(line,) for line in lines])
    )
    assert dict(fields.select("field", "data_type").collect()) == {
        "dup": "struct",
        "beside": "bigint",
        "whole": "bigint",
        "pointed": "double",
        "raised": "double",
        "huge": "double",
        "digits": "string",
        'like"this': "string",
        "twice": "double",
        "list": "array",
    }
