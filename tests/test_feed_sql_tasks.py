"""Test that task counts for SQL over the feeds scale with input size, using synthetic data."""

import json

from tests.builders import create_df, song
from tests.comparison import bag
from tests.task_counts import measure_task_counts
from tunelake.explore import queries
from tunelake.sources.archive import restored_root

LINES_SCHEMA = "path string, line_no long, line string"


def test_feed_join_task_count_scales_with_line_count(
    spark, tmp_path, monkeypatch, ten_rows_per_task
):
    record = song(artist_id="A", artist_name="Band", title="Tune", duration=1.5)
    play = {"page": "NextSong", "artist": "Band", "song": "Tune", "length": 1.5}
    catalog = [("song-data/A/A/A/a.json", 1, json.dumps(record))]
    log = [
        ("log_data/2020/01/a.json", line_no, json.dumps(play))
        for line_no in range(1, 230)
    ]
    for name, rows in (("song_lines", catalog), ("log_lines", log)):
        create_df(spark, LINES_SCHEMA, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    root = restored_root(create_df(spark, LINES_SCHEMA, catalog + log))
    monkeypatch.setattr(queries, "restored_root", lambda _: root)

    def run_and_check_query() -> None:
        actual = bag(
            queries.sql_before_lake(spark, str(tmp_path)), "stage", "artist_id", "pairs"
        )
        assert actual == {("feeds", "A", 229): 1, ("catalog", "A", 1): 1}

    assert 23 in measure_task_counts(spark, run_and_check_query)
