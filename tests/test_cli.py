"""End-to-end tests for CLI subcommands, from JSON input to output tables and stdout."""

import inspect
import shlex

import pytest
from pyspark.errors import AnalysisException

from tests.builders import epoch_ms, data_files, play, song, write_feed
from tests.comparison import bag
from tunelake import commands
from tunelake.cli import main


@pytest.fixture
def run(spark, lake, tmp_path, capsys):
    """Provide a CLI runner that expands IN and LAKE to the root path options and returns stdout."""
    files = {
        "song-data/A/A/A/a.json": [song()],
        "new-songs/a.json": [song(song_id="S2", title="Beta")],
        "fixed-songs/a.json": [song(year=1999)],
        # The plain-text line is a synthetic malformed record.
        "log_data/2020/01/a.json": [play(), play(song="Beta"), "upload interrupted"],
        "late-log/a.json": [play(ts=epoch_ms("2020-01-20"), level="paid")],
    }
    root = write_feed(tmp_path / "in", files)
    placeholders = {"IN": ["--input", root], "LAKE": ["--lake", lake.root]}

    def run_command(command: str) -> str:
        args = shlex.split(command.format(root=root, tmp=tmp_path))
        main([part for arg in args for part in placeholders.get(arg, [arg])], spark)
        return capsys.readouterr().out

    return run_command


def test_lake_lifecycle_with_same_date_id_for_all_jobs(spark, lake, run):
    assert "songplays_table" in run("refresh IN LAKE --run-id 2020-01-20")
    run("add-catalog IN LAKE --catalog-pattern new-songs/ --delivery-id 2020-01-20")
    run("add-log IN LAKE --log-pattern late-log/ --delivery-id 2020-01-20")
    run("upsert-songs IN LAKE --catalog-pattern fixed-songs/ --delivery-id 2020-01-20")
    run("upsert-users IN LAKE --log-pattern late-log/ --delivery-id 2020-01-20")
    run("compact LAKE")

    assert bag(lake.songplays.read(), "song_id") == {("S1",): 2, ("S2",): 1}
    assert bag(lake.songs.read(), "song_id", "year") == {
        ("S1", 1999): 1,
        ("S2", 2001): 1,
    }
    assert bag(spark.read.parquet(f"{lake.root}/current_users"), "level") == {
        ("paid",): 1
    }
    assert len(data_files(lake.songplays.path)) == len(data_files(lake.time.path)) == 1
    assert "fact_to_time" in run("check LAKE")
    assert "Beta" in run(
        "sql IN LAKE 'FROM songs_table ANTI JOIN catalog_feed USING (song_id)'"
    )


def test_sql_requires_only_referenced_tables(run):
    assert "Beta" in run("sql IN 'SELECT song FROM log_feed'")
    assert "Beta" in run(
        "sql IN LAKE --catalog-pattern nowhere/ 'SELECT song FROM log_feed'"
    )
    run("load-catalog IN LAKE")
    assert "Ann" in run(
        "sql LAKE 'FROM songs_table JOIN artists_table USING (artist_id)'"
    )
    for missing_table in ("log_feed", "songplays_table"):
        with pytest.raises(AnalysisException, match=missing_table):
            run(f"sql LAKE 'FROM {missing_table}'")


@pytest.mark.parametrize("feed", ["catalog", "log"])
def test_delivery_requires_file_pattern(run, capsys, feed):
    with pytest.raises(SystemExit):
        run(f"add-{feed} IN LAKE --delivery-id 2020-01-20")
    assert f"required: --{feed}-pattern" in capsys.readouterr().err


def test_erasure_cascades_to_derived_tables(spark, lake, run):
    run("refresh IN LAKE")
    run("upsert-users IN LAKE --log-pattern late-log/ --delivery-id first --buckets 2")
    run("mart LAKE")
    table_names = "users_table", "songplays_table", "current_users", "listening_mart"
    for cutoff, expected_count in (("2020-01-15", 1), ("2020-01-16", 0)):
        run(f"erase-dormant IN LAKE --cutoff {cutoff}")
        assert {
            spark.read.parquet(f"{lake.root}/{name}").count() for name in table_names
        } == {expected_count}


def test_separate_batch_loads_followed_by_stream(lake, run):
    run("load-catalog IN LAKE --songs-by-year")
    run("load-log IN LAKE --songs-by-year")
    run(
        "stream songplays LAKE --log-folder {root}/late-log --checkpoint {tmp}/progress"
    )
    assert bag(lake.songplays.read(), "level") == {("free",): 1, ("paid",): 1}


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("ingest", "log_events", 2),
        ("dimensions", "users_table", 1),
        ("matches", "matches", 1),
        ("hourly", "hourly_plays", 1),
        ("spells", "listening_spells", 1),
        ("trending", "trending_songs", 8),
    ],
)
def test_streaming_jobs_write_plain_parquet(spark, lake, run, job, table, rows):
    folder_args = "--log-folder {root}/log_data --catalog-folder {root}/song-data"
    run(f"stream {job} LAKE {folder_args} --checkpoint {{tmp}}/progress")
    assert spark.read.parquet(f"{lake.root}/{table}").count() == rows


def test_feed_inspection_commands(run):
    assert "Alpha" in run("preview catalog IN --rows 1")
    assert "sessionId" in run("schema log IN")
    assert "distinct_count" in run("profile catalog IN")
    assert "malformed" in run("validate IN LAKE")


def test_reports_print_or_save(spark, tmp_path, run):
    assert "Beta" in run("report catalog-gaps IN")
    run("report churn-scores IN --cutoff 2020-01-16 --save {tmp}/churn")
    assert bag(spark.read.parquet(str(tmp_path / "churn")), "churned") == {(True,): 1}
    with pytest.raises(SystemExit, match="--cutoff"):
        run("report churn-scores IN")


@pytest.mark.parametrize("name", commands.REPORTS)
def test_reports_require_only_arguments_supplied_by_cli(name):
    parameters = inspect.signature(commands.REPORTS[name]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required and required <= {"events", "catalog", "cutoff_ms"}
