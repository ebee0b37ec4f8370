"""Test the songs table, which is partitioned by year and artist. All data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.builders import create_catalog_df, data_files, song
from tests.comparison import bag
from tests.crashes import crash_at, crash_before_marking, crash_while_staging
from tunelake import schemas
from tunelake.sources import small_files
from tunelake.sources.files import FileSystemClient
from tunelake.sources.lake import SONG_ARTIST_PARTITION_COLUMNS, Lake
from tunelake.sources.scattered import HighlyPartitionedTable
from tunelake.sources.table import Table, IncompleteTableError

EDGE_CASE_IDS = [
    "007",
    "",
    None,
    "a/b=c",
    "50% + 1",
    "%41",
    "..",
    "_x",
    "tab\tline\n",
    "Björk 🎵",
]


def create_songs_df(spark, *artist_ids, years=(2001,)):
    records = [
        song(artist_id=artist_id, year=year)
        for artist_id in artist_ids
        for year in years
    ]
    return create_catalog_df(spark, *records).select(*schemas.SONGS_SCHEMA.names)


def list_partition_dirs(table: Table) -> set[Path]:
    return {Path(name).parent for name in data_files(table.path)}


def test_read_does_not_keep_partition_listing_on_driver(spark, lake):
    songs_df = create_songs_df(spark, *map(str, range(200)))
    lake.songs.overwrite(songs_df)
    stored_df = lake.songs.read()
    assert len(list_partition_dirs(lake.songs)) == 200 and bag(stored_df) == bag(
        songs_df
    )
    assert len(stored_df.inputFiles()) <= 8


@pytest.mark.parametrize("mounted", [True, False])
def test_partitions_and_rows_match_native_spark_table(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(HighlyPartitionedTable, "_is_mounted", mounted)
    actual_table, reference_table = (
        Lake(spark, str(tmp_path / name)).songs for name in ("a +b", "c")
    )
    native_tables = [
        Table(spark, table.path, schemas.SONGS_SCHEMA, SONG_ARTIST_PARTITION_COLUMNS)
        for table in (actual_table, reference_table)
    ]
    songs_df = create_songs_df(spark, *EDGE_CASE_IDS, "007", years=(0, -1, None))
    actual_table.overwrite(songs_df)
    native_tables[1].overwrite(songs_df)
    assert list_partition_dirs(actual_table) == list_partition_dirs(reference_table)
    assert (
        bag(actual_table.read())
        == bag(reference_table.read())
        == bag(native_tables[0].read())
        == bag(native_tables[1].read())
    )


def test_partition_spanning_arrow_batches_is_written_to_one_file(spark, lake, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    lake.songs.overwrite(create_songs_df(spark, *"aaaaab").coalesce(1))
    assert len(data_files(lake.songs.path)) == 2
    assert bag(lake.songs.read(), "artist_id") == {("a",): 5, ("b",): 1}


def test_overwrite_never_exposes_partial_data(spark, lake):
    lake.songs.overwrite(create_songs_df(spark, "a"))
    failing_df = create_songs_df(spark, "b").selectExpr(
        "* EXCEPT (title)", "string(raise_error('x')) title"
    )
    with pytest.raises(PySparkException):
        lake.songs.overwrite(failing_df)
    assert bag(lake.songs.read(), "artist_id") == {("a",): 1}
    with crash_at("touch", lambda path: path.endswith("_SUCCESS")):
        lake.songs.overwrite(create_songs_df(spark, "b"))
    with pytest.raises(IncompleteTableError):
        lake.songs.read()
    lake.songs.overwrite(create_songs_df(spark))
    assert not bag(lake.songs.read()) and not list(Path(lake.songs.path).glob("year=*"))


@pytest.mark.parametrize("crash", [crash_while_staging, crash_before_marking])
def test_append_retry_is_idempotent(spark, lake, crash):
    lake.songs.overwrite(create_songs_df(spark, "a"))
    with crash("songs_table"):
        lake.songs.append(create_songs_df(spark, "a", "b"), "x")
    lake.songs.append(create_songs_df(spark, "a", "b"), "x")
    assert bag(lake.songs.read(), "artist_id") == {("a",): 2, ("b",): 1}
    assert bag(lake.songs.read_appended("x"), "artist_id") == {("a",): 1, ("b",): 1}


def test_move_files_raises_on_missing_file(tmp_path):
    move_batches = [pa.record_batch({"file": ["a/0.parquet"], "folder": ["year=0"]})]
    with pytest.raises(FileNotFoundError):
        list(
            small_files.move_files(
                str(tmp_path / "from"), str(tmp_path / "to"), "", move_batches
            )
        )


def test_partitions_are_replaced_and_emptied_on_executors(spark, lake, monkeypatch):
    lake.songs.overwrite(create_songs_df(spark, "changed", "emptied", "other"))
    files_before = data_files(lake.songs.path)
    monkeypatch.delattr(FileSystemClient, "copy")
    lake.songs.replace_partitions(
        create_songs_df(spark, "changed"), "x", create_songs_df(spark, "emptied")
    )
    files_after = data_files(lake.songs.path)
    assert files_after.keys() == files_before.keys()
    assert [
        files_after[name] == files_before[name] for name in sorted(files_after)
    ] == [False, False, True]
    assert bag(lake.songs.read(), "artist_id") == {("changed",): 1, ("other",): 1}


@pytest.mark.parametrize("crash", [crash_while_staging, crash_before_marking])
def test_replace_partitions_retry_is_idempotent_on_native_spark_files(
    spark, lake, crash
):
    native_table = Table(
        spark, lake.songs.path, schemas.SONGS_SCHEMA, SONG_ARTIST_PARTITION_COLUMNS
    )
    native_table.overwrite(create_songs_df(spark, *EDGE_CASE_IDS))
    lake.songs.append(create_songs_df(spark, "007", "appended"), "a")
    replacement_df = create_songs_df(
        spark, "007", "007", "007", "appended", "new", None
    )
    with crash("songs_table"):
        lake.songs.replace_partitions(
            replacement_df, "x", create_songs_df(spark, *EDGE_CASE_IDS)
        )
    lake.songs.replace_partitions(
        replacement_df, "x", create_songs_df(spark, *EDGE_CASE_IDS)
    )
    assert bag(lake.songs.read()) == bag(native_table.read()) == bag(replacement_df)
    assert not bag(lake.songs.read_appended("a"))


def test_files_are_read_once_per_table_version(spark, lake):
    other_writer = Lake(spark, lake.root).songs
    other_writer.overwrite(create_songs_df(spark, "a"))
    assert lake.songs.read().inputFiles() == lake.songs.read().inputFiles()
    other_writer.append(create_songs_df(spark, "b"), "x")
    assert bag(lake.songs.read(), "artist_id") == {("a",): 1, ("b",): 1}
    other_writer.overwrite(create_songs_df(spark, "c"))
    assert bag(lake.songs.read(), "artist_id") == {("c",): 1}
