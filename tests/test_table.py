"""Test stored tables: partition layout, column types, idempotent writes and crash recovery."""

import dataclasses
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.builders import data_files, create_df
from tests.comparison import bag
from tests.crashes import crash_at, crash_before_marking, crash_while_staging
from tunelake.sources.layout import as_computed, many_small_folders, partition_folder
from tunelake.sources.scratch import new_scratch_path, get_shared_folder
from tunelake.sources.table import Table, IncompleteTableError

SCHEMA = "part string, value bigint"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), ("part",))
    table.overwrite(rows(spark, ("a", 1), ("b", 2)))
    return table


def rows(spark, *values):
    return create_df(spark, SCHEMA, values)


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(bag(table.read()).elements())


def test_partition_values_keep_their_declared_type(spark, table):
    table.overwrite(rows(spark, ("007", 1), ("7", 2), ("", 3), (None, 4)))
    assert table.read().schema == table.schema
    assert bag(table.read()) == {("007", 1): 1, ("7", 2): 1, (None, 3): 1, (None, 4): 1}


def test_partition_directory_names_match_spark(spark, table):
    ascii_chars = "".join(map(chr, range(32, 128)))
    values = [ascii_chars[:48], ascii_chars[48:], "tab\there", "..", None]
    table.overwrite(rows(spark, *[(value, 1) for value in values]))
    partition_dirs = {path.name for path in Path(table.path).glob("part=*")}
    assert partition_dirs == {partition_folder("part", value) for value in values}


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(spark, settings, table):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(rows(spark, ("b", 3)))
    assert read_sorted_rows(table) == [("b", 3)]
    assert not Path(table.path, "part=a").exists()
    table.overwrite(rows(spark))
    assert read_sorted_rows(table) == []


def test_failed_overwrite_blocks_reads_and_writes_until_retried(spark, table):
    failing_df = spark.range(3).selectExpr(
        "'a' AS part", "if(id = 2, raise_error('x'), id) AS value"
    )
    with pytest.raises(PySparkException):
        dataclasses.replace(table, layout=as_computed).overwrite(failing_df)
    with pytest.raises(IncompleteTableError):
        table.read()
    with pytest.raises(IncompleteTableError):
        table.append(rows(spark, ("a", 5)), "x")
    table.overwrite(rows(spark, ("c", 3)))
    assert read_sorted_rows(table) == [("c", 3)]


def test_rewrite_recovers_from_deleted_directory_and_keeps_applied_change_ids(
    spark, table
):
    table.append(rows(spark, ("c", 3)), "x")
    with crash_at("touch", lambda path: path.endswith("_SUCCESS")):
        table.rewrite(table.read().filter("value > 1"))
    shutil.rmtree(table.path)
    table.append(rows(spark, ("c", 3)), "x")
    assert read_sorted_rows(table) == [("b", 2), ("c", 3)]


def test_overwrite_supersedes_interrupted_rewrite(spark, table):
    with crash_at("touch", lambda path: path.endswith("_done")):
        table.rewrite(table.read().filter("value > 1"))
    table.overwrite(rows(spark, ("c", 3)))
    table.settle()
    assert read_sorted_rows(table) == [("c", 3)]


def test_job_count_is_independent_of_emptied_partition_count(spark, table):
    def count_jobs(num_partitions: int) -> int:
        to_delete_df = rows(spark, *[(f"p{i}", i) for i in range(num_partitions)])
        table.overwrite(to_delete_df)
        spark.sparkContext.setJobGroup(f"emptying {num_partitions}", "")
        table.replace_partitions(rows(spark, ("a", 1)), "x", vacated=to_delete_df)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert read_sorted_rows(table) == [("a", 1)]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"emptying {num_partitions}"
            )
        )

    assert count_jobs(20) == count_jobs(2)


def test_append_is_idempotent_per_change_id_and_preserves_existing_files(spark, table):
    files_before = data_files(table.path)
    for change_id in ("x", "x", "x2"):
        table.append(rows(spark, ("a", 1), ("c", 3)), change_id)
    assert read_sorted_rows(table) == [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("c", 3),
    ]
    assert bag(table.read_appended("x")) == {("a", 1): 1, ("c", 3): 1}
    assert files_before.items() <= data_files(table.path).items()
    assert spark.read.parquet(table.path).count() == 6
    assert not any(Path(table.path, "_pending").iterdir())


@pytest.mark.parametrize(
    "crash",
    [
        lambda: crash_while_staging("table"),
        lambda: crash_at("move", lambda path: "part=c" in path),
        lambda: crash_before_marking("table"),
    ],
    ids=["staging", "between files", "marking"],
)
def test_retry_completes_interrupted_append(spark, table, crash):
    batch_df = rows(spark, ("a", 5), ("c", 3))
    with crash():
        table.append(batch_df, "x")
    table.append(batch_df, "x")
    assert read_sorted_rows(table) == [("a", 1), ("a", 5), ("b", 2), ("c", 3)]


def test_replace_partitions_can_read_target_table_and_empty_a_partition(spark, table):
    unaffected_files = {
        name: mtime
        for name, mtime in data_files(table.path).items()
        if "part=b" in name
    }
    moved_df = table.read_for_update().filter("part = 'a'")
    table.replace_partitions(
        moved_df.selectExpr("'c' AS part", "value"), "x", vacated=moved_df
    )
    assert read_sorted_rows(table) == [("b", 2), ("c", 1)]
    assert unaffected_files.items() <= data_files(table.path).items()


@pytest.mark.parametrize("crash", [crash_while_staging, crash_before_marking])
def test_replace_partitions_retry_is_idempotent(table, crash):
    def increment_values() -> None:
        table.replace_partitions(
            table.read_for_update().selectExpr("part", "value + 1 value"), "x"
        )

    with crash("table"):
        increment_values()
    increment_values()
    assert read_sorted_rows(table) == [("a", 2), ("b", 3)]


def test_next_write_recovers_partition_lost_during_swap(spark, table):
    with crash_before_marking("table"):
        table.replace_partitions(rows(spark, ("a", 7)), "x")
    shutil.rmtree(Path(table.path, "part=a"))
    table.append(rows(spark, ("a", 8)), "y")
    table.settle()
    assert read_sorted_rows(table) == [("a", 7), ("a", 8), ("b", 2)]


@pytest.mark.parametrize("change_id", ["", "../x", "a~b", "_hidden", "a*"])
def test_append_rejects_invalid_change_ids(spark, table, change_id):
    with pytest.raises(ValueError):
        table.append(rows(spark), change_id)


def test_append_rejects_mismatched_partition_columns(spark, table):
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, table.path, table.schema).append(rows(spark, ("a", 5)), "x")
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_skewed_partition_is_split_across_write_tasks(spark):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS part"
    )
    partition_ids_df = many_small_folders(skewed_df, ["part"]).selectExpr(
        "spark_partition_id()"
    )
    assert max(bag(partition_ids_df).values()) < 2000


def test_scratch_path_is_under_configured_checkpoint_directory(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
