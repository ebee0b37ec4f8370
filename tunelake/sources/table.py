"""A directory-based Parquet table with idempotent, crash-safe writes.

Tables are plain partitioned Parquet, which any engine can read. Every change other than a full
overwrite has an id and is first written to a hidden staging directory. Once fully staged, it can be
committed by whichever job writes next, and a commit marker then prevents it from being applied
again. A table supports only one writer at a time.

A full overwrite truncates the directory first, so it is recorded in a journal next to the table.
Reads and incremental changes fail until the overwrite has completed.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.concurrency import parallel_for_each
from tunelake.sources.files import FileSystemClient, StagingFolder, join_path
from tunelake.sources.layout import few_large_folders, partition_folder

_APPLIED = "_applied"
_PENDING = "_pending"
_APPEND = "_append"
_REPLACE = "_replace"
_JOURNAL = "_journal"
_DONE = "_done"
_SUCCESS_MARKER = "_SUCCESS"
_SETTINGS = "_settings"


class IncompleteTableError(RuntimeError):
    """Raised when an overwrite failed partway through and left the table incomplete."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


@dataclass(frozen=True)
class Table:
    """A table's location, declared schema and the `layout` that distributes rows across files."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    layout: Callable[[DataFrame, Sequence[str]], DataFrame] = few_large_folders

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.path)

    @property
    def _journal(self) -> str:
        parent = self._files.qualified(self.path).rpartition("/")[0]
        return join_path(parent, _JOURNAL, self.name)

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the table with its declared types and column order.

        If partition values are given, only those partitions are listed and read.
        """
        self._require_whole()
        return self._scan(partitions)

    def read_for_update(
        self, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Recover any interrupted change, then read the table. A new table reads as empty."""
        self.settle()
        return self._scan(partitions)

    def read_appended(
        self, change_id: str, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read the rows added by one `append`, provided their partitions haven't been rewritten."""
        return self._scan(
            partitions, pathGlobFilter=f"{_validate_change_id(change_id)}~*"
        )

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partition values. Meant for low-cardinality date partitions."""
        return [
            tuple(values)
            for values in df.select(*self.partition_by).distinct().collect()
        ]

    def exists(self) -> bool:
        """Return whether a write to the table was ever started."""
        return self._files.exists(self.path) or self._files.exists(self._journal)

    def version(self) -> str:
        """Return an id that changes with each committed write, without listing data directories."""
        change_ids = sorted(self._files.names(join_path(self.path, _APPLIED)))
        written_at = self._files.modified_at(join_path(self.path, _SUCCESS_MARKER))
        return hashlib.sha256(repr([written_at, change_ids]).encode()).hexdigest()

    def fixed_setting(self, name: str, initial_value: int) -> int:
        """Return an immutable setting that the stored data depends on, setting it on first use."""
        setting_dir = join_path(self.path, _SETTINGS, name)
        if not any(self._files.names(setting_dir)):
            self._files.touch(join_path(setting_dir, str(initial_value)))
        return int(next(self._files.names(setting_dir)))

    def has_applied(self, change_id: str) -> bool:
        return self._files.exists(self._marker(change_id))

    def overwrite(self, df: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the table and its commit markers, unless this change was already applied."""
        if change_id and self.has_applied(change_id):
            return
        for staging_dir in self._open_rewrites():
            self._files.touch(join_path(staging_dir, _DONE))
        self._write_whole(df)
        if change_id:
            self._files.touch(self._marker(change_id))

    def rewrite(self, df: DataFrame) -> None:
        """Replace all rows with data derived from the table itself, keeping its commit markers."""
        self.settle()
        staging = StagingFolder(self.spark, self._journal, "rewrite")
        df.select(*self.schema.names).write.parquet(join_path(staging.path, "rows"))
        self._copy_markers(self.path, staging.path)
        self._files.touch(join_path(staging.path, _REPLACE))
        self.settle()
        staging.discard()

    def blank_leftovers(self) -> None:
        """Purge the rows left in staging directories by interrupted jobs."""
        self.settle()
        for parent in (join_path(self.path, _PENDING), self._journal):
            for name in sorted(self._files.names(parent)):
                empty_df = empty_dataframe(self.spark, self.schema)
                empty_df.write.mode("overwrite").parquet(
                    join_path(parent, name, "rows")
                )

    def append(self, df: DataFrame, change_id: str) -> None:
        """Append rows exactly once per change id, without modifying existing files."""
        self._change(change_id, _APPEND, partial(self._stage_files, df))

    def replace_partitions(
        self, df: DataFrame, change_id: str, vacated: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, exactly once per change id.

        `vacated` identifies partitions that lose rows; they are truncated if `df` has no rows for
        them. Both DataFrames may be derived from the table itself. Other partitions are unchanged.
        """
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions to replace")

        def stage_partitions(staging_dir: str) -> None:
            df.select(*self.schema.names).write.parquet(join_path(staging_dir, "rows"))
            if vacated is not None:
                staged_partitions_df = (
                    self._staged_rows(staging_dir).select(*self.partition_by).distinct()
                )
                emptied_df = (
                    vacated.select(*self.partition_by)
                    .distinct()
                    .subtract(staged_partitions_df)
                )
                emptied_df.write.parquet(join_path(staging_dir, "emptied"))

        self._change(change_id, _REPLACE, stage_partitions)

    def settle(self) -> None:
        """Create the table if needed and commit fully staged changes left by interrupted jobs."""
        for staging_dir in self._open_rewrites():
            self._write_whole(self._staged_rows(staging_dir))
            self._copy_markers(staging_dir, self.path)
            self._files.touch(join_path(staging_dir, _DONE))
        self._require_whole()
        self._files.make_folder(self.path)
        stored_partition_by = self._files.partition_columns(self.path)
        if stored_partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{self.name} is partitioned by {stored_partition_by}, not {self.partition_by}"
            )
        for name in sorted(self._files.names(join_path(self.path, _PENDING))):
            change_id = name.partition("~")[0]
            if not self.has_applied(change_id):
                self._publish(join_path(self.path, _PENDING, name), change_id)

    def _change(
        self, change_id: str, change_type: str, stage_change: Callable[[str], None]
    ) -> None:
        self.settle()
        if self.has_applied(change_id):
            return
        staging = StagingFolder(self.spark, join_path(self.path, _PENDING), change_id)
        stage_change(staging.path)
        self._files.touch(join_path(staging.path, change_type))
        self._publish(staging.path, change_id)
        staging.discard()

    def _publish(self, staging_dir: str, change_id: str) -> None:
        """Commit a change to the table if it is fully staged. Every step is idempotent."""
        if self._files.exists(join_path(staging_dir, _APPEND)):
            self._move_in(staging_dir, change_id)
        elif self._files.exists(join_path(staging_dir, _REPLACE)):
            self._swap_in(staging_dir)
        else:
            return
        self._files.touch(self._marker(change_id))

    def _stage_files(self, df: DataFrame, staging_dir: str) -> None:
        self._writer(df).parquet(join_path(staging_dir, "rows"))

    def _move_in(self, staging_dir: str, change_id: str) -> None:
        source_root = join_path(staging_dir, "rows")

        def move_file(relative_path: str) -> None:
            *partition_segments, name = relative_path.split("/")
            target = join_path(self.path, *partition_segments, f"{change_id}~{name}")
            self._files.move(join_path(source_root, relative_path), target)

        parallel_for_each(
            self.spark,
            move_file,
            self._files.data_files(source_root, len(self.partition_by)),
        )

    def _swap_in(self, staging_dir: str) -> None:
        """Overwrite partitions with their staged data in one job.

        Dynamic partition overwrite skips partitions with no rows. Each partition to truncate
        therefore gets a placeholder row, whose file is then replaced with an empty Parquet file.
        """
        df = self._staged_rows(staging_dir)
        emptied_partitions = []
        if self._files.exists(join_path(staging_dir, "emptied")):
            placeholder_df = self.spark.read.schema(self.schema).parquet(
                join_path(staging_dir, "emptied")
            )
            df = df.union(placeholder_df)
            emptied_partitions = placeholder_df.select(*self.partition_by).collect()
        empty_parquet_path = join_path(staging_dir, "blank")
        if emptied_partitions:
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(empty_parquet_path)
            empty_parquet_path = join_path(
                empty_parquet_path, next(self._files.names(empty_parquet_path))
            )
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(self.path)

        def truncate_partition(partition_dir: str) -> None:
            for name in list(self._files.names(partition_dir)):
                self._files.copy(empty_parquet_path, join_path(partition_dir, name))

        parallel_for_each(
            self.spark, truncate_partition, list(map(self._folder, emptied_partitions))
        )

    def _write_whole(self, df: DataFrame) -> None:
        success_marker = join_path(self.path, _SUCCESS_MARKER)
        if not self._files.exists(self._journal):
            # Keep existing data readable if the write fails before it truncates the directory.
            if self.exists():
                self._files.touch(success_marker)
            self._files.make_folder(self._journal)
        self._replace_files(df)
        self._files.touch(success_marker)

    def _replace_files(self, df: DataFrame) -> None:
        self._writer(df).option("partitionOverwriteMode", "static").parquet(self.path)

    def _require_whole(self) -> None:
        success_marker = join_path(self.path, _SUCCESS_MARKER)
        if not self._files.exists(success_marker) and self._files.exists(self._journal):
            raise IncompleteTableError(
                f"The overwrite of {self.name} didn't finish; run it again"
            )

    def _open_rewrites(self) -> list[str]:
        """List directories of fully staged rewrites that are neither committed nor superseded."""
        journal_dirs = (
            join_path(self._journal, name) for name in self._files.names(self._journal)
        )
        rewrite_dirs = (
            path
            for path in journal_dirs
            if self._files.exists(join_path(path, _REPLACE))
        )
        return [
            path
            for path in rewrite_dirs
            if not self._files.exists(join_path(path, _DONE))
        ]

    def _copy_markers(self, source: str, target: str) -> None:
        change_ids = self._files.names(join_path(source, _APPLIED))
        markers = [join_path(target, _APPLIED, change_id) for change_id in change_ids]
        parallel_for_each(self.spark, self._files.touch, markers)

    def _scan(self, partitions: Iterable[Sequence] | None, **options: str) -> DataFrame:
        paths = [self.path]
        if partitions is not None:
            paths = [
                path
                for path in map(self._folder, partitions)
                if self._files.exists(path)
            ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **options
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _staged_rows(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            join_path(staging_dir, "rows")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = self.layout(df.select(*self.schema.names), self.partition_by)
        return output_df.write.mode("overwrite").partitionBy(*self.partition_by)

    def _folder(self, partition_values: Sequence) -> str:
        return join_path(
            self.path, *map(partition_folder, self.partition_by, partition_values)
        )

    def _marker(self, change_id: str) -> str:
        return join_path(self.path, _APPLIED, _validate_change_id(change_id))


def _validate_change_id(change_id: str) -> str:
    """Return the change id after checking that it is safe to use in file names."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", change_id):
        raise ValueError(
            f"An id consists of letters, digits, '.', '_' and '-': {change_id!r}"
        )
    return change_id
