"""A table with millions of partition directories, each holding only a few rows.

Spark's built-in reader keeps every file name on the driver, and partition discovery is quadratic in
the number of directories. On a mounted file system its writer can spawn three processes per
directory. This module treats directory and file paths as rows, which Spark distributes across
tasks. The storage format is still standard partitioned Parquet.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.operators.sizing import get_shuffle_partitions
from tunelake.schemas import TEXT, record
from tunelake.sources import small_files
from tunelake.sources.files import StagingFolder, join_path
from tunelake.sources.layout import HIVE_DEFAULT_PARTITION
from tunelake.sources.scratch import spooled
from tunelake.sources.table import Table, empty_dataframe

_PATH_SCHEMA = record(path=TEXT)
_FOLDER_SCHEMA = record(folder=TEXT)
_MOVE_SCHEMA = record(file=TEXT, folder=TEXT)

# Overwrite options that truncate the table without writing the _SUCCESS marker.
_TRUNCATE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class HighlyPartitionedTable(Table):
    """A `Table` that is read and written without listing its partitions on the driver.

    A full scan eagerly reads every file once and materializes the rows in the shared directory.
    Later reads reuse that copy until a write changes the table's `version`.
    """

    @property
    def _is_mounted(self) -> bool:
        return self._files.qualified(self.path).startswith("file:")

    @property
    def _held(self) -> StructType:
        """The schema of the data files, which excludes the partition columns."""
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    @cached_property
    def _read_versions(self) -> dict[str, DataFrame]:
        return {}

    def _scan(self, partitions: Iterable[Sequence] | None, **options: str) -> DataFrame:
        is_full_scan = partitions is None and not options
        if (
            not is_full_scan
            or self._files.partition_columns(self.path) != self.partition_by
        ):
            return super()._scan(partitions, **options)
        version = self.version()
        if version not in self._read_versions:
            self._read_versions[version] = self._read_files()
        return self._read_versions[version].toDF(*self.schema.names)

    def _read_files(self) -> DataFrame:
        partition_values = {
            name: _extract_partition_value(segment_index).cast(
                self.schema[name].dataType
            )
            for segment_index, name in enumerate(
                self.partition_by, -len(self.partition_by)
            )
        }
        return spooled(
            self._contents().withColumns(partition_values).select(*self.schema.names)
        )

    def _contents(self) -> DataFrame:
        """Read the non-partition columns, along with the `path` of each row's directory."""
        data_schema = self._held
        if not self._is_mounted:
            df = self.spark.read.schema(data_schema).parquet(
                self.path, recursiveFileLookup=True
            )
            partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
            return df.withColumn("path", _unescape_partition_value(partition_dir))
        paths_df = self.spark.range(0, 1, 1, 1).select(
            F.lit(self._mounted(self.path)).alias("path")
        )
        for _ in self.partition_by:
            paths_df = paths_df.mapInArrow(small_files.list_folders, _PATH_SCHEMA)
            paths_df = paths_df.repartition(get_shuffle_partitions(self.spark), "path")
        read_partitions = partial(
            small_files.read_folders, to_arrow_schema(data_schema)
        )
        return paths_df.mapInArrow(
            read_partitions, StructType([*data_schema, *_PATH_SCHEMA])
        )

    def _replace_files(self, df: DataFrame) -> None:
        if not self._is_mounted:
            super()._replace_files(df)
            return
        staging = StagingFolder(self.spark, self._journal, "overwrite")
        try:
            self._stage_files(df, staging.path)
            truncate_writer = empty_dataframe(self.spark, self.schema).write.options(
                **_TRUNCATE_OPTIONS
            )
            truncate_writer.parquet(self.path, "overwrite", list(self.partition_by))
            self._move_staged(staging.path, prefix="")
        finally:
            staging.discard()

    def _stage_files(self, df: DataFrame, staging_dir: str) -> None:
        """Stage the data files and a manifest of moves, which excludes files from failed tasks."""
        if not self._is_mounted:
            super()._stage_files(df, staging_dir)
            return
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        sorted_df = self.layout(typed_df, self.partition_by).sortWithinPartitions(
            *self.partition_by
        )
        root = self._mounted(join_path(staging_dir, "rows"))
        write_partitions = partial(small_files.write_files, root, self.partition_by)
        sorted_df.mapInArrow(write_partitions, _MOVE_SCHEMA).write.parquet(
            join_path(staging_dir, "moves")
        )

    def _move_in(self, staging_dir: str, change_id: str) -> None:
        if self._files.exists(join_path(staging_dir, "moves")):
            self._move_staged(staging_dir, prefix=f"{change_id}~")
        else:
            super()._move_in(staging_dir, change_id)

    def _move_staged(self, staging_dir: str, prefix: str) -> None:
        roots = self._mounted(join_path(staging_dir, "rows")), self._mounted(self.path)
        manifest_df = self.spark.read.schema(_MOVE_SCHEMA).parquet(
            join_path(staging_dir, "moves")
        )
        moved_df = manifest_df.mapInArrow(
            partial(small_files.move_files, *roots, prefix), _MOVE_SCHEMA
        )
        moved_df.write.format("noop").mode("append").save()

    def _swap_in(self, staging_dir: str) -> None:
        """Overwrite partitions with their staged data, distributing the work across tasks."""
        if not self._is_mounted:
            super()._swap_in(staging_dir)
            return
        swap_dir = StagingFolder(self.spark, staging_dir, "swap")
        try:
            self._stage_files(self._staged_rows(staging_dir), swap_dir.path)
            self._files.make_folder(join_path(swap_dir.path, "rows"))
            manifest_df = self.spark.read.schema(_MOVE_SCHEMA).parquet(
                join_path(swap_dir.path, "moves")
            )
            if self._files.exists(join_path(staging_dir, "emptied")):
                emptied_df = self.spark.read.schema(self.schema).parquet(
                    join_path(staging_dir, "emptied")
                )
                emptied_df = emptied_df.select(*self.partition_by)
                emptied_dirs_df = emptied_df.mapInArrow(
                    small_files.name_folders, _FOLDER_SCHEMA
                )
                manifest_df = manifest_df.unionByName(
                    emptied_dirs_df, allowMissingColumns=True
                )
            replacements_df = (
                manifest_df.repartition(get_shuffle_partitions(self.spark), "folder")
                .groupBy("folder")
                .agg(F.collect_list("file").alias("files"))
            )
            roots = self._mounted(join_path(swap_dir.path, "rows")), self._mounted(
                self.path
            )
            overwrite_partitions = partial(
                small_files.refill_folders, *roots, to_arrow_schema(self._held)
            )
            replacements_df.mapInArrow(
                overwrite_partitions, replacements_df.schema
            ).write.format("noop").mode("append").save()
        finally:
            swap_dir.discard()

    def _mounted(self, path: str) -> str:
        return self._files.qualified(path).removeprefix("file:")


def _extract_partition_value(segment_index: int) -> Column:
    """Extract the value of one `column=value` segment of `path` as a string."""
    value = F.regexp_replace(
        F.split_part(F.col("path"), F.lit("/"), F.lit(segment_index)), "^[^=]*=", ""
    )
    return F.when(value != HIVE_DEFAULT_PARTITION, _unescape_partition_value(value))


def _unescape_partition_value(escaped: Column) -> Column:
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
