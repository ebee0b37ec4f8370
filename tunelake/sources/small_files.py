"""Executor-side I/O for large numbers of small Parquet files on a mounted file system.

Each public function takes and yields Arrow batches, for `mapInArrow`, and is safe to retry.
"""

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path
from shutil import copyfile
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tunelake.sources.layout import partition_folder

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_BATCH = 10_000
_BYTES_PER_CHECKSUM = 512
# Below this row count, dictionary encoding takes a third of the write time and saves little space.
_DICTIONARY_ROW_THRESHOLD = 100

# Spark's error class for failed writes, reused so callers can detect them on any table type.
_WRITE_FAILED_ERROR_CLASS = "[TASK_WRITE_FAILED]"


def write_files(root: str, partition_by: Sequence[str], batches: Batches) -> Batches:
    """Write sorted rows under `root`, yielding one `file` and target `folder` per partition."""
    attempt_id, files, folders = uuid4().hex, [], []
    os.makedirs(f"{root}/{attempt_id}")
    for file_index, (folder, slices) in enumerate(
        groupby(_split_batches_by_partition(batches, partition_by), itemgetter(0))
    ):
        name = f"{attempt_id}/{file_index}.snappy.parquet"
        _write_file(f"{root}/{name}", map(itemgetter(1), slices))
        files.append(name)
        folders.append(folder)
        if len(files) == _ROWS_PER_BATCH:
            yield pa.record_batch({"file": files, "folder": folders})
            files, folders = [], []
    if files:
        yield pa.record_batch({"file": files, "folder": folders})


def name_folders(batches: Batches) -> Batches:
    """Map rows of partition values to their partition directory, in the `folder` column."""
    for batch in batches:
        folders = [
            folder
            for folder, _ in _split_batches_by_partition([batch], batch.schema.names)
        ]
        yield pa.record_batch({"folder": pa.array(folders, pa.string())})


def move_files(
    source_root: str, target_root: str, prefix: str, batches: Batches
) -> Batches:
    """Move each `file` into its `folder`, skipping files already moved by an earlier attempt."""
    for batch in batches:
        for name, folder in zip(batch["file"].to_pylist(), batch["folder"].to_pylist()):
            target = f"{target_root}/{folder}/{prefix}{_stored_name(name)}"
            try:
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.rename(f"{source_root}/{name}", target)
            except OSError as error:
                if not os.path.exists(target):
                    message = f"{_WRITE_FAILED_ERROR_CLASS} {error.strerror}"
                    raise OSError(error.errno, message, target) from error
        yield batch


def refill_folders(
    source_root: str, target_root: str, schema: pa.Schema, batches: Batches
) -> Batches:
    """Overwrite each partition `folder` with its staged `files`, which may be an empty list.

    No path is deleted. Each existing file is replaced atomically, and surplus files are replaced
    with empty Parquet files. The source files are kept so that the operation is idempotent.
    """
    for batch in batches:
        for folder, files in zip(
            batch["folder"].to_pylist(), batch["files"].to_pylist()
        ):
            os.makedirs(f"{target_root}/{folder}", exist_ok=True)
            for target, name in _plan_file_replacements(
                f"{target_root}/{folder}", sorted(files)
            ).items():
                temp_path = f"{source_root}/{os.path.dirname(name or '')}/{uuid4().hex}"
                if name:
                    copyfile(f"{source_root}/{name}", temp_path)
                else:
                    pq.write_table(schema.empty_table(), temp_path, store_schema=False)
                os.replace(temp_path, target)
                _refresh_checksums(Path(target))
        yield batch


def list_folders(batches: Batches) -> Batches:
    """List the non-hidden entries directly under each `path`."""
    for folder in _iter_paths(batches):
        yield pa.record_batch(
            {"path": pa.array(_list_visible_paths(folder), pa.string())}
        )


def read_folders(schema: pa.Schema, batches: Batches) -> Batches:
    """Read the data files directly under each `path`, appending that path as a column."""
    row_groups, folders, row_count = [], [], 0
    for folder in _iter_paths(batches):
        for row_group in _read_row_groups(folder, schema):
            row_groups.append(row_group)
            folders.append(folder)
            row_count += len(row_group)
            if row_count >= _ROWS_PER_BATCH:
                yield from _merged(row_groups, folders)
                row_groups, folders, row_count = [], [], 0
    if row_groups:
        yield from _merged(row_groups, folders)


def _split_batches_by_partition(
    batches: Batches, partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the directory and non-partition columns of each contiguous single-partition slice."""
    for batch in batches:
        data = batch.drop_columns(list(partition_by))
        offset = 0
        for values, group in groupby(
            zip(*(batch[name].to_pylist() for name in partition_by))
        ):
            row_count = sum(1 for _ in group)
            yield "/".join(map(partition_folder, partition_by, values)), data.slice(
                offset, row_count
            )
            offset += row_count


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    # Peek at two slices, since the first may be short only because of a batch boundary.
    first_batches = list(islice(batches, 2))
    use_dictionary = sum(map(len, first_batches)) >= _DICTIONARY_ROW_THRESHOLD
    with (
        pa.OSFile(path, "wb") as stream,
        pq.ParquetWriter(
            stream,
            first_batches[0].schema,
            use_dictionary=use_dictionary,
            store_schema=False,
        ) as writer,
    ):
        for batch in chain(first_batches, batches):
            writer.write_batch(batch)


def _stored_name(staged_name: str) -> str:
    return f"part-{staged_name.replace('/', '-')}"


def _plan_file_replacements(
    folder: str, staged_files: list[str]
) -> dict[str, str | None]:
    """Map each target path to a staged file or None. Paths of appended files are never reused."""
    existing_paths = sorted(_list_visible_paths(folder))
    new_paths = [f"{folder}/{_stored_name(name)}" for name in staged_files]
    reusable_paths = [
        path
        for path in existing_paths
        if path not in new_paths and "~" not in os.path.basename(path)
    ]
    return dict.fromkeys(existing_paths) | dict(
        zip([*reusable_paths, *new_paths[len(reusable_paths) :]], staged_files)
    )


def _refresh_checksums(file: Path) -> None:
    """Update the file's `.crc` sidecar, if any, since Spark rejects a checksum mismatch."""
    checksum_path = file.with_name(f".{file.name}.crc")
    if checksum_path.exists():
        with file.open("rb") as data_file, checksum_path.open("wb") as checksum_file:
            checksum_file.write(b"crc\0" + _BYTES_PER_CHECKSUM.to_bytes(4, "big"))
            for chunk in iter(partial(data_file.read, _BYTES_PER_CHECKSUM), b""):
                checksum_file.write(zlib.crc32(chunk).to_bytes(4, "big"))


def _iter_paths(batches: Batches) -> Iterator[str]:
    for batch in batches:
        yield from batch["path"].to_pylist()


def _list_visible_paths(folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in os.listdir(folder)
        if not name.startswith(("_", "."))
    ]


def _read_row_groups(folder: str, schema: pa.Schema) -> Iterator[pa.Table]:
    """Yield the row groups of a directory's files, cast to `schema`. Missing columns are null."""
    for path in _list_visible_paths(folder):
        with pa.OSFile(path) as stream:
            parquet_file = pq.ParquetFile(stream)
            for index in range(parquet_file.num_row_groups):
                row_group = parquet_file.read_row_group(index, use_threads=False)
                if row_group.schema != schema:
                    file_columns = dict(zip(row_group.column_names, row_group.columns))
                    columns = {
                        name: file_columns.get(name, pa.nulls(len(row_group)))
                        for name in schema.names
                    }
                    row_group = pa.table(columns).cast(schema)
                yield row_group


def _merged(row_groups: list[pa.Table], folders: list[str]) -> Batches:
    folder_indices = np.repeat(
        np.arange(len(row_groups)), [len(row_group) for row_group in row_groups]
    )
    table = pa.concat_tables(row_groups).combine_chunks()
    return table.append_column(
        "path", pa.array(folders).take(folder_indices)
    ).to_batches()
