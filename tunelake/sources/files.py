"""Path and marker file operations on any file system in the session's Hadoop configuration."""

import os
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from tunelake.concurrency import parallel_for_each


def join_path(root: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([root.rstrip("/"), *parts])


class FileSystemClient:
    """Client for the file system containing `location`. Handles metadata only, never row data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches_any(self, pattern: str) -> bool:
        """Return whether a glob matches at least one file or directory."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names(self, directory: str) -> Iterator[str]:
        """List a directory's entry names, if it exists, excluding those Spark treats as hidden."""
        return (
            name for name in self._entries(directory) if not name.startswith(("_", "."))
        )

    def data_files(self, directory: str, depth: int) -> list[str]:
        """List the relative paths of files nested `depth` subdirectories below `directory`."""
        paths = [""]
        for _ in range(depth + 1):
            parents, paths = paths, []
            parallel_for_each(
                self._spark, partial(self._list_into, paths, directory), parents
            )
        return sorted(path.removeprefix("/") for path in paths)

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds, or 0 if it does not exist."""
        if not self.exists(path):
            return 0
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def partition_columns(self, directory: str) -> tuple[str, ...] | None:
        """Infer partition columns from one file's `column=value` path; None if no file exists."""
        for name in self.names(directory):
            if "=" not in name:
                return ()
            child_columns = self.partition_columns(join_path(directory, name))
            if child_columns is not None:
                return name.partition("=")[0], *child_columns
        return None

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent directories."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file, overwriting the target."""
        copy_args = self._system, self._path(source), self._system, self._path(target)
        self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, self._system.getConf()
        )

    def _entries(self, directory: str) -> Iterator[str]:
        """Yield all entry names. Local paths use `os.scandir`, as Hadoop lists them eagerly."""
        scheme, _, local_path = self.qualified(directory).partition(":")
        if scheme == "file" and os.path.isdir(local_path):
            with os.scandir(local_path) as entries:
                yield from (entry.name for entry in entries)
        elif self.exists(directory):
            statuses = self._system.listStatusIterator(self._path(directory))
            while statuses.hasNext():
                yield statuses.next().getPath().getName()

    def _list_into(self, paths: list[str], root: str, parent: str) -> None:
        paths.extend([f"{parent}/{name}" for name in self.names(root + parent)])


class StagingFolder(FileSystemClient):
    """A new, uniquely named staging directory. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = join_path(parent, f"{label}~{uuid4().hex}")
        self.make_folder(self.path)

    def discard(self) -> None:
        self._system.delete(self._path(self.path), True)

    def discard_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path(self.path))
