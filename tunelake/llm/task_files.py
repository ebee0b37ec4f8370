"""Binary files that tasks write to and read from a shared folder, named by qualified URIs."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs


def is_local_file(uri: str) -> bool:
    """Whether the operating system itself can open the file, and so map it into memory."""
    return uri.startswith(("file:", "/"))


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears only when it is whole, so a repeated task can write it again."""
    system, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    attempt = f"{folder}/.{name}.{uuid4().hex}"
    with system.open_output_stream(attempt, compression=None) as stream:
        yield stream
    system.move(attempt, path)


def read_file_bytes(uri: str) -> np.ndarray:
    """The content of a file: mapped into memory if it is mounted, and fetched otherwise."""
    system, path = _resolve_filesystem(uri)
    with system.open_input_file(path) as stream:
        return np.frombuffer(stream.read_buffer(), np.uint8)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if is_local_file(uri):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
