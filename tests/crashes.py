"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from tunelake.sources.files import FileSystemClient


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_at(operation: str, when: Callable[[str], bool]) -> Iterator[None]:
    """Inject and expect a crash before the file operation whose first path satisfies `when`."""
    original = getattr(FileSystemClient, operation)

    def failing_operation(fs: FileSystemClient, path: str, *args: str) -> None:
        if when(path):
            raise SimulatedCrash("simulated crash")
        original(fs, path, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystemClient, operation, failing_operation)
        with pytest.raises(Exception, match="simulated crash"):
            yield


def crash_while_staging(table_name: str):
    """Crash after a change is written to its staging directory but before it is marked complete."""
    return crash_at("touch", lambda path: f"/{table_name}/_pending/" in path)


def crash_before_marking(table_name: str):
    """Crash after a change is written to the table but before it is marked as applied."""
    return crash_at("touch", lambda path: f"/{table_name}/_applied/" in path)
