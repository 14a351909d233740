"""Fault injection helpers for job tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from gapsignals.sources.files import Folder


class InjectedFailure(RuntimeError):
    """A simulated failure raised by a test."""


@contextmanager
def crashing(
    table: str, *, after_commit: bool = False, times: int = 1000
) -> Iterator[None]:
    """Fail writes to a table once their files are staged, just before or after the commit point."""
    original_rename = Folder.rename
    remaining_failures = iter(range(times))

    def failing_rename(folder: Folder, src: str, dst: str) -> None:
        is_commit = folder.path.endswith(f"/{table}") and src.startswith("_staged")
        should_fail = is_commit and next(remaining_failures, None) is not None
        if after_commit or not should_fail:
            original_rename(folder, src, dst)
        if should_fail:
            raise InjectedFailure(f"crash while writing {table}")

    with mock.patch.object(Folder, "rename", failing_rename):
        yield


@contextmanager
def crashing_after_moves(count: int) -> Iterator[None]:
    """Allow `count` folder renames to succeed, then fail all later ones."""
    original_rename = Folder.rename
    remaining_renames = iter(range(count))

    def failing_rename(folder: Folder, src: str, dst: str) -> None:
        if next(remaining_renames, None) is None:
            raise InjectedFailure(f"crash before moving {src}")
        original_rename(folder, src, dst)

    with mock.patch.object(Folder, "rename", failing_rename):
        yield
