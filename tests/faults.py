"""Fault injection helpers for crash recovery tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from skyledger.sources.warehouse import Snapshot, Warehouse


class Crash(RuntimeError):
    pass


@contextmanager
def crash_before_logging(warehouse: Warehouse, table: str) -> Iterator[None]:
    """Simulate a crash after the table's data is written but before it is committed."""
    log_snapshot = warehouse.log_snapshot

    def fail_before_commit(snapshot: Snapshot) -> None:
        if snapshot.table_name == table:
            raise Crash(table)
        log_snapshot(snapshot)

    with patch.object(warehouse, "log_snapshot", fail_before_commit):
        yield


@contextmanager
def crash_after_logging(warehouse: Warehouse, table: str) -> Iterator[None]:
    """Simulate a crash after the table's write is committed but before it is acknowledged."""
    log_snapshot = warehouse.log_snapshot

    def fail_after_commit(snapshot: Snapshot) -> None:
        log_snapshot(snapshot)
        if snapshot.table_name == table:
            raise Crash(table)

    with patch.object(warehouse, "log_snapshot", fail_after_commit):
        yield
