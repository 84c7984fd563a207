"""Inject write failures for one table to simulate a job crashing between two outputs."""

from unittest import mock

from chatledger.sinks.tables import Table


class InjectedFailure(Exception):
    """Raised to simulate a failed write."""


def fail_writes_to(target: Table):
    """Return a context manager that fails all writes to `target`; other tables are unaffected."""
    original_write = Table._write

    def write_or_fail(table: Table, df) -> None:
        if table.path == target.path:
            raise InjectedFailure
        original_write(table, df)

    return mock.patch.object(Table, "_write", write_or_fail)
