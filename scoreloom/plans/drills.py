"""Fault injection for recovery drills: crash a job just before it commits to verify that it recovers on restart."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from scoreloom.errors import DrillError
from scoreloom.sources.tables import AtomicTable


class _SimulatedCrash(BaseException):
    """Extends BaseException rather than Exception to bypass the table's cleanup, as a real crash would."""


@contextmanager
def simulate_crash_before_commit(
    table: AtomicTable, expect_change: bool = True
) -> Iterator[None]:
    """Abort the block once a table write has produced its data files, leaving them in place but uncommitted.

    If the block finishes without such a write, recovery was not exercised, so DrillError is raised unless
    `expect_change` is False.
    """

    def raise_crash(_: DataFrame) -> None:
        raise _SimulatedCrash

    original_hook, table.before_commit = table.before_commit, raise_crash
    try:
        yield
    except _SimulatedCrash:
        return
    finally:
        table.before_commit = original_hook
    if expect_change:
        raise DrillError(
            "the job ended without changing the table, so it was never stopped"
        )
