"""Fault injection that simulates a job crashing between catalog statements."""

from contextlib import contextmanager
from itertools import count

import pytest

from millrace.tables.table import Table

# Statements in a partition swap: hide the new partitions, record the pending swap, add the new partitions,
# hide the old ones, drop the old ones, make all partitions visible, and clear the swap record.
SWAP_STATEMENT_COUNT = 7


@contextmanager
def crash_at_statement(number):
    """Inject a ``ConnectionError`` after ``number`` table statements and assert that the block raises it."""
    original_run, counter = Table._run, count()

    def run_or_crash(table, statement):
        if next(counter) == number:
            raise ConnectionError
        original_run(table, statement)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(ConnectionError):
        monkeypatch.setattr(Table, "_run", run_or_crash)
        yield
