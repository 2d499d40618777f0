"""Fault injection for simulating a job crash between two writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfline.sinks.table import Table


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_after(writes: int) -> Iterator[None]:
    """Inject and expect a crash right after the block's n-th write commits, before progress is checkpointed."""
    committed_writes = []

    def inject_crash(write):
        def write_and_count(table: Table, *args) -> None:
            write(table, *args)
            # Staging writes are not visible to readers, so they don't count.
            if "/_staging/" not in table.location.uri:
                committed_writes.append(table.location.name)
                if len(committed_writes) == writes:
                    raise SimulatedCrash(committed_writes)

        return write_and_count

    with patch.multiple(
        Table, append=inject_crash(Table.append), replace=inject_crash(Table.replace)
    ):
        with pytest.raises(SimulatedCrash):
            yield
