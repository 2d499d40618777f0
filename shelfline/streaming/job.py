"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame

from shelfline.sinks.keyed import KeyedTable
from shelfline.sinks.table import Table
from shelfline.sources.bronze import Bronze
from shelfline.sources.instalments import stream_in_increments


class StreamJob(ABC):
    """Keeps ``table`` up to date. A job is built from a warehouse and can be stopped and restarted at any time."""

    name: ClassVar[str]  # Name of the job and its output table
    streamed: ClassVar[tuple[str, ...]]  # Bronze tables read as streams
    looked_up: ClassVar[
        tuple[str, ...]
    ] = ()  # Bronze tables read in full as static lookups
    table: Table | KeyedTable

    @abstractmethod
    def run(self, *inputs: DataFrame) -> None:
        """Process all new data and stop. Inputs are the ``streamed`` tables followed by the ``looked_up`` tables."""

    def update(self, bronze: Bronze, max_bytes_per_batch: int | None = None) -> None:
        """Run the job on the bronze tables, in a single batch unless ``max_bytes_per_batch`` splits it."""
        streams = [bronze.stream(table, max_bytes_per_batch) for table in self.streamed]
        self.run(*streams, *map(bronze.read, self.looked_up))

    def backfill(self, bronze: Bronze, num_increments: int, *columns: str) -> DataFrame:
        """Process the job's single source in full and return the final table.

        If ``num_increments`` is 0, the source is streamed in place. Otherwise it is copied into that many increments
        and the job is restarted for each, which simulates a series of runs on any table. Pass the ``columns``
        that the job reads to prune the others from the copy.
        """
        (source,) = self.streamed
        source_df = bronze.read(source).select(*columns or "*")
        for stream in (
            stream_in_increments(source_df, num_increments)
            if num_increments
            else [bronze.stream(source)]
        ):
            self.run(stream)
        return self.table.read()
