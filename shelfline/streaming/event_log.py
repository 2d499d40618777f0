"""Deduplication state that never expires, stored as a regular table of all distinct events.

Spark's state store can only be bounded by a watermark, which would drop late rows. A table has no such
limit, and because its files are sorted by event time, a batch reads only the days that its own events fall on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, collect_set, expr, to_date, unix_date

from shelfline.functions.dates import MICROS_PER_DAY
from shelfline.operators.columns import union_with_label
from shelfline.sinks.table import StagedWrite, Table

MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class EventLog:
    """Identifies the new events in a batch."""

    table: Table
    time: str  # Name of the event time column, whose values may be null

    def compare(
        self, events: DataFrame, margin_days: int = 0
    ) -> tuple[StagedWrite, DataFrame]:
        """Return the distinct ``events`` that are not logged yet, and the logged events around their dates.

        New events are only staged. They count as logged once the caller appends them to the table.
        """
        self.table.create(dict(events.dtypes))
        logged_events = events.limit(0)
        if not self.table.is_empty():
            days = events.agg(collect_set(unix_date(to_date(self.time)))).first()[0]
            logged_events = self.table.read().filter(self._on_days(days, margin_days))
        grouped = union_with_label(
            "_is_new", {True: events, False: logged_events}
        ).groupBy(*events.columns)
        new_events = (
            grouped.agg(bool_and("_is_new").alias("_is_new"))
            .filter("_is_new")
            .drop("_is_new")
        )
        return (
            self.table.stage(new_events.sortWithinPartitions(self.time)),
            logged_events,
        )

    def _on_days(self, days: Sequence[int], margin_days: int) -> Column:
        predicates = [
            f"{self.time} >= timestamp_micros({(first_day - margin_days) * MICROS_PER_DAY}) AND "
            f"{self.time} < timestamp_micros({(last_day + margin_days + 1) * MICROS_PER_DAY})"
            for first_day, last_day in covering_ranges(days, MAX_TIME_RANGES)
        ]
        return expr(" OR ".join([f"{self.time} IS NULL", *predicates]))


def covering_ranges(values: Sequence[int], max_ranges: int) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive ranges that cover all values, splitting at the widest gaps."""
    sorted_values = sorted(values)
    gaps = [gap for gap in pairwise(sorted_values) if gap[1] - gap[0] > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    starts = sorted_values[:1] + [gap_end for _, gap_end in widest_gaps]
    ends = [gap_start for gap_start, _ in widest_gaps] + sorted_values[-1:]
    return list(zip(starts, ends, strict=True))
