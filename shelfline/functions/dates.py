"""Date, timestamp and elapsed-time helpers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, trunc, unix_micros

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a timezone-aware UTC datetime. Assumes UTC if there is no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def reference_timestamp(clock: datetime | None) -> Column:
    """Return ``clock`` or the current time as a literal, so every task and retry sees the same value."""
    return lit(clock or datetime.now(UTC))


def periods_between(start: Column, end: Column, period_micros: int) -> Column:
    """Count whole periods from ``start`` to ``end`` by floor division. Negative if ``start`` is after ``end``."""
    elapsed = unix_micros(end.cast("timestamp")) - unix_micros(start.cast("timestamp"))
    period = lit(period_micros)
    return call_function("div", elapsed - pmod(elapsed, period), period).cast("int")


def age_in_days(timestamp: Column, now: Column) -> Column:
    """Count elapsed 24-hour periods, unlike ``datediff``, which counts calendar days."""
    return periods_between(timestamp, now, MICROS_PER_DAY)


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp, "month")
