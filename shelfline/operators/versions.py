"""Helpers for slowly changing dimension (SCD) Type 2 tables, which have one row per record version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros

# A version is valid from its start (inclusive) to its end (exclusive). Open versions have a null end.
START = "__START_AT"
END = "__END_AT"

# Sentinel end time for open versions, in epoch microseconds, later than any real timestamp.
OPEN_END_MICROS = 2**63 - 1


def is_open() -> Column:
    """Return a predicate matching versions with no end time."""
    return col(END).isNull()


def has_positive_duration() -> Column:
    """Return a predicate excluding versions that end at or before their start, and so were never valid."""
    return is_open() | (col(END) > col(START))


def end_micros() -> Column:
    """Return the end time in epoch microseconds, or ``OPEN_END_MICROS`` for open versions."""
    return coalesce(unix_micros(END), lit(OPEN_END_MICROS))


def is_valid_at(timestamp: Column) -> Column:
    """Return a predicate matching versions whose validity interval contains ``timestamp``."""
    return (col(START) <= timestamp) & (is_open() | (col(END) > timestamp))


def get_current_rows(versions: DataFrame) -> DataFrame:
    """Return the open versions without their validity columns. Multiple open versions of a record are all kept."""
    return versions.filter(is_open()).drop(START, END)


def select_columns_through(versions: DataFrame, last_column: str) -> DataFrame:
    """Select the columns up to and including ``last_column``, plus the validity columns.

    Later columns cannot affect tie-breaking for the selected values.
    """
    return versions.select(
        *versions.columns[: versions.columns.index(last_column) + 1], START, END
    )
