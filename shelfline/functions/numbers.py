"""Lenient number parsing and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, try_divide, when

from shelfline.functions.text import full_match

MONEY = "decimal(38, 2)"

# Regex patterns for optionally signed integers and for numbers in decimal or scientific notation.
INTEGER = r"[+-]?[0-9]+"
NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def to_number(value: Column) -> Column:
    """Parse decimal or scientific notation as a double, ignoring surrounding spaces. Other input returns null.

    A plain cast would accept ``60f`` and ``NaN``, and Spark treats NaN as greater than any threshold.
    """
    text = value.cast("string")
    return when(full_match(text, f" *{NUMBER} *"), text.try_cast("double"))


def to_exact_int(number: Column) -> Column:
    """Cast a double to an int, returning null if it is fractional or overflows 32 bits."""
    return when(number == rint(number), number.try_cast("int"))


def to_integer(value: Column) -> Column:
    """Parse an integer using ``to_number``: ``50.0`` and ``5e3`` are accepted, ``62.5`` returns null."""
    return to_exact_int(to_number(value))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded half to even to two decimal places in floating point.

    A zero denominator gives signed infinity, or null if the numerator is also zero. The two multiplications
    by 100 are intentionally separate: multiplying by 10000 rounds some ratios differently.
    """
    rounded = rint(try_divide(numerator, denominator) * 100 * 100) / 100
    return when(
        (denominator == 0) & (numerator != 0), signum(numerator) * float("inf")
    ).otherwise(rounded)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
