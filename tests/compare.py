"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa

from shelfline.plans.definitions import get_sql_definition, expand_query


def expected_rows(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_query(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a query in DuckDB and return its rows. It may reference shared named queries such as ``sales``."""
    return _to_tuples(expected_rows(expand_query(query), data_dir))


def assert_matches_definition(job, spark, data_dir: str) -> None:
    assert_same_rows(
        job(spark, data_dir).toArrow(), expected_rows(get_sql_definition(job), data_dir)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip_longest(*schemas) if pair[0] != pair[1]
    ]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = [
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.9e}" if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
