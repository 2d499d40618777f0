"""Column cleaning and schema conformance for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfline.functions.text import clean_id, quoted

Cleaner = Callable[[Column | str], Column]

# Ordered mapping of column name to SQL type.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a Spark DDL string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether all the named columns exist, ignoring case as Spark does."""
    return {name.lower() for name in names} <= {name.lower() for name in df.columns}


def standardize(df: DataFrame, cleaners: Mapping[str, Cleaner]) -> DataFrame:
    """Apply each cleaner to its column, skipping columns missing from ``df``."""
    return df.withColumns(
        {
            name: cleaner(col(quoted(name)))
            for name, cleaner in cleaners.items()
            if has_columns(df, name)
        }
    )


def with_normalized_ids(df: DataFrame, *names: str) -> DataFrame:
    """Trim the named ID columns and convert blank IDs to null."""
    return df.withColumns({name: clean_id(name) for name in names})


def conform_to_schema(
    df: DataFrame, schema: Schema, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing ones with null, then append ``extra_columns``."""
    existing_columns = {name.lower() for name in df.columns}
    casts = [
        f"CAST({quoted(name) if name.lower() in existing_columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
    return df.selectExpr(*casts, *extra_columns)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``label_column`` to identify each row's source."""
    labelled_dfs = [
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
