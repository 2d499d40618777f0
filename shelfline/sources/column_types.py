"""Infer column types for CSV values, cast them, and rescue the values that fail to parse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from shelfline.folders import Folder
from shelfline.functions.numbers import INTEGER, NUMBER
from shelfline.functions.text import full_match
from shelfline.operators.columns import Schema
from shelfline.sources.csv_files import CsvFiles, read_files

RESCUED = "_rescued_data"

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Inferable types and their patterns, most specific first. Spark's casts are much more lenient (padding,
# "1d", "2024", "yes"), so they are only relied on to reject out-of-range values and invalid dates.
TYPE_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": NUMBER,
    "date": _DATE,
    "timestamp": _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": "(?i:true|false)",
}
_WIDENING_ORDER = ("int", "bigint", "double")


def parse(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is not valid for that type."""
    if data_type not in TYPE_PATTERNS:
        return text.try_cast(data_type)
    return when(full_match(text, TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def infer_types(files: CsvFiles, names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each column, in one pass without sampling."""
    if not names:
        return {}
    records, raw_columns = files.values(names)
    values = records.select(
        posexplode(array(*raw_columns.values())).alias("column", "text")
    ).dropna()
    # Fast path: most values are plain strings, which a single regex match can identify.
    string_check = when(~full_match("text", "|".join(TYPE_PATTERNS.values())), "string")
    type_checks = [
        when(parse(col("text"), data_type).isNotNull(), data_type)
        for data_type in TYPE_PATTERNS
    ]
    observed_types = (
        values.select(
            "column", coalesce(string_check, *type_checks, lit("string")).alias("type")
        )
        .distinct()
        .collect()
    )
    return {
        name: _common_type({row.type for row in observed_types if row.column == i})
        for i, name in enumerate(names)
    }


def parse_records(
    files: CsvFiles, schema: Schema, stored_names: Mapping[str, str]
) -> DataFrame:
    """Cast the records to ``schema`` and add ``_rescued_data`` and ``source_file``.

    A value that fails to parse becomes null, and its raw text is kept in a JSON object keyed by column name.
    """
    records, raw_columns = files.values(list(schema))
    parsed_names = {name: f"value_{i}" for i, name in enumerate(schema)}
    records = records.withColumns(
        {parsed_names[name]: parse(raw_columns[name], schema[name]) for name in schema}
    )
    invalid_values = {
        name: when(isnull(parsed_names[name]), raw_columns[name])
        for name in sorted(schema)
        if schema[name] != "string"
    }
    rescued = lit(None).cast("string")
    if invalid_values:
        entries = struct(*(text.alias(name) for name, text in invalid_values.items()))
        has_invalid_value = coalesce(*invalid_values.values()).isNotNull()
        rescued = when(
            has_invalid_value, to_json(entries, {"ignoreNullFields": "true"})
        )
    values = [col(parsed_names[name]).alias(stored_names[name]) for name in schema]
    return records.select(*values, rescued.alias(RESCUED), "source_file")


def read_csv(folder: Folder) -> DataFrame:
    """Read all CSV files in a folder into one DataFrame, using header names and inferred types."""
    files = read_files(folder)
    types = infer_types(files, files.column_names())
    records, raw_columns = files.values(list(types))
    return records.select(
        *(
            parse(raw_columns[name], data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def rescued_entries() -> Column:
    """Parse ``_rescued_data`` into a map keyed by column name, or null if it is not a JSON object."""
    return from_json(RESCUED, "map<string, string>", {"allowSingleQuotes": "false"})


def _common_type(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    if types and types <= set(_WIDENING_ORDER):
        return max(types, key=_WIDENING_ORDER.index)
    return "string"
