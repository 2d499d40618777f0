"""Column profiles of the raw tables and of the effects of cleaning them.

Each profile unpivots its columns and counts every distinct value first. This takes one scan per table
regardless of the number of columns, and evaluates each distinct value once rather than once per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    posexplode,
    rint,
    when,
)

from shelfline.functions.numbers import to_number, total, to_exact_int
from shelfline.functions.text import quoted, strip
from shelfline.operators.columns import Cleaner, union_with_label
from shelfline.operators.versions import get_current_rows
from shelfline.plans.update import SILVER_DATASETS
from shelfline.sources.bronze import ACCOUNTS, INVENTORY, PRODUCTS, TRANSACTIONS, Bronze


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank, padding and length stats for strings."""
    values = array(*(_as_text(name, data_type) for name, data_type in df.dtypes))
    value_counts = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    # Ensure one output row per column even if the table is empty.
    placeholders = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    position = col("position")
    value = col("value")
    count = col("count")
    is_string = lit([data_type == "string" for _, data_type in df.dtypes])[position]
    stripped = strip(value)
    return (
        value_counts.union(placeholders)
        .groupBy("position")
        .agg(
            lit(df.columns)[position].alias("column_name"),
            F.sum(count).alias("total_rows"),
            total(when(value.isNull(), count)).alias("null_values"),
            F.count(value).alias("distinct_values"),
            when(is_string, total(when(stripped == "", count))).alias("blank_values"),
            when(is_string, total(when(~stripped.isin("", value), count))).alias(
                "padded_values"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
        .drop("position")
    )


def profile_cleaning_effects(
    df: DataFrame, cleaners: Mapping[str, Cleaner]
) -> DataFrame:
    """Count the values that each column's cleaner changes, leaves empty, or merges with others."""
    value_counts = (
        df.unpivot([], list(cleaners), "column_name", "raw")
        .groupBy("column_name", "raw")
        .count()
    )
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit([*cleaners])), lit(None), lit(0)
    )
    raw, count = col("raw"), col("count")
    branches = [
        when(
            col("column_name").isin(
                [name for name in cleaners if cleaners[name] is cleaner]
            ),
            cleaner(raw),
        )
        for cleaner in dict.fromkeys(cleaners.values())
    ]
    by_cleaned_value = (
        value_counts.union(placeholders)
        .withColumn("cleaned", coalesce(*branches))
        .groupBy("column_name", "cleaned")
        .agg(
            total(when(raw.isNotNull(), count)).alias("filled"),
            total(when(raw != col("cleaned"), count)).alias("changed"),
            F.count(raw).alias("spellings"),
        )
    )
    return by_cleaned_value.groupBy("column_name").agg(
        F.sum("filled").alias("filled_values"),
        F.sum("changed").alias("changed_values"),
        total(when(col("cleaned") == "", col("filled"))).alias("empty_values"),
        F.sum("spellings").alias("distinct_before"),
        F.count("cleaned").alias("distinct_after"),
    )


def find_unparsed_numbers(accounts: DataFrame) -> DataFrame:
    """Return the raw revenue and employee values that parse to null, each with its failure reason and row count."""
    raw_values = accounts.unpivot(
        [], ["AnnualRevenue", "NumberOfEmployees"], "column_name", "raw_value"
    ).dropna()
    number = to_number(col("raw_value"))
    reason = (
        when(number.isNull(), "not_a_number")
        .when(col("column_name") == "AnnualRevenue", None)
        .when(number != rint(number), "fractional")
        .when(to_exact_int(number).isNull(), "out_of_range")
    )
    parse_failures = raw_values.withColumn("reason", reason).filter(
        "reason IS NOT NULL"
    )
    return parse_failures.groupBy("column_name", "raw_value", "reason").agg(
        F.count("*").alias("row_count")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four bronze tables, as a basis for choosing and tuning rules."""
    bronze = Bronze(spark, data_dir)
    tables = (TRANSACTIONS, INVENTORY, PRODUCTS, ACCOUNTS)
    return union_with_label(
        "table_name", {table: profile_columns(bronze.read(table)) for table in tables}
    )


def text_standardization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the silver jobs' text cleaning affects each column, before rules drop any rows."""
    bronze = Bronze(spark, data_dir)
    profiles = {
        dataset.name: profile_cleaning_effects(
            dataset.inputs(bronze.read(dataset.source)), dataset.text_cleaners
        )
        for dataset in SILVER_DATASETS
    }
    return union_with_label("dataset", profiles)


def unparsed_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that the silver accounts job silently parses to null, which may cause a wrong account tier."""
    return find_unparsed_numbers(
        get_current_rows(Bronze(spark, data_dir).read(ACCOUNTS))
    )


def _as_text(name: str, data_type: str) -> Column:
    """Cast a column to string so that two strings are equal if and only if the original values are."""
    value = quoted(name)
    if data_type == "timestamp":
        value = f"unix_micros({value})"
    elif data_type in ("float", "double"):
        # Adding zero normalizes -0.0 to 0.0.
        value = f"{value} + 0D"
    return expr(f"string({value})")
