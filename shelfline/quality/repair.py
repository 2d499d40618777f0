"""Recovery of values rescued during ingestion, where lenient parsing is safe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from shelfline.functions.numbers import to_exact_int
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import TRANSACTIONS, Bronze
from shelfline.sources.column_types import RESCUED, parse, rescued_entries

_DAY_FIRST = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) "


def _parse_count(text: Column) -> Column:
    """Parse whole numbers such as ``2.0``. Separators and currency signs are rejected: ``$3.00`` is not 3 cents."""
    return to_exact_int(parse(text, "double"))


def _parse_percent(text: Column) -> Column:
    return parse(regexp_replace(text, r"%\z", ""), "double")


def _parse_day_first_timestamp(text: Column) -> Column:
    return when(
        text.rlike(_DAY_FIRST),
        parse(regexp_replace(text, _DAY_FIRST, "$3-$2-$1 "), "timestamp"),
    )


LENIENT_PARSERS = {
    "quantity": _parse_count,
    "amount_cents": _parse_count,
    "discount_pct": _parse_percent,
    "transaction_ts": _parse_day_first_timestamp,
}


def repair(transactions: DataFrame) -> DataFrame:
    """Return all rows, filling nulls from rescued data and counting the fills in ``repaired_values``.

    Non-null values and the rescued data are preserved, so rerunning the repair changes no data values.
    """
    fill_exprs = {
        f"_fill_{name}": when(isnull(name), parser(col("_entries")[name]))
        for name, parser in LENIENT_PARSERS.items()
    }
    return (
        transactions.withColumn("_entries", rescued_entries())
        .withColumns(fill_exprs)
        .withColumns(
            {name: coalesce(name, f"_fill_{name}") for name in LENIENT_PARSERS}
        )
        .withColumn(
            "repaired_values",
            sum(isnotnull(fill_col).cast("int") for fill_col in fill_exprs),
        )
        .drop("_entries", *fill_exprs)
    )


def profile_rescued_patterns(transactions: DataFrame) -> DataFrame:
    """Profile rescued values by column and pattern, where ``9`` is a run of digits and ``a`` a run of letters."""
    entry = explode(rescued_entries()).alias("column_name", "raw_value")
    rescued_df = (
        transactions.filter(isnotnull(RESCUED))
        .select("source_file", "ingestion_timestamp", entry)
        .dropna()
    )
    pattern = regexp_replace(regexp_replace("raw_value", r"\p{L}+", "a"), "[0-9]+", "9")
    return rescued_df.groupBy("column_name", pattern.alias("shape")).agg(
        count("*").alias("rescued_values"),
        count_distinct("source_file").alias("source_files"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
        F.min("raw_value").alias("example"),
    )


def repair_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the bronze transactions and return the rows that have rescued data."""
    repaired_df = repair(Bronze(spark, data_dir).read(TRANSACTIONS))
    comment = "Bronze transactions with nulls filled from rescued text"
    published_df = Warehouse.scratch(spark).publish(
        "repaired_transactions", repaired_df, comment
    )
    columns = ("transaction_id", "source_file", *LENIENT_PARSERS, "repaired_values")
    return published_df.filter(isnotnull(RESCUED)).select(*columns)


def rescued_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of values that don't match the schema, to decide what to repair here or at the source."""
    return profile_rescued_patterns(Bronze(spark, data_dir).read(TRANSACTIONS))
