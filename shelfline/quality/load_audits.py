"""Audits of the bronze transactions table and its ingestion runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.functions.dates import month_of
from shelfline.functions.numbers import total
from shelfline.functions.text import quoted
from shelfline.plans.entities import get_transactions_with_id
from shelfline.plans.transactions import EXPECTED_COLUMNS
from shelfline.scratch import store
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import TRANSACTIONS, Bronze
from shelfline.sources.column_types import RESCUED, rescued_entries
from shelfline.sources.uploads import uploaded_name
from shelfline.streaming.ingest import CsvIngest, stored_name

LATE_AFTER = "INTERVAL 48 HOURS"

# 2**14 registers: about 8 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def audit_files(ingested_df: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Count records and distinct ids per uploaded file, for reconciliation with store-reported counts."""
    return ingested_df.groupBy(
        uploaded_name("source_file").alias("source_file"), *extra_group_cols
    ).agg(
        count("*").alias("total_records"),
        count_distinct("transaction_id").alias("unique_transactions"),
    )


def audit_transaction_ids(ingested_df: DataFrame) -> DataFrame:
    """Count records and distinct files per raw transaction id, to trace missing or duplicate records."""
    return ingested_df.groupBy("transaction_id").agg(
        count("*").alias("copies"), count_distinct("source_file").alias("source_files")
    )


def audit_column_completeness(ingest: CsvIngest) -> DataFrame:
    """Return the data type and the non-null, rescued and null counts of each column in the tracked schema."""
    column_stats = [
        struct(
            lit(name),
            lit(data_type),
            count(quoted(stored_name(name))),
            count(col(RESCUED)[name]),
            count_if(isnull(quoted(stored_name(name)))),
        )
        for name, data_type in ingest.tracked_schema().items()
    ]
    schema = "column_name string, data_type string, filled_values long, rescued_values long, null_values long"
    df = ingest.table.read().withColumn(RESCUED, rescued_entries())
    return df.agg(
        array(*column_stats).cast(f"array<struct<{schema}>>").alias("lines")
    ).select(inline("lines"))


def audit_runs(transactions: DataFrame) -> DataFrame:
    """Count files, records, distinct ids, new ids, rescued records and late records per ingestion run."""
    run_col = "ingestion_timestamp"
    file_stats = transactions.groupBy(run_col, "source_file").agg(
        count("*").alias("records"),
        count("_rescued_data").alias("rescued"),
        count_if(expr(f"{run_col} - {LATE_AFTER} > transaction_ts")).alias("late"),
    )
    run_stats = file_stats.groupBy(run_col).agg(
        count("*").alias("source_files"),
        F.sum("records").alias("total_records"),
        F.sum("rescued").alias("rescued_records"),
        F.sum("late").alias("late_records"),
    )
    ids = transactions.select(run_col, "transaction_id").dropna().distinct()
    unique_counts = ids.groupBy(run_col).agg(count("*").alias("unique"))
    new_counts = (
        ids.groupBy("transaction_id")
        .agg(F.min(run_col).alias(run_col))
        .groupBy(run_col)
        .agg(count("*").alias("new"))
    )
    return (
        run_stats.join(unique_counts, run_col, "left")
        .join(new_counts, run_col, "left")
        .select(
            run_col,
            "source_files",
            "total_records",
            zeroifnull("unique").alias("unique_transactions"),
            zeroifnull("new").alias("new_transactions"),
            "rescued_records",
            "late_records",
        )
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Count the copies, source files and variants of each duplicated id. One variant means it was resent unchanged."""
    records = get_transactions_with_id(transactions)
    # Duplicates are rare, so filtering to them first avoids the two distinct counts for most rows.
    duplicate_ids = store(
        records.groupBy("transaction_id")
        .count()
        .filter("count > 1")
        .select("transaction_id")
    )
    duplicates = store(
        records.join(duplicate_ids, "transaction_id", "left_semi").drop(RESCUED)
    )
    variants = (
        duplicates.select(*EXPECTED_COLUMNS)
        .distinct()
        .groupBy("transaction_id")
        .agg(count("*").alias("variants"))
    )
    file_stats = duplicates.groupBy("transaction_id", "source_file").agg(
        count("*").alias("copies"),
        F.min("ingestion_timestamp").alias("first"),
        F.max("ingestion_timestamp").alias("last"),
    )
    ingestion_stats = file_stats.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("source_files"),
        F.min("first").alias("first_ingestion"),
        F.max("last").alias("last_ingestion"),
        F.min(struct("first", "source_file"))["source_file"].alias("first_file"),
    )
    columns = (
        "copies",
        "source_files",
        "variants",
        "first_ingestion",
        "last_ingestion",
        "first_file",
    )
    return ingestion_stats.join(variants, "transaction_id").select(
        "transaction_id", *columns
    )


def build_daily_summaries(transactions: DataFrame) -> DataFrame:
    """Build one bounded-size summary row per ingestion day. Summaries of new loads can be appended incrementally."""
    return transactions.groupBy(
        to_date("ingestion_timestamp").alias("ingestion_date")
    ).agg(
        count("*").alias("records"),
        _hll_sketch("transaction_id").alias("transaction_sketch"),
        _hll_sketch("account_id").alias("account_sketch"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    )


def audit_from_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up ``build_daily_summaries`` output by month, adding a grand total row with a null month."""
    aggregates = [
        total("records").alias("total_records"),
        hll_sketch_estimate(hll_union_agg("transaction_sketch")).alias(
            "approx_transactions"
        ),
        hll_sketch_estimate(hll_union_agg("account_sketch")).alias("approx_accounts"),
        F.min("first_ingestion").alias("first_ingestion"),
        F.max("last_ingestion").alias("last_ingestion"),
    ]
    monthly_totals = summaries.groupBy(
        month_of("ingestion_date").alias("ingestion_month")
    ).agg(*aggregates)
    return monthly_totals.unionByName(
        summaries.agg(*aggregates), allowMissingColumns=True
    )


def ingestion_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each bronze ingestion run to detect incomplete loads, duplicate loads and late-arriving data."""
    return audit_runs(Bronze(spark, data_dir).read(TRANSACTIONS))


def duplicate_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicated transaction ids in the bronze table."""
    return find_duplicate_transactions(Bronze(spark, data_dir).read(TRANSACTIONS))


def approx_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches of the bronze table and estimate distinct id counts from them."""
    summaries = build_daily_summaries(Bronze(spark, data_dir).read(TRANSACTIONS))
    comment = "Row counts and HyperLogLog sketches per ingestion day"
    return audit_from_summaries(
        Warehouse.scratch(spark).publish("daily_load_summaries", summaries, comment)
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which count as ids here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_PRECISION)
