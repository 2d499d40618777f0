"""Completeness and latency checks for each store's sales feed. Row-level rules cannot detect missing files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    to_date,
    try_divide,
    when,
)

from shelfline.functions.numbers import total
from shelfline.operators.columns import with_normalized_ids
from shelfline.operators.latest import get_latest_rows
from shelfline.plans.entities import get_transactions_with_id
from shelfline.scratch import store_with_metrics
from shelfline.sources.bronze import TRANSACTIONS, Bronze

# A record dated at least this many days before its load date, or after it, indicates point-of-sale clock skew.
MAX_CLOCK_SKEW_DAYS = 3_650

# A small store may have no sales for days, so a gap is only reported if at least this many records were expected.
MIN_EXPECTED_LINES = 20

# Delay report thresholds: each gives the share of sales ingested within that many days of the sale date.
DELAY_DAYS = (1, 2, 7, 30)


def find_feed_gaps(
    transactions: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    min_expected: int = MIN_EXPECTED_LINES,
) -> DataFrame:
    """Find date ranges with no records per store, from its first record to the day before the table's last load.

    ``first_day`` and ``last_day`` override that period. Records with a null or implausible timestamp are assigned
    to the day before their load date. Expected volume is based on the store's daily average. Window functions run
    on data pre-aggregated to one row per store and day.
    """
    sale_date = to_date("transaction_ts")
    load_date = to_date("ingestion_timestamp")
    day = when(
        datediff(load_date, sale_date).between(0, MAX_CLOCK_SKEW_DAYS - 1), sale_date
    ).otherwise(date_sub(load_date, 1))
    by_day = with_normalized_ids(transactions, "store_id").groupBy(
        "store_id", day.alias("day")
    )
    daily_counts, metrics = store_with_metrics(
        by_day.agg(count("*").alias("count"), F.max(load_date).alias("loaded")),
        load=F.max("loaded"),
    )
    in_date_range = col("day").between(
        *(coalesce(lit(bound), "day") for bound in (first_day, last_day))
    )
    store_window = Window.partitionBy("store_id")
    end_exclusive = lit(last_day + timedelta(1) if last_day else metrics["load"]).cast(
        "date"
    )
    gap_candidates = daily_counts.filter(
        in_date_range & isnotnull("store_id")
    ).withColumns(
        {
            "next_day": lead("day").over(store_window.orderBy("day")),
            "lines": F.sum("count").over(store_window),
            "days_open": datediff(end_exclusive, F.min("day").over(store_window)),
        }
    )
    gap_days = datediff(coalesce("next_day", end_exclusive), "day") - 1
    gaps = gap_candidates.select(
        "store_id",
        date_add("day", 1).alias("first_silent_day"),
        gap_days.alias("silent_days"),
        try_divide(gap_days * col("lines"), "days_open").alias("expected_lines"),
        isnull("next_day").alias("still_silent"),
    )
    return gaps.filter(
        (col("silent_days") > 0) & (col("expected_lines") >= min_expected)
    )


def compute_load_delays(transactions: DataFrame) -> DataFrame:
    """Compute load delay metrics per store, using each ID's first load so resent records do not count as late."""
    transactions_with_id = get_transactions_with_id(transactions)
    columns = ["store_id", "amount_cents", "transaction_ts"]
    first_load = F.min("ingestion_timestamp").alias("first_load")
    sales = get_latest_rows(
        transactions_with_id,
        ["transaction_id"],
        ["ingestion_timestamp"],
        columns,
        also=[first_load],
    )
    delay = datediff("first_load", "transaction_ts")
    shares = [
        (count_if(delay <= days) / count("*")).alias(f"share_within_{days}d")
        for days in DELAY_DAYS
    ]
    return (
        sales.filter("transaction_ts IS NOT NULL")
        .groupBy("store_id")
        .agg(
            count("*").alias("sale_count"),
            *shares,
            total(when(delay > DELAY_DAYS[0], col("amount_cents"))).alias(
                "late_revenue_cents"
            ),
            count_if(expr("transaction_ts > first_load")).alias("dated_after_load"),
        )
    )


def store_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    min_expected: int = MIN_EXPECTED_LINES,
) -> DataFrame:
    """Report unexpected gaps in each store's feed so the missing files can be requested."""
    return find_feed_gaps(
        Bronze(spark, data_dir).read(TRANSACTIONS), first_day, last_day, min_expected
    )


def store_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving data and clock skew per store, showing how long daily totals take to stabilize."""
    return compute_load_delays(Bronze(spark, data_dir).read(TRANSACTIONS))
