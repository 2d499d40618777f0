"""Business account reports: portfolio, revenue by tier, dormancy and cohort retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    months_between,
    when,
    zeroifnull,
)

from shelfline.functions.dates import reference_timestamp, month_of
from shelfline.functions.numbers import to_number, total
from shelfline.functions.retail import raw_account_tier
from shelfline.functions.text import strip
from shelfline.operators.columns import with_normalized_ids
from shelfline.operators.ordered import count_before, with_running_aggregates
from shelfline.operators.point_in_time import with_value_as_of
from shelfline.operators.versions import select_columns_through
from shelfline.plans.accounts import has_complete_address
from shelfline.plans.entities import (
    get_account_versions,
    current_accounts,
    get_latest_sales,
)
from shelfline.sources.bronze import ACCOUNTS, EXTRACTED_AT, TRANSACTIONS, Bronze

DORMANT_AFTER_DAYS = 90


def summarize_portfolio(accounts: DataFrame) -> DataFrame:
    """Aggregate account counts, self-reported revenue and complete address counts by industry, type and tier."""
    return accounts.groupBy(
        strip("Industry").alias("Industry"),
        strip("Type").alias("Type"),
        raw_account_tier().alias("account_tier"),
    ).agg(
        count("*").alias("accounts"),
        F.sum(to_number(col("AnnualRevenue"))).alias("annual_revenue"),
        count_if(has_complete_address(accounts, "Billing")).alias("complete_billing"),
        count_if(has_complete_address(accounts, "Shipping")).alias("complete_shipping"),
    )


def find_dormant_accounts(
    accounts: DataFrame,
    sales: DataFrame,
    as_of: datetime | None = None,
    inactive_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Return accounts with no activity or purchase within ``inactive_days``, ranked per owner by past revenue."""
    now = reference_timestamp(as_of)
    purchase_stats = sales.groupBy("account_id").agg(
        F.max(when(col("quantity") > 0, col("transaction_ts"))).alias("last_purchase"),
        F.sum("amount_cents").alias("revenue_cents"),
    )
    activity = accounts.join(purchase_stats, "account_id", "left").select(
        "account_id",
        col("OwnerId").alias("owner_id"),
        datediff(now, "LastActivityDate").alias("days_since_last_activity"),
        datediff(now, "last_purchase").alias("days_since_last_purchase"),
        zeroifnull("revenue_cents").alias("revenue_cents"),
    )
    days_since_active = least("days_since_last_activity", "days_since_last_purchase")
    dormant = activity.filter(
        days_since_active.isNull() | (days_since_active > inactive_days)
    )
    ranked = with_running_aggregates(
        dormant,
        ["owner_id"],
        [-col("revenue_cents"), "account_id"],
        ahead=count_before(),
    )
    return ranked.select(*dormant.columns, (col("ahead") + 1).alias("owner_rank"))


def compute_tier_revenue(sales: DataFrame, bronze_accounts: DataFrame) -> DataFrame:
    """Aggregate monthly sales by account tier at sale time: Anonymous if no account id, Unknown if no version."""
    versions = select_columns_through(
        get_account_versions(bronze_accounts).filter("NOT IsDeleted"),
        "NumberOfEmployees",
    )
    sales_with_tier = with_value_as_of(
        sales, versions, "account_id", "transaction_ts", "tier", raw_account_tier()
    )
    tier = when(isnull("account_id"), "Anonymous").otherwise(
        coalesce("tier", lit("Unknown"))
    )
    return sales_with_tier.groupBy(
        month_of("transaction_ts").alias("sale_month"), tier.alias("account_tier")
    ).agg(
        count("*").alias("sale_count"),
        count_distinct("account_id").alias("accounts"),
        total("amount_cents").alias("revenue_cents"),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active accounts, retention and revenue by first-purchase month and months elapsed.

    Both windows run over monthly aggregates, so each window partition has at most one row per month.
    """
    account_months = (
        sales.filter(
            "quantity > 0 AND account_id IS NOT NULL AND transaction_ts IS NOT NULL"
        )
        .groupBy("account_id", month_of("transaction_ts").alias("month"))
        .agg(total("amount_cents").alias("revenue_cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("account_id"))
        )
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_activity = account_months.groupBy("cohort_month", months_later).agg(
        count("*").alias("active_accounts"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_later",
        "active_accounts",
        cohort_size.alias("cohort_size"),
        (col("active_accounts") / cohort_size).alias("retention"),
        "revenue_cents",
    )


def account_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current accounts by industry, type and tier."""
    accounts = select_columns_through(
        Bronze(spark, data_dir).read(ACCOUNTS), "NumberOfEmployees"
    )
    return summarize_portfolio(current_accounts(accounts))


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACTED_AT,
    inactive_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Build each owner's call list of accounts inactive for more than ``inactive_days``, ranked by revenue."""
    bronze = Bronze(spark, data_dir)
    accounts = current_accounts(
        with_normalized_ids(bronze.read(ACCOUNTS), "OwnerId"),
        "OwnerId",
        "LastActivityDate",
    )
    sales = get_latest_sales(
        bronze.read(TRANSACTIONS),
        "account_id",
        "quantity",
        "amount_cents",
        "transaction_ts",
    )
    return find_dormant_accounts(accounts, sales, as_of, inactive_days)


def revenue_by_account_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by point-in-time account tier, so that later tier changes don't restate history."""
    bronze = Bronze(spark, data_dir)
    sales = get_latest_sales(
        bronze.read(TRANSACTIONS), "account_id", "amount_cents", "transaction_ts"
    )
    return compute_tier_revenue(sales, bronze.read(ACCOUNTS))


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly account retention by first-purchase cohort."""
    columns = ("account_id", "quantity", "amount_cents", "transaction_ts")
    return compute_cohort_retention(
        get_latest_sales(Bronze(spark, data_dir).read(TRANSACTIONS), *columns)
    )
