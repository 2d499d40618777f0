"""Pass and violation counts for the silver quality rules. These jobs never write to silver or abort on a violation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.operators.rules import REPORT_SCHEMA, RuleSet, merge_reports
from shelfline.plans.accounts import SILVER_ACCOUNTS
from shelfline.plans.dataset import Dataset
from shelfline.plans.inventory import SILVER_INVENTORY
from shelfline.plans.products import SILVER_PRODUCTS
from shelfline.sinks.table import Table
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import EXTRACTED_AT, Bronze
from shelfline.streaming.runner import process_available_batches


def dry_run(
    dataset: Dataset, bronze: Bronze, as_of: datetime | None = None
) -> DataFrame:
    """Return the rule counts that a full refresh would produce. Only columns referenced by a rule are read."""
    return dataset.rules.report(dataset.transform(bronze.read(dataset.source), as_of))


def monitor_rules(stream: DataFrame, rules: RuleSet, counts_table: Table) -> DataFrame:
    """Idempotently append each new micro-batch's rule counts to ``counts_table`` and return the totals."""

    def append_batch_counts(batch_df: DataFrame, batch_id: str) -> None:
        counts_table.append(
            rules.report(batch_df).withColumn("batch", lit(batch_id)), batch_id
        )

    counts_table.create({**REPORT_SCHEMA, "batch": "string"})
    process_available_batches(stream, counts_table.progress(), append_batch_counts)
    return merge_reports(counts_table.read())


def accounts_quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Count rule passes and violations for the current account versions, to preview an update."""
    return dry_run(SILVER_ACCOUNTS, Bronze(spark, data_dir), as_of)


def product_quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Count rule passes and violations for the current product versions, to preview a refresh."""
    return dry_run(SILVER_PRODUCTS, Bronze(spark, data_dir), as_of)


def inventory_quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Count rule passes and violations for the inventory stream, one micro-batch at a time."""
    readings = SILVER_INVENTORY.transform(
        Bronze(spark, data_dir).stream(SILVER_INVENTORY.source), as_of
    )
    counts_table = Warehouse.scratch(spark).table(
        "inventory_rule_counts", "Rule counts of each batch of readings"
    )
    return monitor_rules(readings, SILVER_INVENTORY.rules, counts_table)
