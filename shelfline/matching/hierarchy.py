"""Resolve account hierarchies (subsidiary to parent) and merge chains (merged account to survivor)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from shelfline.operators.columns import with_normalized_ids
from shelfline.operators.graphs import chain_ends, subtree_sums
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.versions import START, is_open
from shelfline.plans.entities import (
    get_account_versions,
    current_accounts,
    get_latest_sales,
)
from shelfline.scratch import store
from shelfline.sources.bronze import ACCOUNTS, TRANSACTIONS, Bronze


def parent_links(bronze_accounts: DataFrame) -> DataFrame:
    """Return (node, parent) for the current accounts. The parent may be null or a dangling reference."""
    return current_accounts(
        with_normalized_ids(bronze_accounts, "ParentId"), "ParentId"
    ).toDF("node", "parent")


def hierarchy_roots(accounts: DataFrame) -> DataFrame:
    """Return the root, depth and family size of each ``parent_links`` node; all null if it leads into a cycle."""
    accounts = store(accounts)
    edges = accounts.toDF("node", "target").join(
        accounts.selectExpr("node AS target"), "target", "left_semi"
    )
    roots = chain_ends(edges).withColumn("has_parent", lit(True))
    hierarchy = store(
        accounts.join(roots, "node", "left").selectExpr(
            "node AS account_id",
            "IF(has_parent, end, node) AS root_id",
            "IF(has_parent, hops, 0) AS depth",
        )
    )
    family_sizes = store(
        hierarchy.groupBy("root_id").agg(count("*").alias("family_size"))
    )
    return hierarchy.join(family_sizes, "root_id", "left").select(
        *hierarchy.columns, "family_size", isnull("root_id").alias("in_loop")
    )


def family_revenue(accounts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each ``parent_links`` node's own revenue and the revenue rolled up over its subtree."""
    revenue = sales.groupBy(col("account_id").alias("node")).agg(
        F.sum("amount_cents").alias("revenue")
    )
    nodes = accounts.join(revenue, "node", "left").selectExpr(
        "node", "parent", "1L AS accounts", "coalesce(revenue, 0) AS revenue"
    )
    return subtree_sums(nodes, ["accounts", "revenue"]).selectExpr(
        "node AS account_id",
        "subtree_accounts AS family_accounts",
        "revenue AS own_revenue_cents",
        "subtree_revenue AS family_revenue_cents",
    )


def resolve_merge_chains(bronze_accounts: DataFrame) -> DataFrame:
    """Follow each merged account's chain to its end and report the outcome: resolved, deleted, missing or loop."""
    versions = with_normalized_ids(
        get_account_versions(bronze_accounts), "MasterRecordId"
    ).filter(is_open())
    latest = store(
        get_latest_rows(
            versions, ["account_id"], [START], ["IsDeleted", "MasterRecordId"]
        )
    )
    merged = latest.filter("IsDeleted AND MasterRecordId IS NOT NULL")
    terminal_nodes = chain_ends(
        merged.selectExpr("account_id AS node", "MasterRecordId AS target")
    )
    statuses = latest.selectExpr(
        "account_id AS end", "IF(NOT IsDeleted, 'resolved', 'deleted') AS fate"
    )
    return terminal_nodes.join(statuses, "end", "left").selectExpr(
        "node AS account_id",
        "coalesce(fate, IF(end IS NULL, 'loop', 'missing')) AS outcome",
        "IF(fate = 'resolved', end, NULL) AS survivor_id",
        "hops",
    )


def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ultimate parent for group-level reporting, and flag hierarchies with cycles."""
    return hierarchy_roots(parent_links(Bronze(spark, data_dir).read(ACCOUNTS)))


def account_family_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's revenue including all direct and indirect subsidiaries."""
    bronze = Bronze(spark, data_dir)
    sales = get_latest_sales(bronze.read(TRANSACTIONS), "account_id", "amount_cents")
    return family_revenue(parent_links(bronze.read(ACCOUNTS)), sales)


def merged_account_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from merged account ids to their surviving accounts."""
    return resolve_merge_chains(Bronze(spark, data_dir).read(ACCOUNTS))
