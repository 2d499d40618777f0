"""Detect accounts that are likely duplicates of the same company."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    rtrim,
    substring,
    when,
)

from shelfline.functions.text import strip
from shelfline.operators.graphs import connected_components
from shelfline.operators.similarity import find_similar_pairs, trigrams
from shelfline.plans.entities import current_accounts
from shelfline.scratch import store
from shelfline.sources.bronze import ACCOUNTS, Bronze

MIN_PHONE_DIGITS = 7

# A phone number or website shared by more than this many accounts is treated as a placeholder.
MAX_ACCOUNTS_PER_KEY = 20

NAME_SIMILARITY_THRESHOLD = 0.7


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to its digits, or null if there are too few or they are all identical."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    has_mixed_digits = replace(digits, substring(digits, 1, 1)) != ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & has_mixed_digits, digits)


def site_key(website: Column | str) -> Column:
    """Lowercase a URL and strip its scheme, ``www.`` prefix and trailing slashes."""
    url = regexp_replace(lower(strip(website)), r"\A(https?://)?(www\.)?", "")
    return nullif(rtrim(url, lit("/")), lit(""))


def alphanumeric_key(text: Column | str) -> Column:
    """Lowercase the text and remove all non-alphanumeric characters."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def link_by_match_keys(
    accounts: DataFrame,
    keys: Sequence[Column | str],
    placeholder_threshold: int | None = None,
) -> DataFrame:
    """Return edges (a, b) connecting accounts that match on any of the ``keys``.

    Each account is linked to the lowest account id with the same value, which avoids generating all pairs. Values
    shared by ``placeholder_threshold`` or more accounts are treated as placeholders and produce no edges.
    """
    keyed = accounts.select(
        "account_id", posexplode(array(*keys)).alias("key", "value")
    ).dropna()
    key_counts = keyed.groupBy("key", "value").agg(
        count("*").alias("holders"), F.min("account_id").alias("a")
    )
    shared = key_counts.filter("holders > 1")
    if placeholder_threshold:
        shared = shared.filter(col("holders") < placeholder_threshold)
    return (
        keyed.join(store(shared), ["key", "value"])
        .selectExpr("a", "account_id AS b")
        .filter("a != b")
        .distinct()
    )


def with_clusters(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` from ``edges`` (a, b). Unlinked accounts form singleton clusters."""
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    return accounts.join(components, "account_id", "left").select(
        *accounts.columns,
        coalesce("component", "account_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def cluster_by_contact(accounts: DataFrame) -> DataFrame:
    """Cluster accounts that share a phone number or website, directly or transitively."""
    keys = {"phone": phone_key("Phone"), "site": site_key("Website")}
    contacts = store(accounts.withColumns(keys).select("account_id", *keys))
    return with_clusters(
        contacts.select("account_id"),
        link_by_match_keys(contacts, list(keys), MAX_ACCOUNTS_PER_KEY + 1),
    )


def find_similar_names(
    accounts: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find account pairs by trigram similarity of their names, ignoring case and punctuation."""
    names = accounts.select(
        col("account_id").alias("id"),
        trigrams(alphanumeric_key("Name")).alias("tokens"),
    )
    return find_similar_pairs(names, threshold).toDF(
        "account_a", "account_b", "similarity"
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current account with its duplicate cluster's id (the lowest account id) and size."""
    return cluster_by_contact(
        current_accounts(Bronze(spark, data_dir).read(ACCOUNTS), "Phone", "Website")
    )


def similar_account_names(
    spark: SparkSession, data_dir: str, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return merge candidates: pairs of current accounts with nearly identical names."""
    return find_similar_names(
        current_accounts(Bronze(spark, data_dir).read(ACCOUNTS), "Name"), threshold
    )
