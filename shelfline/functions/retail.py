"""Business classification rules: account tiers, price tiers and stock status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from shelfline.functions.numbers import to_integer, to_number

# (tier, minimum annual revenue, minimum employee count), highest tier first. Either threshold qualifies.
ACCOUNT_TIERS = (
    ("Enterprise", 100_000_000, 5_000),
    ("Large", 10_000_000, 500),
    ("Medium", 1_000_000, 50),
)
BASE_ACCOUNT_TIER = "Small"

# (tier, exclusive upper bound on the list price).
PRICE_TIERS = (("Budget", 10), ("Standard", 50), ("Premium", 200))
TOP_PRICE_TIER = "Luxury"
UNPRICED_TIER = "Standard"

# Stock above this multiple of the reorder level counts as overstock.
OVERSTOCK_FACTOR = 3

STOCK_STATUSES = ("OUT_OF_STOCK", "LOW_STOCK", "NORMAL", "OVERSTOCKED")


def account_tier(revenue: Column, employees: Column) -> Column:
    """Return the highest tier whose revenue or employee threshold is met. Either input may be null."""
    tier_matches = [
        when((revenue >= min_revenue) | (employees >= min_employees), tier)
        for tier, min_revenue, min_employees in ACCOUNT_TIERS
    ]
    return coalesce(*tier_matches, lit(BASE_ACCOUNT_TIER))


def raw_account_tier() -> Column:
    """Return the tier of a bronze account row, parsing revenue and employee count from strings."""
    return account_tier(
        to_number(col("AnnualRevenue")), to_integer(col("NumberOfEmployees"))
    )


def price_tier(price: Column) -> Column:
    """Return the first tier whose upper bound exceeds the price."""
    tier = when(price.isNull(), UNPRICED_TIER)
    for name, upper_bound in PRICE_TIERS:
        tier = tier.when(price < upper_bound, name)
    return tier.otherwise(TOP_PRICE_TIER)


def needs_reorder(quantity: Column, reorder_level: Column) -> Column:
    """Return whether the quantity is at or below the reorder level. False if either value is null."""
    return coalesce(quantity <= reorder_level, lit(False))


def overstock_units(quantity: Column, reorder_level: Column) -> Column:
    """Return the units above the overstock threshold, negative if below. Uses longs to avoid int overflow."""
    return quantity - OVERSTOCK_FACTOR * reorder_level.cast("long")


def stock_status(quantity: Column, reorder_level: Column) -> Column:
    """Classify the stock level as one of ``STOCK_STATUSES``. Never returns null."""
    return (
        when(overstock_units(quantity, reorder_level) > 0, "OVERSTOCKED")
        .when(quantity == 0, "OUT_OF_STOCK")
        .when(quantity.between(1, reorder_level), "LOW_STOCK")
        .otherwise("NORMAL")
    )
