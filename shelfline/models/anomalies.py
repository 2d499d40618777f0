"""Anomaly scores for sales that pass validation but look wrong, such as an amount that is off by a factor of ten.

Three signals are measured as robust z-scores: amount relative to the effective list price and quantity, both per
product, and discount per store. Baselines use medians and percentiles, so the outliers themselves do not distort
them. Groups of all sizes are scored the same way: the smaller the group, the more its spread is shrunk toward the
pooled spread of all groups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    nanvl,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.plans.entities import get_latest_sales
from shelfline.reports.revenue import with_list_price
from shelfline.scratch import store, store_with_metrics
from shelfline.sources.bronze import PRODUCTS, TRANSACTIONS, Bronze

ANOMALY_THRESHOLD = 6.0

# Weight of the prior (fixed or pooled across groups), as an equivalent number of observations.
PRIOR_SAMPLE_SIZE = 8

# Interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Signal:
    """A numeric feature of a sale that is checked for outliers."""

    formula: str
    peers: str  # grouping column that defines the peer group
    least_spread: float  # floor on the spread, so low-variance groups do not magnify small differences
    expected: float | None = (
        None  # prior for the median; if None, single-value groups get no score
    )


def _log(expr: str) -> str:
    """Return SQL for a signed log transform that accepts zero and negatives, so sign errors also score high.

    This is equivalent to plain ``asinh``, which Spark evaluates to negative infinity for large negative values.
    """
    return f"sign({expr}) * asinh(abs(double({expr})))"


_PAID_UNITS = "quantity * (1 - coalesce(discount_pct, 0) / 100)"
_LIST_CENTS = f"100 * list_price * {_PAID_UNITS}"
SIGNALS = {
    "against_list": Signal(
        f"{_log('amount_cents')} - {_log(_LIST_CENTS)}", "product_id", 0.15, 0.0
    ),
    "unit_amount": Signal(
        _log(f"try_divide(amount_cents, {_PAID_UNITS})"), "product_id", 0.25
    ),
    "units": Signal("asinh(abs(double(quantity)))", "product_id", 0.5, 1.0),
    "discount": Signal("discount_pct", "store_id", 12.0, 0.0),
}


def score_anomalies(sales: DataFrame) -> DataFrame:
    """Score sales that have a ``list_price`` column, falling back to the per-unit amount where it is null.

    A score is null if its value is missing or has no baseline to compare against.
    """
    signals = {
        name: nanvl(F.expr(signal.formula), lit(None))
        for name, signal in SIGNALS.items()
    }
    features = scored = store(sales.withColumns(signals))
    z_scores = {}
    for group_col in dict.fromkeys(signal.peers for signal in SIGNALS.values()):
        names = [name for name in SIGNALS if SIGNALS[name].peers == group_col]
        stats = features.groupBy(group_col).agg(
            *(_group_stats(name).alias(f"usual_{name}") for name in names)
        )
        stats, pooled = store_with_metrics(
            stats, **{name: _pooled_log_spread(name) for name in names}
        )
        scored = scored.join(stats, group_col, "left")
        z_scores |= {name: _robust_z_score(name, pooled[name]) for name in names}
    scores = {
        "amount_score": coalesce(z_scores["against_list"], z_scores["unit_amount"]),
        "quantity_score": z_scores["units"],
        "discount_score": z_scores["discount"],
    }
    overall = when(
        coalesce(*scores).isNotNull(),
        sqrt(sum(zeroifnull(name) ** 2 for name in scores)),
    )
    reasons = [
        struct(col(name).alias("score"), lit(name.removesuffix("_score")).alias("of"))
        for name in scores
    ]
    return scored.withColumns(scores).select(
        *sales.columns,
        *scores,
        overall.alias("anomaly_score"),
        (zeroifnull(overall) >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        when(overall >= ANOMALY_THRESHOLD, greatest(*reasons)["of"]).alias(
            "main_reason"
        ),
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its amount, quantity and discount scores, flagging anomalies for review."""
    bronze = Bronze(spark, data_dir)
    columns = (
        "product_id",
        "store_id",
        "quantity",
        "amount_cents",
        "discount_pct",
        "transaction_ts",
    )
    return score_anomalies(
        with_list_price(
            get_latest_sales(bronze.read(TRANSACTIONS), *columns), bronze.read(PRODUCTS)
        )
    )


def _group_stats(name: str) -> Column:
    """Aggregate a signal into a struct of its count, median and log spread."""
    quartiles = percentile_approx(name, [0.25, 0.5, 0.75], 1_000)
    spread = greatest(
        (quartiles[2] - quartiles[0]) / STANDARD_NORMAL_IQR,
        lit(SIGNALS[name].least_spread),
    )
    return struct(
        count(name).alias("values"),
        quartiles[1].alias("median"),
        log(spread).alias("log_spread"),
    )


def _pooled_log_spread(name: str) -> Column:
    stats = col(f"usual_{name}")
    weight = when(
        isnotnull(SIGNALS[name].peers) & (stats["log_spread"] < math.inf),
        stats["values"],
    )
    pooled = try_divide(F.sum(weight * stats["log_spread"]), F.sum(weight))
    # Round so that floating-point summation order does not affect the scores.
    return F.round(coalesce(pooled, lit(math.log(SIGNALS[name].least_spread))), 6)


def _robust_z_score(name: str, pooled_log_spread: float) -> Column:
    expected = SIGNALS[name].expected
    stats = col(f"usual_{name}")

    def shrink(estimate: Column, prior: float) -> Column:
        return prior + zeroifnull(
            (estimate - prior) * stats["values"] / (stats["values"] + PRIOR_SAMPLE_SIZE)
        )

    center = (
        when(stats["values"] > 1, stats["median"])
        if expected is None
        else shrink(stats["median"], expected)
    )
    return F.abs(col(name) - center) / exp(
        shrink(stats["log_spread"], pooled_log_spread)
    )
