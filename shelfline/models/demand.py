"""Forecast daily demand per store as chain level * store share * weekday factor.

Daily sales for a single store are noisy, so each component is estimated where there is enough data. The level
comes from recent weeks across the chain, the share from the store's recent months, and weekday seasonality is
shrunk toward the chain's until the store has enough sales of its own.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from shelfline.functions.numbers import total
from shelfline.plans.entities import get_latest_sales
from shelfline.scratch import store_with_metrics
from shelfline.sources.bronze import TRANSACTIONS, Bronze

TRAIN_START_DATE = date(2023, 1, 1)
TRAIN_END_DATE = date(2023, 12, 3)
HORIZON_DAYS = 28
BASELINE_DAYS = 28

LEVEL_HALF_LIFE_WEEKS = 2
SHARE_HALF_LIFE_WEEKS = 26

# Units sold at which a store's weekday seasonality has the same weight as the chain-wide prior.
WEEKDAY_PRIOR_UNITS = 20_000


def forecast_demand(
    sales: DataFrame, first_day: date, last_day: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Train on the date range and return forecast, flat baseline and actual units for the next ``horizon`` days."""
    day, units = col("day"), col("units")
    age_days = datediff(lit(last_day), day)
    train_units = when(age_days >= 0, units)
    daily = (
        sales.filter("quantity > 0 AND store_id IS NOT NULL")
        .groupBy("store_id", to_date("transaction_ts").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .filter(day.between(first_day, last_day + timedelta(horizon)))
    )
    weekday_totals = [
        total(when(F.weekday(day) == weekday, train_units)) for weekday in range(7)
    ]
    daily, metrics = store_with_metrics(
        daily,
        level=total(train_units * _decay_weight(age_days, LEVEL_HALF_LIFE_WEEKS)),
        share=total(train_units * _decay_weight(age_days, SHARE_HALF_LIFE_WEEKS)),
        **{
            f"weekday_{weekday}": units_sold
            for weekday, units_sold in enumerate(weekday_totals)
        },
    )
    store_stats = (
        daily.filter(age_days >= 0)
        .groupBy("store_id")
        .agg(
            F.sum(units).alias("all_units"),
            array(*weekday_totals).alias("weekday_units"),
            (
                F.sum(units * _decay_weight(age_days, SHARE_HALF_LIFE_WEEKS))
                / metrics["share"]
            ).alias("share"),
            (total(when(age_days < BASELINE_DAYS, units)) / BASELINE_DAYS).alias(
                "baseline_units"
            ),
        )
    )

    train_days = range((last_day - first_day).days + 1)
    weekly_level = (
        7
        * metrics["level"]
        / sum(0.5 ** (days // 7 / LEVEL_HALF_LIFE_WEEKS) for days in train_days)
    )
    chain_units = [metrics[f"weekday_{weekday}"] for weekday in range(7)]
    prior = lit(
        [
            WEEKDAY_PRIOR_UNITS * units_sold / max(sum(chain_units), 1)
            for units_sold in chain_units
        ]
    )
    weekday = F.weekday(day)
    weekday_factor = (col("weekday_units")[weekday] + prior[weekday]) / (
        col("all_units") + WEEKDAY_PRIOR_UNITS
    )
    forecast_dates = sequence(
        lit(last_day + timedelta(1)), lit(last_day + timedelta(horizon))
    )
    return (
        store_stats.withColumn("day", explode(forecast_dates))
        .join(daily.filter(age_days < 0), ["store_id", "day"], "left")
        .select(
            "store_id",
            day.alias("forecast_date"),
            zeroifnull(units).alias("actual_units"),
            "baseline_units",
            (weekly_level * col("share") * weekday_factor).alias("forecast_units"),
        )
    )


def forecast_store_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRAIN_START_DATE,
    last_day: date = TRAIN_END_DATE,
) -> DataFrame:
    """Backtest each store's demand forecast: train through ``last_day`` and predict the following four weeks."""
    sales = get_latest_sales(
        Bronze(spark, data_dir).read(TRANSACTIONS),
        "store_id",
        "quantity",
        "transaction_ts",
    )
    return forecast_demand(sales, first_day, last_day)


def _decay_weight(age_days: Column, half_life_weeks: int) -> Column:
    """Return an exponential decay weight, stepped by whole weeks so that all weekdays are weighted equally."""
    return F.pow(0.5, floor(age_days / 7) / half_life_weeks)
