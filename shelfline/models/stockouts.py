"""Predict the probability that an inventory position is out of stock at its next reading, using logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, struct, when

from shelfline.functions.dates import utc
from shelfline.operators.ordered import (
    count_before,
    next_non_null,
    previous_non_null,
    sum_before,
    with_running_aggregates,
)
from shelfline.plans.entities import (
    POSITION_KEY,
    deduplicate_readings,
    get_timestamped_readings,
)
from shelfline.scratch import store_with_metrics
from shelfline.sources.bronze import INVENTORY, Bronze

TRAIN_CUTOFF = utc("2023-11-01")

# Features use only current and past readings to avoid leakage. Log scaling and clipping limit the effect of outliers.
FEATURES = {
    "log_quantity": "least(log1p(stock_quantity), 8)",
    "log_level": "least(log1p(reorder_level), 8)",
    "fill": "least(stock_quantity / (reorder_level + 1D), 3)",
    "is_out": "int(stock_quantity = 0)",
    "is_low": "int(stock_quantity <= reorder_level)",
    "never_reorders": "int(reorder_level = 0)",
    "was_out": "int(previous_quantity <=> 0)",
    "past_stockout_rate": "ln((past_stockouts + 0.5) / (past_readings + 5))",
}


def build_labeled_examples(readings: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each reading, labeled by whether the next reading is a stockout.

    Expects the output of ``deduplicate_readings``. Readings with no successor are dropped.
    """
    quantity = col("stock_quantity")
    windowed = with_running_aggregates(
        readings,
        POSITION_KEY,
        ["last_stock_update"],
        past_readings=count_before(),
        past_stockouts=sum_before((quantity == 0).cast("int")),
        previous_quantity=previous_non_null(quantity),
        successor=next_non_null(struct("last_stock_update", quantity)),
    )
    return windowed.filter("successor IS NOT NULL").selectExpr(
        *POSITION_KEY,
        "last_stock_update AS reading_at",
        "successor.last_stock_update AS known_at",
        "successor.stock_quantity = 0 AS ran_out",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def stockout_probabilities(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and score the readings taken at or after it."""
    is_train = col("known_at") < cutoff
    label = col("ran_out").cast("double")
    examples, metrics = store_with_metrics(
        build_labeled_examples(readings), base_rate=avg(when(is_train, label))
    )
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    test_df = examples.filter(col("reading_at") >= cutoff)
    if metrics["base_rate"] in (None, 0, 1):
        scored = test_df.withColumn("probability", lit(metrics["base_rate"] or 0.0))
    else:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4, predictionCol="probability"
        )
        train_df = (
            examples.filter(is_train).select("features", label.alias("label")).persist()
        )
        try:
            scored = model.fit(train_df).transform(test_df)
        finally:
            train_df.unpersist()
    return scored.select(*POSITION_KEY, "reading_at", "ran_out", "probability")


def predict_stockouts(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Backtest the model: return the stockout probability and actual outcome of each reading from ``cutoff`` on."""
    return stockout_probabilities(
        deduplicate_readings(
            get_timestamped_readings(Bronze(spark, data_dir).read(INVENTORY))
        ),
        cutoff,
    )
