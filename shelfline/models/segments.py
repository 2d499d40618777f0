"""Segment accounts by recency, frequency and monetary value (RFM).

Accounts are binned into a fine grid over the log-scaled features, and k-means runs on the count-weighted cells.
Iteration cost is therefore independent of the number of accounts. Cells have integer coordinates and a fixed
order, so the result does not depend on input partitioning.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, datediff, floor, lit, log

from shelfline.plans.entities import get_latest_sales
from shelfline.scratch import store, store_with_metrics
from shelfline.sources.bronze import TRANSACTIONS, Bronze

YEAR = 2023
NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "purchases", "spend_cents")

# Bin width on the log scale: adjacent cells differ by about 10% in a feature.
CELL_WIDTH = 0.1
GRID_PARTITIONS = 8


def purchase_profiles(sales: DataFrame, year: int) -> DataFrame:
    """Compute RFM features for accounts that bought in ``year``, with recency as of January 1 of the next year."""
    purchases = sales.filter("account_id IS NOT NULL AND amount_cents > 0").filter(
        F.year("transaction_ts") == year
    )
    return purchases.groupBy("account_id").agg(
        datediff(lit(date(year + 1, 1, 1)), F.max("transaction_ts")).alias(
            "recency_days"
        ),
        F.count("*").alias("purchases"),
        F.sum("amount_cents").alias("spend_cents"),
    )


def with_segments(
    profiles: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column, numbered from 0 in ascending order of spend."""
    cells = {f"cell_{name}": floor(log(name) / CELL_WIDTH) for name in RFM_FEATURES}
    accounts, sums = store_with_metrics(
        profiles.withColumns(cells),
        accounts=F.count("*"),
        **{cell: F.sum(cell) for cell in cells},
        **{f"{cell}_squared": F.sum(col(cell) * col(cell)) for cell in cells},
    )
    count = sums["accounts"]
    if count == 0:
        return accounts.select(*profiles.columns, lit(0).alias("segment"))
    # Centering does not affect distances, so scaling by the standard deviation is enough.
    stddevs = {
        cell: math.sqrt(count * sums[f"{cell}_squared"] - sums[cell] ** 2) / count
        for cell in cells
    }
    features = array_to_vector(
        array(*(col(cell) / (stddev or 1.0) for cell, stddev in stddevs.items()))
    )
    grid = (
        accounts.groupBy(*cells)
        .count()
        .repartition(GRID_PARTITIONS, *cells)
        .sortWithinPartitions(*cells)
    )
    grid = grid.withColumn("features", features).persist()
    try:
        # The block solver fails if there are fewer cells than segments.
        model = KMeans(
            k=segments, seed=seed, weightCol="count", tol=1e-3, solver="row"
        ).fit(grid)
        cluster_spend = [center[-1] for center in model.clusterCenters()]
        clusters_by_spend = lit(
            sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
        )
        segment = (
            (array_position(clusters_by_spend, col("prediction")) - 1)
            .cast("int")
            .alias("segment")
        )
        cell_segments = store(model.transform(grid).select(*cells, segment))
    finally:
        grid.unpersist()
    return accounts.join(cell_segments, list(cells)).select(
        *profiles.columns, "segment"
    )


def segment_accounts(
    spark: SparkSession, data_dir: str, year: int = YEAR, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment the accounts that made a purchase in ``year``, for campaign targeting."""
    sales = get_latest_sales(
        Bronze(spark, data_dir).read(TRANSACTIONS),
        "account_id",
        "amount_cents",
        "transaction_ts",
    )
    return with_segments(purchase_profiles(sales, year), segments)
