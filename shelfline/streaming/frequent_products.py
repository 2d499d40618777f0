"""Find the most frequent products (heavy hitters) in the transaction stream with a Misra-Gries summary.

The summary keeps up to ``MAX_COUNTERS`` counts. After merging a batch, the next largest count is subtracted from
all of them. Each count is underestimated by at most total / (MAX_COUNTERS + 1), regardless of batch order and size
(Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    sort_array,
    struct,
    zeroifnull,
)

from shelfline.functions.text import clean_id
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import TRANSACTIONS, Bronze
from shelfline.sources.instalments import DEFAULT_INCREMENTS
from shelfline.streaming.job import StreamJob
from shelfline.streaming.runner import process_available_batches

MAX_COUNTERS = 2_000

# A product is reported if its count is at least the total row count divided by this value.
MIN_FREQUENCY_DENOMINATOR = 1_000


class FrequentProducts(StreamJob):
    """Maintains lower bounds on the top product counts. The row with a null product holds the exact total."""

    name = "frequent_products"
    streamed = (TRANSACTIONS,)

    def __init__(self, warehouse: Warehouse, counters: int = MAX_COUNTERS):
        self.table = warehouse.table(
            self.name, "Lower bounds of the largest product counts"
        )
        self._counters = counters

    def run(self, transactions: DataFrame) -> None:
        self.table.create({"product_id": "string", "records": "bigint"})
        products = transactions.select(
            clean_id("product_id").alias("product_id")
        ).dropna()
        process_available_batches(products, self.table.lasting_progress(), self._add)

    def read(self, one_in: int = MIN_FREQUENCY_DENOMINATOR) -> DataFrame:
        """Return the frequent products: by default, all in at least 0.15% of rows and none in under 0.1%."""
        summary = self.table.read()
        total_records = summary.filter("product_id IS NULL").select("records").scalar()
        return (
            summary.filter("product_id IS NOT NULL")
            .select(
                "product_id",
                col("records").alias("approx_records"),
                total_records.alias("total_records"),
            )
            .filter(col("approx_records") * one_in >= col("total_records"))
        )

    def _add(self, products: DataFrame, batch_label: str) -> None:
        if self.table.has_batch(batch_label):
            return
        counts = (
            products.rollup("product_id")
            .agg(count("*").alias("records"))
            .union(self.table.read())
        )
        merged = counts.groupBy("product_id").agg(F.sum("records").alias("records"))
        # The total sorts first, followed by the counters to keep and then the count to subtract.
        top_counts = merged.orderBy(desc("records"), "product_id").limit(
            self._counters + 2
        )
        collected_counts = top_counts.agg(
            sort_array(collect_list(struct("records", "product_id")), False).alias(
                "top"
            )
        )
        decrement = zeroifnull(get("top", self._counters + 1)["records"]).alias("cut")
        summary = collected_counts.select(decrement, inline("top")).selectExpr(
            "product_id", "IF(product_id IS NULL, records, records - cut) AS records"
        )
        self.table.replace(summary.filter("records > 0"), batch_label)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, num_increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream all transactions in several batches and return the products in roughly 0.1% or more of them."""
    job = FrequentProducts(Warehouse.scratch(spark))
    job.backfill(Bronze(spark, data_dir), num_increments, "product_id")
    return job.read()
