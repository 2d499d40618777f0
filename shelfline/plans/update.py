"""The scheduled job that updates bronze transactions and the three silver datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfline.folders import Folder
from shelfline.functions.numbers import total
from shelfline.operators.columns import union_with_label
from shelfline.plans.accounts import SILVER_ACCOUNTS
from shelfline.plans.dataset import SilverTable
from shelfline.plans.inventory import SILVER_INVENTORY
from shelfline.plans.products import SILVER_PRODUCTS
from shelfline.plans.transactions import transaction_ingest
from shelfline.sinks.table import Table
from shelfline.sinks.warehouse import Warehouse
from shelfline.sources.bronze import EXTRACTED_AT, UPLOADS, Bronze
from shelfline.sources.csv_files import count_records
from shelfline.sources.uploads import latest_uploads, create_landing_folder

logger = logging.getLogger(__name__)

SILVER_DATASETS = (SILVER_ACCOUNTS, SILVER_INVENTORY, SILVER_PRODUCTS)


@dataclass(frozen=True)
class UpdateResult:
    """The result of updating one dataset."""

    dataset: str
    table: Table
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error else "completed"


def update_datasets(
    landing: Folder,
    bronze: Bronze,
    warehouse: Warehouse,
    table_names: Mapping[str, str] | None = None,
    clock: datetime | None = None,
    quarantine: bool = False,
    max_files_per_batch: int | None = None,
    max_bytes_per_batch: int | None = None,
) -> list[UpdateResult]:
    """Update the four datasets concurrently. Rerunning without new input adds no rows.

    The datasets are independent, so failures are logged and returned rather than raised. Each table is
    named after its dataset (transactions, accounts, inventory, products) unless overridden in ``table_names``.
    The two limits split a backlog into batches: by file count for the landing folder, by bytes for bronze tables.
    """
    names = table_names or {}
    ingest = transaction_ingest(
        landing,
        warehouse,
        names.get("transactions", "transactions"),
        max_files_per_batch,
    )
    updates = [("transactions", ingest.table, partial(ingest.run, clock))]
    for dataset in SILVER_DATASETS:
        silver = SilverTable(dataset, warehouse, names.get(dataset.name), quarantine)
        run_update = partial(
            silver.run, bronze, clock, max_bytes_per_batch=max_bytes_per_batch
        )
        updates.append((dataset.name, silver.table, run_update))
    with ThreadPoolExecutor() as pool:
        # The threads inherit the caller's job group and scheduler pool.
        futures = [
            pool.submit(
                inheritable_thread_target(warehouse.spark)(_try_update), *update
            )
            for update in updates
        ]
    return [future.result() for future in futures]


def update_all_datasets(
    spark: SparkSession, data_dir: str, clock: datetime = EXTRACTED_AT
) -> DataFrame:
    """Update a new warehouse twice, and report each dataset's status and its source and stored row counts.

    The second run has no new input, so the stored counts show that the job is idempotent.
    """
    bronze = Bronze(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    uploads = bronze.read(UPLOADS)
    landing = create_landing_folder(uploads)
    update_datasets(landing, bronze, warehouse, clock=clock)
    results = update_datasets(landing, bronze, warehouse, clock=clock)

    source_counts = {
        "transactions": latest_uploads(uploads).agg(
            total(count_records(col("content")))
        )
    }
    for dataset in SILVER_DATASETS:
        source_counts[dataset.name] = dataset.inputs(bronze.read(dataset.source)).agg(
            count("*")
        )
    summaries = {
        result.dataset: result.table.read().agg(
            lit(result.status).alias("run_status"),
            source_counts[result.dataset].scalar().alias("source_rows"),
            count("*").alias("stored_rows"),
        )
        for result in results
    }
    return union_with_label("dataset", summaries)


def _try_update(dataset: str, table: Table, update: Callable[[], None]) -> UpdateResult:
    try:
        update()
    except Exception as error:
        logger.error("The update of %s failed: %s", dataset, error)
        return UpdateResult(dataset, table, error)
    return UpdateResult(dataset, table)
