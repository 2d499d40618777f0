"""Streaming jobs match their batch results regardless of arrival order or crash point."""

import pytest
from pyspark.sql.functions import expr, pmod, xxhash64

from shelfline.functions.dates import utc
from shelfline.operators.columns import with_normalized_ids
from shelfline.plans.definitions import get_sql_definition
from shelfline.plans.inventory import silver_inventory
from shelfline.plans.sales_mart import SalesMart
from shelfline.sources.bronze import ACCOUNTS, INVENTORY, PRODUCTS, TRANSACTIONS, Bronze
from shelfline.sources.instalments import stream_in_increments
from shelfline.streaming.dedupe import DistinctTransactions, stream_dedupe_transactions
from shelfline.streaming.enrich import EnrichedTransactions, stream_enrich_transactions
from shelfline.streaming.event_log import covering_ranges
from shelfline.streaming.hourly_revenue import (
    HourlyRevenue,
    stream_hourly_store_revenue,
)
from shelfline.streaming.reorder_alerts import ReorderAlerts, stream_reorder_alerts
from shelfline.streaming.stockout_sales import (
    SalesAfterStockout,
    stream_sales_after_stockout,
)
from shelfline.streaming.upserts import (
    CurrentAccounts,
    CurrentInventory,
    LatestTransactions,
    upsert_current_accounts,
    upsert_current_inventory,
)
from tests.compare import assert_same_rows, expected_rows
from tests.crashes import crash_after
from tests.made_up import bronze_rows

for_each_job = pytest.mark.parametrize(
    ("job_type", "sources", "defined_by", "writes"),
    [
        (CurrentInventory, [INVENTORY], upsert_current_inventory, 1),
        (CurrentAccounts, [ACCOUNTS], upsert_current_accounts, 1),
        (DistinctTransactions, [TRANSACTIONS], stream_dedupe_transactions, 1),
        (HourlyRevenue, [TRANSACTIONS], stream_hourly_store_revenue, 2),
        (ReorderAlerts, [INVENTORY], stream_reorder_alerts, 2),
        (SalesAfterStockout, [TRANSACTIONS, INVENTORY], stream_sales_after_stockout, 2),
    ],
)


@for_each_job
def test_recovers_from_crash_in_every_batch(
    spark, warehouse, hostile_tables, job_type, sources, defined_by, writes
):
    increments = [
        stream_in_increments(Bronze(spark, hostile_tables).read(table))
        for table in sources
    ]
    for batch_index, streams in enumerate(zip(*increments, strict=True)):
        with crash_after(1 + batch_index % writes):
            job_type(warehouse).run(*streams)
        job_type(warehouse).run(*streams)
    expected = expected_rows(get_sql_definition(defined_by), hostile_tables)
    table = job_type(warehouse).table
    assert_same_rows(table.read().toArrow(), expected)
    assert_same_rows(spark.table(table.name).toArrow(), expected)


@for_each_job
def test_small_late_batches_after_large_batch(
    spark, warehouse, extract, job_type, sources, defined_by, writes
):
    for batch_filter in ("draw >= 2", "draw = 0", "draw = 1"):
        for table in sources:
            df = (
                Bronze(spark, extract)
                .read(table)
                .withColumn("draw", pmod(xxhash64("*"), 50))
            )
            warehouse.table(table).append(df.filter(batch_filter).drop("draw"))
        streams = [warehouse.table(table).read_stream() for table in sources]
        if batch_filter == "draw = 0":
            with crash_after(writes):
                job_type(warehouse).run(*streams)
        job_type(warehouse).run(*streams)
    expected = expected_rows(get_sql_definition(defined_by), extract)
    assert_same_rows(job_type(warehouse).table.read().toArrow(), expected)


def test_multi_file_table_is_streamed_in_place(
    spark, warehouse, hostile_tables, tmp_path
):
    Bronze(spark, hostile_tables).read(TRANSACTIONS).repartition(6).write.parquet(
        f"{tmp_path}/{TRANSACTIONS}.parquet"
    )
    job = DistinctTransactions(warehouse)
    bronze = Bronze(spark, str(tmp_path))
    job.run(bronze.stream(TRANSACTIONS, max_files_per_batch=2))
    expected = expected_rows(
        get_sql_definition(stream_dedupe_transactions), hostile_tables
    )
    assert_same_rows(job.table.read().toArrow(), expected)
    job.update(bronze)
    assert len(job.table.batches()) == 3


@pytest.mark.parametrize("files", [1, 6])
@pytest.mark.parametrize(("instalments", "batches"), [(0, 1), (2, 2)])
def test_backfill_batch_count_is_set_by_caller(
    spark, warehouse, tmp_path, files, instalments, batches
):
    transactions_df = bronze_rows(
        spark, TRANSACTIONS, [{"transaction_id": f"T{n}"} for n in range(30)]
    )
    transactions_df.repartition(files).write.parquet(
        f"{tmp_path}/{TRANSACTIONS}.parquet"
    )
    job = DistinctTransactions(warehouse)
    assert (
        job.backfill(Bronze(spark, str(tmp_path)), instalments).count() == 30
        and len(job.table.batches()) == batches
    )


@pytest.mark.parametrize(
    "partition_by",
    [[], ["load_date"], ["store_id"]],
    ids=["flat", "by date", "by store"],
)
def test_bronze_partitioning_does_not_affect_results(
    spark, hostile_tables, tmp_path, partition_by
):
    for table in (INVENTORY, TRANSACTIONS):
        df = with_normalized_ids(Bronze(spark, hostile_tables).read(table), "store_id")
        dated_df = df.withColumn(
            "load_date", expr("DATE'2024-01-01' + nullif(pmod(hash(product_id), 3), 0)")
        )
        dated_df.repartition(2).write.partitionBy(partition_by).parquet(
            f"{tmp_path}/{table}.parquet"
        )
    in_place = (
        upsert_current_inventory,
        stream_reorder_alerts,
        stream_hourly_store_revenue,
        stream_dedupe_transactions,
    )
    for job in (silver_inventory, stream_sales_after_stockout, *in_place):
        result_df = job(
            spark, str(tmp_path), **{"instalments": 0} if job in in_place else {}
        )
        assert_same_rows(
            result_df.toArrow(), expected_rows(get_sql_definition(job), hostile_tables)
        )


def test_id_partition_columns_are_read_as_strings(spark, tmp_path):
    inventory_df = bronze_rows(
        spark, INVENTORY, [{"store_id": "007"}, {"store_id": None}]
    )
    inventory_df.write.partitionBy("store_id").parquet(
        f"{tmp_path}/{INVENTORY}.parquet"
    )
    assert silver_inventory(spark, str(tmp_path)).select("store_id").collect() == [
        ("007",)
    ]


def test_sales_mart_replaces_only_corrected_facts_and_recovers_from_crash(
    spark, warehouse
):
    source = warehouse.table(TRANSACTIONS)
    dim_dfs = [bronze_rows(spark, table, []) for table in (PRODUCTS, ACCOUNTS)]
    source.append(
        bronze_rows(
            spark,
            TRANSACTIONS,
            [{"transaction_id": f"T{n}", "amount_cents": 1} for n in range(40)],
        )
    )
    SalesMart(warehouse).run(source.read_stream(), *dim_dfs)
    upsert_rows = [
        {"transaction_id": transaction_id, "amount_cents": 100}
        for transaction_id in ("T0", "U")
    ]
    source.append(bronze_rows(spark, TRANSACTIONS, upsert_rows))
    with crash_after(1):
        SalesMart(warehouse).run(source.read_stream(), *dim_dfs)
    for mart in (SalesMart(warehouse), SalesMart(warehouse)):
        mart.run(source.read_stream(), *dim_dfs)
        assert mart.monthly_sales().collect() == [(None, None, None, None, 41, 41, 239)]
    assert not mart.table.was_just_rewritten()


def test_enrichment_retry_does_not_duplicate_rows(spark, warehouse, hostile_tables):
    bronze = Bronze(spark, hostile_tables)
    job = EnrichedTransactions(warehouse)
    inputs = (bronze.stream(TRANSACTIONS), bronze.read(PRODUCTS), bronze.read(ACCOUNTS))
    with crash_after(1):
        job.run(*inputs)
    job.run(*inputs)
    expected = expected_rows(
        get_sql_definition(stream_enrich_transactions), hostile_tables
    )
    assert_same_rows(job.table.read().toArrow(), expected)


def test_older_increment_does_not_overwrite_newer_row(spark, warehouse):
    def make_batch(day: int, quantity: int | None):
        row = {
            "transaction_id": "T1 ",
            "quantity": quantity,
            "ingestion_timestamp": utc(f"2023-01-0{day}"),
        }
        return bronze_rows(spark, TRANSACTIONS, [row])

    job = LatestTransactions(warehouse)
    for batch_df in (
        make_batch(2, 2),
        make_batch(3, None),
        make_batch(1, 1),
        make_batch(2, 2),
    ):
        job.merge(batch_df)
    columns = (
        "transaction_id",
        "quantity",
        "day(ingestion_timestamp)",
        "day(first_ingestion)",
    )
    assert job.table.read().selectExpr(*columns).collect() == [("T1", None, 3, 1)]


def test_correction_moves_revenue_and_deletes_empty_hourly_aggregate(spark, warehouse):
    source = warehouse.table(TRANSACTIONS)
    job = HourlyRevenue(warehouse)
    for day, store_id, amount in ((1, "S1", 500), (2, None, 300)):
        row = {"transaction_id": "T1", "store_id": store_id, "amount_cents": amount}
        timestamps = {
            "transaction_ts": utc("2023-01-01 10:30"),
            "ingestion_timestamp": utc(f"2023-02-0{day}"),
        }
        source.append(bronze_rows(spark, TRANSACTIONS, [row | timestamps]))
        job.run(source.read_stream())
        assert job.table.read().drop("hour_start").collect() == [
            (store_id, 1, 1, amount)
        ]


@pytest.mark.parametrize("other_positions", [0, 20_000], ids=["recomputed", "revised"])
def test_late_readings_update_split_and_retract_alerts(
    spark, warehouse, other_positions
):
    source = warehouse.table(INVENTORY)
    job = ReorderAlerts(warehouse)
    well_stocked = [
        {"store_id": f"S{n}", "last_stock_update": utc("2023-01-01")}
        for n in range(other_positions)
    ]
    source.append(bronze_rows(spark, INVENTORY, well_stocked))

    def ingest_and_get_alerts(stock_by_day: dict[int, int]) -> list:
        rows = [
            {"last_stock_update": utc(f"2023-01-0{day}"), "stock_quantity": q}
            for day, q in stock_by_day.items()
        ]
        source.append(bronze_rows(spark, INVENTORY, rows))
        job.run(source.read_stream())
        return sorted(
            job.table.read()
            .selectExpr("day(raised_at)", "day(cleared_at)", "ran_out")
            .collect()
        )

    assert ingest_and_get_alerts({3: 1, 5: 0}) == [(3, None, True)]
    assert ingest_and_get_alerts({2: 2, 7: 9}) == [(2, 7, True)]
    assert ingest_and_get_alerts({4: 9}) == [(2, 4, False), (5, 7, True)]
    assert ingest_and_get_alerts({5: 9}) == [(2, 4, False)]


def test_covering_ranges_exclude_largest_gaps():
    assert covering_ranges([], 3) == []
    assert covering_ranges([2, 1, 3], 3) == [(1, 3)]
    assert covering_ranges([-900, 10, 11, 14, 30], 3) == [
        (-900, -900),
        (10, 14),
        (30, 30),
    ]
