"""Tests for silver jobs across runs: data quality rules, checkpoints, refreshes, schema drift and file layout."""

import os
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import DateTimeException
from pyspark.sql.functions import lit

from shelfline.functions.dates import utc
from shelfline.operators.rules import Rule, RuleSet, RuleViolation
from shelfline.operators.versions import END
from shelfline.plans.accounts import SILVER_ACCOUNTS
from shelfline.plans.dataset import SilverTable
from shelfline.plans.inventory import SILVER_INVENTORY
from shelfline.plans.products import SILVER_PRODUCTS, silver_product_catalog
from shelfline.plans.update import update_datasets
from shelfline.sources.bronze import (
    ACCOUNTS,
    EXTRACTED_AT,
    INVENTORY,
    PRODUCTS,
    Bronze,
    CatalogBronze,
)
from tests.crashes import crash_after
from tests.made_up import arrow_table, bronze_rows, write_tables

CLOSED = {END: utc("2023-06-01")}


def ids(silver) -> list:
    return sorted(row[0] for row in silver.read().collect())


def violations(silver) -> dict:
    return {
        row.rule_name: row.failed_rows
        for row in silver.rule_counts().collect()
        if row.failed_rows
    }


def test_null_counts_as_violation_and_rules_are_evaluated_on_all_rows(spark):
    rules = RuleSet(
        Rule("positive", "n > 0", "drop"),
        Rule("small", "n < 9", "warn"),
        Rule("odd", "n % 2 = 1", "fail"),
    )
    report_df = rules.report(
        spark.createDataFrame([(None,), (0,), (1,), (9,)], "n int")
    )
    assert report_df.collect() == [
        ("positive", "drop", 2, 2, 2),
        ("small", "warn", 2, 2, 2),
        ("odd", "fail", 2, 2, 2),
    ]


def test_fail_rule_aborts_update_until_source_is_fixed(spark, warehouse):
    source = warehouse.table(ACCOUNTS)
    silver = SilverTable(SILVER_ACCOUNTS, warehouse)
    source.append(
        bronze_rows(spark, ACCOUNTS, [{"Id": " A1 "}, {"Id": None, **CLOSED}])
    )
    silver.update(source.read_stream())
    source.append(
        bronze_rows(spark, ACCOUNTS, [{"Id": "A2"}, {"Id": "\t", "IsDeleted": True}])
    )
    with pytest.raises(RuleViolation, match="1 row.* valid_account_id"):
        silver.update(source.read_stream())
    with pytest.raises(RuleViolation):
        silver.full_refresh(source.read_stream())
    assert ids(silver) == ["A1"]
    assert violations(silver) == {"has_owner": 1, "recent_creation": 1}

    source.replace(
        bronze_rows(
            spark, ACCOUNTS, [{"Id": "A1", **CLOSED}, {"Id": "A2", "OwnerId": ""}]
        )
    )
    silver.full_refresh(source.read_stream())
    silver.update(source.read_stream())
    assert ids(silver) == ["A2"]
    assert violations(silver) == {"recent_creation": 1}
    assert dict(silver.read().dtypes) == SILVER_ACCOUNTS.schema
    assert (
        spark.catalog.getTable(silver.table.name).description == SILVER_ACCOUNTS.comment
    )


def test_invalid_id_in_last_batch_blocks_publishing_of_entire_run(
    spark, warehouse, tmp_path
):
    def write_source_file(index: int, *rows: dict) -> None:
        file = tmp_path / f"{ACCOUNTS}.parquet" / f"{index}.parquet"
        file.parent.mkdir(exist_ok=True)
        pq.write_table(arrow_table(ACCOUNTS, rows), file)
        os.utime(file, (10**9 + index,) * 2)

    silver = SilverTable(SILVER_ACCOUNTS, warehouse, quarantine=True)
    run = partial(silver.run, Bronze(spark, str(tmp_path)), max_bytes_per_batch=1)
    write_source_file(0, {"Id": "A0"})
    run()
    write_source_file(1, {"Id": "A1"}, {"Id": "nameless", "Name": None})
    write_source_file(2, {"Id": "A2"})
    write_source_file(3, {"Id": None})
    with pytest.raises(RuleViolation):
        run()
    assert (
        ids(silver) == ["A0"]
        and violations(silver)["has_owner"] == 1
        and silver.quarantine.read().isEmpty()
    )

    write_source_file(3, {"Id": "A3"})
    for _ in range(2):
        run()
        assert ids(silver) == ["A0", "A1", "A2", "A3"]
    assert (
        violations(silver)["has_owner"] == 5 and silver.quarantine.read().count() == 1
    )


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_crash_during_staging_or_publishing_creates_no_duplicates(
    spark, warehouse, writes
):
    source = warehouse.table(ACCOUNTS)
    silver = SilverTable(SILVER_ACCOUNTS, warehouse)
    source.append(bronze_rows(spark, ACCOUNTS, [{}]))
    with crash_after(writes):
        silver.update(source.read_stream())
    silver.update(source.read_stream())
    assert ids(silver) == ["A"] and violations(silver)["has_owner"] == 1


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_crash_does_not_duplicate_rows_rule_counts_or_quarantined_rows(
    spark, warehouse, writes
):
    source = warehouse.table(INVENTORY)
    silver = SilverTable(SILVER_INVENTORY, warehouse, quarantine=True)
    fresh = {"last_stock_update": utc("2023-02-01")}
    readings = [
        fresh,
        {"last_stock_update": utc("2023-01-31 23:59:59")},
        {"store_id": " ", **fresh},
    ]
    source.append(bronze_rows(spark, INVENTORY, readings))
    with crash_after(writes):
        silver.update(source.read_stream(), EXTRACTED_AT)
    silver.update(source.read_stream(), EXTRACTED_AT)
    assert ids(silver) == ["I", "I"]
    assert violations(silver) == {"valid_store_id": 1, "recent_update": 1}
    assert silver.quarantine.read().select("store_id", "broken_rules").collect() == [
        (" ", "valid_store_id")
    ]


def test_failed_refresh_preserves_last_valid_catalog(spark, warehouse):
    silver = SilverTable(SILVER_PRODUCTS, warehouse)
    silver.refresh(bronze_rows(spark, PRODUCTS, [{"product_id": "old"}]))
    silver.refresh(
        bronze_rows(
            spark,
            PRODUCTS,
            [{"product_id": " ", "product_name": " "}, {"unit_price": Decimal(0)}],
        )
    )
    with pytest.raises(RuleViolation, match="valid_product_id"):
        silver.refresh(
            bronze_rows(
                spark, PRODUCTS, [{}, {"product_id": None, "product_name": None}]
            )
        )
    assert ids(silver) == [""]
    assert violations(silver) == {
        "valid_unit_price": 1,
        "active_products": 2,
        "recent_launch": 2,
    }


def test_refresh_rebuilds_quarantine_table(spark, warehouse):
    silver = SilverTable(SILVER_PRODUCTS, warehouse, quarantine=True)
    zero_price = {"product_id": "free", "unit_price": Decimal(0)}
    null_name = {"product_id": "nameless", "product_name": None}
    silver.refresh(bronze_rows(spark, PRODUCTS, [zero_price, null_name]))
    silver.refresh(
        bronze_rows(
            spark, PRODUCTS, [zero_price, null_name | {"product_name": "repaired"}]
        )
    )
    with pytest.raises(RuleViolation):
        silver.refresh(bronze_rows(spark, PRODUCTS, [{"product_id": None}]))
    assert silver.quarantine.read().select("product_id", "broken_rules").collect() == [
        ("free", "valid_unit_price")
    ]


def test_task_retry_does_not_duplicate_rows_or_rule_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    source = warehouse.table(INVENTORY)
    silver = SilverTable(SILVER_INVENTORY, warehouse)
    source.append(bronze_rows(spark, INVENTORY, [{}, {}, {"stock_quantity": -1}] * 100))
    stream_df = source.read_stream()
    silver.update(stream_df.mapInArrow(fail_first_attempt, stream_df.schema))
    assert silver.read().count() == 200
    assert violations(silver) == {"valid_stock_quantity": 100, "recent_update": 300}


def test_job_logs_violation_and_returns_no_rows_for_invalid_extract(
    spark, tmp_path, caplog
):
    tables = write_tables(tmp_path, {PRODUCTS: [{}, {"product_id": None}]})
    assert silver_product_catalog(spark, tables).collect() == []
    assert "valid_product_id" in caplog.text


def test_files_are_clustered_and_hot_key_spans_multiple_files(
    spark, warehouse, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    products = [
        {"product_id": str(n), "category": "hot" if n % 2 else f"c{n % 50}"}
        for n in range(2_000)
    ]
    silver = SilverTable(SILVER_PRODUCTS, warehouse)
    silver.refresh(bronze_rows(spark, PRODUCTS, products))
    categories_per_file = [
        pq.read_table(file)["category"].to_pylist()
        for file in sorted(silver.read().inputFiles())
    ]
    all_categories = [
        category for categories in categories_per_file for category in categories
    ]
    assert all_categories == sorted(all_categories)
    assert max(map(len, categories_per_file)) < 500
    assert violations(silver)["active_products"] == 2_000


def test_output_matches_declared_schema_despite_source_schema_drift(spark):
    address = dict.fromkeys(("ShippingStreet", "ShippingCity", "ShippingCountry"), "x")
    source_df = bronze_rows(spark, ACCOUNTS, [{"AnnualRevenue": "1e9", **address}])
    source_df = source_df.drop(
        "NumberOfEmployees", "ShippingState", "LastActivityDate"
    ).withColumn("Extra", lit(1))
    silver_df = SILVER_ACCOUNTS.transform(
        source_df.withColumn("CreatedDate", lit("2024-01-30T18:00:00Z")), EXTRACTED_AT
    )
    assert (
        silver_df.dtypes == list(SILVER_ACCOUNTS.schema.items())
        and len(silver_df.columns) == 55
    )
    columns = (
        "AnnualRevenue",
        "account_tier",
        "has_complete_shipping_address",
        "days_since_creation",
    )
    assert silver_df.select(*columns, "days_since_last_activity").collect() == [
        (1e9, "Small", False, 1, None)
    ]
    with pytest.raises(DateTimeException):
        SILVER_ACCOUNTS.transform(
            source_df.withColumn("CreatedDate", lit("soon"))
        ).collect()


def test_failed_dataset_does_not_block_other_datasets(spark, warehouse, landing):
    for table, rows in {
        ACCOUNTS: [{"Id": ""}],
        INVENTORY: [{}],
        PRODUCTS: [{}],
    }.items():
        bronze_rows(spark, table, rows).write.saveAsTable(
            f"{warehouse.database}.{table}"
        )
    bronze = CatalogBronze(spark, warehouse.database)
    outcomes = update_datasets(landing, bronze, warehouse, {"products": "catalog"})
    assert [
        (outcome.dataset, outcome.status, outcome.table.read().count())
        for outcome in outcomes
    ] == [
        ("transactions", "completed", 0),
        ("accounts", "failed", 0),
        ("inventory", "completed", 1),
        ("products", "completed", 1),
    ]
    assert spark.table(f"{warehouse.database}.catalog").count() == 1
