"""Test the CLI with synthetic tables and files."""

from datetime import date

import pytest

from shelfline.cli import main
from shelfline.sources.bronze import (
    ACCOUNTS,
    INVENTORY,
    PRODUCTS,
    TABLE_SETTING,
    TABLES,
)
from tests.made_up import bronze_rows, write_tables


@pytest.fixture(autouse=True)
def forget_chosen_tables(spark):
    yield
    for table in TABLES:
        spark.conf.unset(TABLE_SETTING + table)


def test_update_refresh_and_reprocess(spark, tmp_path, landing, warehouse, capsys):
    (tmp_path / "landing" / "a.csv").write_text("transaction_id,quantity\nT1,2\nT1,2\n")
    source_args = [
        "--bronze",
        write_tables(tmp_path / "bronze", {ACCOUNTS: [{"Id": None}], INVENTORY: [{}]}),
    ]
    target_args = [
        "--warehouse",
        str(warehouse.location),
        "--database",
        warehouse.database,
    ]
    landing_args = ["--landing", str(landing)]

    assert main(["update", *landing_args, *source_args, *target_args]) == 1
    assert "accounts: failed" in capsys.readouterr().out
    assert (
        main(
            [
                "refresh",
                "inventory",
                *source_args,
                *target_args,
                "--clock",
                "2030-01-01",
            ]
        )
        == 0
    )
    assert spark.sql(
        f"SELECT year(silver_processed_at) FROM {warehouse.database}.inventory"
    ).collect() == [(2030,)]
    assert main(["reprocess", "--keep-rows", *landing_args, *target_args]) == 0
    assert spark.table(f"{warehouse.database}.transactions").count() == 4
    assert main(["drop", "transactions", *target_args]) == 0
    assert not spark.catalog.tableExists(f"{warehouse.database}.transactions")
    capsys.readouterr()
    assert main(["superseded", *target_args]) == 0
    superseded_paths = [
        f"{warehouse.location}/{table}/v000001"
        for table in ("inventory", "products", "transactions")
    ]
    assert capsys.readouterr().out.split() == superseded_paths
    assert main(["preview", *landing_args]) == 0
    assert "quantity: int" in capsys.readouterr().out


def test_lists_and_runs_jobs(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "stores_needing_restock: " in capsys.readouterr().out
    data_dir = write_tables(tmp_path, {INVENTORY: [{}]})
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "stores_needing_restock",
                "--data",
                data_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).select("store_id", "positions").collect() == [
        ("S", 1)
    ]


def test_streams_and_reports_read_ingested_transactions(
    spark, tmp_path, landing, warehouse
):
    data_dir = write_tables(tmp_path / "bronze", {})
    database = warehouse.database
    target_args = ["--warehouse", str(warehouse.location), "--database", database]
    for index, amount in enumerate((500, 300)):
        content = f"transaction_id,store_id,amount_cents,transaction_ts\nT1,S1,{amount},2024-01-05 10:30:00"
        (tmp_path / "landing" / f"{index}.csv").write_text(content)
        assert (
            main(
                [
                    "update",
                    "--landing",
                    str(landing),
                    "--bronze",
                    data_dir,
                    *target_args,
                ]
            )
            == 0
        )
        assert (
            main(
                [
                    "stream",
                    "hourly_store_revenue",
                    "--bronze",
                    data_dir,
                    "--ingested",
                    *target_args,
                ]
            )
            == 0
        )
        assert spark.sql(
            f"SELECT revenue_cents FROM {database}.hourly_store_revenue"
        ).collect() == [(amount,)]
    assert (
        main(
            [
                "run",
                "duplicate_transactions_report",
                "--data",
                data_dir,
                "--ingested",
                *target_args,
            ]
        )
        == 0
    )
    report_df = spark.table(f"{database}.report_duplicate_transactions_report")
    assert report_df.select("copies", "variants").collect() == [(2, 2)]


def test_run_accepts_job_parameters_and_catalog_tables(spark, tmp_path, warehouse):
    table = f"{warehouse.database}.customers"
    output_dir = str(tmp_path / "result")
    accounts = [
        {"Id": "quiet", "LastActivityDate": date(2030, 1, 1)},
        {"LastActivityDate": date(2030, 1, 9)},
    ]
    bronze_rows(spark, ACCOUNTS, accounts).write.saveAsTable(table)
    source_args = [
        "--data",
        write_tables(tmp_path / "bronze", {}),
        "--table",
        f"{ACCOUNTS}={table}",
    ]
    job_args = ["--clock", "2030-01-10", "--quiet-days", "5"]
    assert (
        main(
            ["run", "dormant_accounts", *source_args, *job_args, "--output", output_dir]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).select(
        "account_id", "days_since_last_activity"
    ).collect() == [("quiet", 9)]


def test_fail_rule_violation_returns_nonzero_exit_code(spark, tmp_path):
    data_dir = write_tables(tmp_path, {PRODUCTS: [{"product_id": None}]})
    assert main(["run", "silver_product_catalog", "--data", data_dir]) == 1


def test_backlog_is_processed_in_bounded_batches(spark, warehouse):
    for _ in range(3):
        bronze_rows(spark, INVENTORY, [{}]).write.saveAsTable(
            f"{warehouse.database}.{INVENTORY}", mode="append"
        )
    target_args = [
        "--warehouse",
        str(warehouse.location),
        "--database",
        warehouse.database,
    ]
    source_args = [
        "--bronze-database",
        warehouse.database,
        "--max-bytes-per-batch",
        "1",
    ]
    assert main(["refresh", "inventory", *source_args, *target_args]) == 0
    assert (
        len(warehouse.table("inventory").batches())
        == warehouse.table("inventory").read().count()
        == 3
    )
