"""Test reports on small synthetic inputs against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfline.functions.dates import utc
from shelfline.jobs import discover_jobs
from shelfline.operators.versions import END, START
from shelfline.sources.bronze import (
    ACCOUNTS,
    INVENTORY,
    PRODUCTS,
    TRANSACTIONS,
    UPLOADS,
)
from tests.made_up import write_tables


def day_of_2024(day: int):
    """Return midnight UTC on the given 1-based day of 2024."""
    return utc("2024-01-01") + timedelta(day - 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def sold(columns: str, *rows: tuple) -> dict:
    return {
        TRANSACTIONS: [
            {"transaction_id": f"T{n}"} | row
            for n, row in enumerate(table(columns, *rows))
        ]
    }


@pytest.fixture
def result_of(spark, tmp_path):
    def run(job_name: str, tables: dict, **parameters) -> set[tuple]:
        rows = (
            discover_jobs()[job_name](
                spark, write_tables(tmp_path, tables), **parameters
            )
            .toArrow()
            .to_pylist()
        )
        distinct_rows = {tuple(row.values()) for row in rows}
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run


def test_transfer_plan_matches_largest_surplus_to_largest_shortfall(result_of):
    # Surpluses of 10 and 4 are allocated to shortfalls of 8, 5 and 3.
    stock = [
        ("A", 13, 1),
        ("B", 10, 2),
        ("X", 0, 8),
        ("Y", 1, 6),
        ("Z", 2, 5),
        ("fine", 5, 2),
    ]
    transfers = result_of(
        "stock_transfer_plan",
        {INVENTORY: table("store_id stock_quantity reorder_level", *stock)},
    )
    assert transfers == {
        ("P", "A", "X", 8),
        ("P", "A", "Y", 2),
        ("P", "B", "Y", 3),
        ("P", "B", "Z", 1),
    }


def test_abc_class_thresholds_are_80_and_95_percent(result_of):
    rows = [
        ("a", 70),
        ("a", -20),
        ("b", 30),
        ("c", 10),
        ("e", 5),
        ("d", 5),
        ("refunded", -9),
        (None, 99),
    ]
    assert result_of("product_abc_classes", sold("product_id amount_cents", *rows)) == {
        ("a", 50, 1, 0.5, "A"),
        ("b", 30, 2, 0.8, "A"),
        ("c", 10, 3, 0.9, "B"),
        ("d", 5, 4, 0.95, "B"),
        ("e", 5, 5, 1.0, "C"),
    }


def test_rolling_revenue_window_spans_seven_calendar_days(result_of):
    rows = [("S", "A", 2, 100, day_of_2024(1)), ("S ", "A", -1, -30, day_of_2024(1))]
    rows += [("S", None, 1, 5, day_of_2024(7)), ("S", "B", None, 1, day_of_2024(8))]
    tables = sold(
        "store_id account_id quantity amount_cents transaction_ts",
        *rows,
        ("S", "C", 1, 999, None),
    )
    assert result_of("daily_store_revenue", tables) == {
        ("S", date(2024, 1, 1), 2, 1, 1, 70, 30, 70),
        ("S", date(2024, 1, 7), 1, 0, 1, 5, 0, 75),
        ("S", date(2024, 1, 8), 1, 1, 0, 1, 0, 6),
    }


def test_cohort_retention_counts_only_purchases(result_of):
    rows = [
        ("A", 1, 10, day_of_2024(1)),
        ("B", 1, 20, day_of_2024(31)),
        ("C", 1, 7, day_of_2024(32)),
    ]
    rows += [("A", 1, 5, day_of_2024(61)), ("A", 1, None, day_of_2024(62))]
    tables = sold(
        "account_id quantity amount_cents transaction_ts",
        *rows,
        ("B", -1, -20, day_of_2024(40)),
    )
    assert result_of("account_cohort_retention", tables) == {
        (date(2024, 1, 1), 0, 2, 2, 1.0, 30),
        (date(2024, 1, 1), 2, 1, 2, 0.5, 5),
        (date(2024, 2, 1), 0, 1, 1, 1.0, 7),
    }


def test_gaps_and_overlaps_are_measured_against_all_earlier_versions(result_of):
    intervals = [(1, 10), (2, 3), (5, 6), (7, 7), (12, None), (12, None)]
    versions = [
        ("bad", day_of_2024(start), end and day_of_2024(end))
        for start, end in intervals
    ]
    versions += [("ok", day_of_2024(1), day_of_2024(2)), ("ok", day_of_2024(2), None)]
    violations = result_of(
        "version_history_check",
        {PRODUCTS: table(f"product_id {START} {END}", *versions)},
    )
    assert violations == {("products", "bad", 6, 2, 1, 1, 2)}


RESCUED_LINES = sold(
    "quantity _rescued_data source_file",
    (
        None,
        '{"quantity":"2.0","discount_pct":"12.5%","transaction_ts":"02/01/2024 00:00:00"}',
        "a",
    ),
    (7, '{"quantity":"30.0","amount_cents":"$3.00"}', "b"),
    (None, "no json", "b"),
    (None, None, "b"),
)


def test_repair_fills_nulls_without_overwriting_values(result_of):
    assert result_of("repair_rescued_values", RESCUED_LINES) == {
        ("T0", "a", 2, None, 12.5, day_of_2024(2), 3),
        ("T1", "b", 7, None, None, None, 0),
        ("T2", "b", None, None, None, None, 0),
    }


def test_rescued_values_are_grouped_by_pattern(result_of):
    assert result_of("rescued_value_shapes", RESCUED_LINES) == {
        ("quantity", "9.9", 2, 2, day_of_2024(1), day_of_2024(1), "2.0"),
        ("amount_cents", "$9.9", 1, 1, day_of_2024(1), day_of_2024(1), "$3.00"),
        ("discount_pct", "9.9%", 1, 1, day_of_2024(1), day_of_2024(1), "12.5%"),
        (
            "transaction_ts",
            "9/9/9 9:9:9",
            1,
            1,
            day_of_2024(1),
            day_of_2024(1),
            "02/01/2024 00:00:00",
        ),
    }


def test_reports_overwritten_and_duplicate_files(result_of):
    uploads = [
        (1, "a", "id\n1"),
        (2, "a", "id\n1\n2"),
        (3, "b", "id\n1\n2"),
        (4, "c", "id"),
        (5, "d", "id"),
    ]
    resent_files = result_of(
        "resent_landing_files",
        {UPLOADS: table("upload_id file_name content", *uploads)},
    )
    assert resent_files == {("a", 2, True, 1, 2, None), ("b", 1, False, 2, 2, "a")}


def test_reads_latest_uploads_with_inferred_schema(result_of):
    uploads = [
        (1, "a.csv", "n\nold"),
        (2, "a.csv", "n\n1"),
        (3, "b.csv", "N,day\n2.5,2024-01-02"),
    ]
    records = result_of(
        "read_landing_typed", {UPLOADS: table("upload_id file_name content", *uploads)}
    )
    assert records == {(1.0, None), (2.5, date(2024, 1, 2))}


def test_price_timeline_splits_overlaps_and_merges_adjacent_equal_prices(result_of):
    prices = [
        (5, day_of_2024(1), day_of_2024(10)),
        (4, day_of_2024(3), day_of_2024(5)),
        (5, day_of_2024(10), day_of_2024(12)),
        (5, day_of_2024(20), None),
    ]
    versions = table(
        f"unit_price {START} {END}",
        *((Decimal(price), *interval) for price, *interval in prices),
    )
    periods = result_of("product_price_timeline", {PRODUCTS: versions})
    assert periods == {
        ("P", day_of_2024(1), day_of_2024(3), 5),
        ("P", day_of_2024(3), day_of_2024(5), 4),
        ("P", day_of_2024(5), day_of_2024(12), 5),
        ("P", day_of_2024(20), None, 5),
    }


def test_every_return_has_matched_purchase_or_unmatched_reason(result_of):
    tables = sold(
        "account_id product_id store_id quantity amount_cents transaction_ts",
        ("A", "P", "S1", 1, 500, day_of_2024(2)),
        ("A", "P", "S1", 2, 200, day_of_2024(3)),
        ("A", "P", "S2", -1, -101, day_of_2024(8)),
        ("A", "P", "S1", -1, -100, day_of_2024(1)),
        (None, "P", "S1", -1, -100, day_of_2024(8)),
        ("A", " ", "S1", -1, -100, day_of_2024(8)),
        ("A", "P", "S1", -1, -100, None),
    )
    no_match = (None,) * 4
    assert result_of("match_returns_to_sales", tables) == {
        ("T2", "A", "P", day_of_2024(8), "T1", 5, True, True, None),
        ("T3", "A", "P", day_of_2024(1), *no_match, "no_purchase"),
        ("T4", None, "P", day_of_2024(8), *no_match, "no_account"),
        ("T5", "A", None, day_of_2024(8), *no_match, "no_product"),
        ("T6", "A", "P", None, *no_match, "no_time"),
    }


def test_detects_feed_gaps_in_any_year(result_of):
    # Thirty days of December with 6 transactions a day. One store has a ten-day gap; the other stops after twenty days.
    days = {"paused": [*range(336, 346), *range(356, 366)], "stopped": range(336, 356)}
    rows = [
        (store, day_of_2024(day), day_of_2024(day + 1))
        for store in days
        for day in days[store]
        for _ in range(6)
    ]
    rows[:2] = [
        ("paused", utc("1970-01-01"), day_of_2024(337)),
        ("paused", utc("2038-01-01"), day_of_2024(337)),
    ]
    tables = sold("store_id transaction_ts ingestion_timestamp", *rows)
    expected = {
        ("paused", date(2024, 12, 11), 10, 40.0, False),
        ("stopped", date(2024, 12, 21), 10, 40.0, True),
    }
    assert result_of("store_feed_gaps", tables) == expected
    gaps_at_cutoff = result_of("store_feed_gaps", tables, last_day=date(2024, 12, 20))
    assert gaps_at_cutoff == {("paused", date(2024, 12, 11), 10, 30.0, True)}


def test_resent_transaction_is_not_counted_as_late(result_of):
    transactions = [
        ("a", 1, 1, 2),
        ("a", 1, 1, 50),
        ("b", 20, 1, 3),
        ("c", 300, 1, 9),
        ("d", 4_000, 9, 2),
    ]
    rows = [
        (tx_id, "S", cents, day_of_2024(day), day_of_2024(load_day))
        for tx_id, cents, day, load_day in transactions
    ]
    tables = sold(
        "transaction_id store_id amount_cents transaction_ts ingestion_timestamp", *rows
    )
    assert result_of("store_load_delays", tables) == {
        ("S", 4, 0.5, 0.75, 0.75, 1.0, 320, 1)
    }


def test_case_change_is_counted_as_cosmetic(result_of):
    versions = [
        ("A", "firm", None, day_of_2024(1)),
        ("A", " FIRM", None, day_of_2024(2)),
        ("A", "other", "x", day_of_2024(3)),
    ]
    versions += [("B", "unchanged", "y", day_of_2024(9))]
    changes = result_of(
        "version_column_changes", {ACCOUNTS: table(f"Id Name Type {START}", *versions)}
    )
    assert changes == {
        ("accounts", "Name", 2, 1, 1, day_of_2024(3)),
        ("accounts", "Type", 1, 0, 1, day_of_2024(3)),
    }


def test_reconciliation_periods_include_start_and_exclude_end(result_of):
    readings = table(
        "stock_quantity last_stock_update",
        (10, day_of_2024(2)),
        (6, day_of_2024(4)),
        (5, day_of_2024(4)),
        (20, day_of_2024(6)),
    )
    sales = [
        ("S", "P", quantity, day_of_2024(day))
        for quantity, day in [(9, 1), (4, 2), (-1, 3), (2, 4), (9, 6)]
    ]
    tables = {INVENTORY: readings} | sold(
        "store_id product_id quantity transaction_ts", *sales
    )
    periods = result_of("reconcile_stock_with_sales", tables)
    assert periods == {
        ("S", "P", day_of_2024(2), day_of_2024(4), 10, 6, 2, 3, -1),
        ("S", "P", day_of_2024(4), day_of_2024(6), 6, 20, 1, 2, 16),
    }


def test_sales_mart_upserts_uploads_and_keeps_unknown_products(result_of):
    history = sold(
        "product_id amount_cents transaction_ts ingestion_timestamp",
        *[("P", 100, day_of_2024(5), day_of_2024(900))] * 2,
    )
    upload = (
        1,
        "a.csv",
        "transaction_id,product_id,account_id,amount_cents\nT1 ,unknown,A,7",
    )
    dimensions = {PRODUCTS: [{"category": " süß"}], ACCOUNTS: [{"Industry": "Retail "}]}
    uploads = {UPLOADS: table("upload_id file_name content", upload)}
    report = result_of("landing_to_sales_mart", history | dimensions | uploads)
    assert report == {
        (date(2024, 1, 1), None, "SÜSS", None, 1, 1, 100),
        (None, None, None, "Retail", 1, 0, 7),
    }
