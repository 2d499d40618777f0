"""Test matching and merging of duplicate accounts. All companies, phone numbers and websites are fictional."""

from collections import Counter

from shelfline.functions.dates import utc
from shelfline.matching.golden import (
    account_golden_id_map,
    account_golden_records,
    build_golden_records,
    match_accounts,
)
from shelfline.plans.entities import current_accounts
from shelfline.sources.bronze import ACCOUNTS
from tests.compare import run_query
from tests.made_up import bronze_rows


def test_merges_duplicates_without_false_matches(spark):
    old, new = ({"LastModifiedDate": utc(day)} for day in ("2023-01-01", "2023-06-01"))
    address = {
        "BillingStreet": "1 Mill Lane",
        "BillingCity": "norton",
        "BillingPostalCode": "q1",
    }
    city_only = {"BillingCity": "x"}
    rows = [
        {
            "Id": "A1",
            "Name": "Harbour Bakery Ltd",
            "Phone": "999 010 0001",
            "AnnualRevenue": "2e6",
            **address,
            **old,
        },
        {
            "Id": "A2",
            "Name": "harbor bakery",
            "Phone": "(999) 0100001",
            "Website": "bakery.example",
            **old,
        },
        {
            "Id": "A3",
            "Name": "HARBOUR BAKERY",
            "Phone": "n/a",
            "Website": "www.bakery.example/",
            **city_only,
            **new,
        },
        {"Id": "B1", "Name": "Harbour Bakery", "BillingCity": "Sutton"},
        {"Id": "C1", "Name": "Quick Tyres", "Phone": "999 010 0001", **address},
        *(
            {"Id": f"D{n:02d}", "Name": "Corner Shop", "BillingCity": "Weston"}
            for n in range(30)
        ),
        {"Id": "E1", "Name": "Corner Shop", "BillingCity": "Easton"},
    ]
    golden_df = build_golden_records(
        match_accounts(current_accounts(bronze_rows(spark, ACCOUNTS, rows)))
    )
    records = {row.golden_id: row for row in golden_df.collect()}
    cluster_sizes = {
        golden_id: record.source_accounts for golden_id, record in records.items()
    }
    assert cluster_sizes == {"A1": 3, "B1": 1, "C1": 1, "D00": 30, "E1": 1}
    bakery = records["A1"]
    assert (bakery.Name, bakery.Phone, bakery.account_tier) == (
        "Harbour Bakery",
        "(999) 0100001",
        "Medium",
    )
    assert (bakery.BillingStreet, bakery.BillingCity, bakery.BillingPostalCode) == (
        "1 Mill Lane",
        "Norton",
        "Q1",
    )


def test_merges_large_duplicate_clusters_and_ignores_placeholders(spark):
    companies = {
        "A": (21, {"Name": "Mill", "Phone": "999 010 0001", "Website": "mill.example"}),
        "B": (
            1_000,
            {"Name": "Forge", "Phone": "999 010 0002", "Website": "forge.example"},
        ),
        "C": (2, {"Name": "Kiln", "Phone": "123-456-7890", "Website": "n/a"}),
    }
    rows = [
        {"Id": f"{prefix}{n:03d}"} | fields
        for prefix, (count, fields) in companies.items()
        for n in range(count)
    ]
    matched_df = match_accounts(current_accounts(bronze_rows(spark, ACCOUNTS, rows)))
    golden_ids = {row["Id"]: row["Id"][0] + "000" for row in rows} | {"C001": "C001"}
    assert dict(matched_df.select("account_id", "golden_id").collect()) == golden_ids
    cluster_sizes = dict(
        build_golden_records(matched_df)
        .select("golden_id", "source_accounts")
        .collect()
    )
    assert cluster_sizes == Counter(golden_ids.values())


def test_every_account_maps_to_exactly_one_golden_record(
    spark, extract, hostile_tables
):
    for data_dir in (extract, hostile_tables):
        account_ids = {
            account_id
            for (account_id,) in run_query("SELECT Id FROM accounts", data_dir)
        }
        records = account_golden_records(spark, data_dir).collect()
        assert sum(record.source_accounts for record in records) == len(account_ids)
        assert (
            len({record.golden_id for record in records} & account_ids)
            == len(records)
            < len(account_ids)
        )
        id_map = account_golden_id_map(spark, data_dir).collect()
        cluster_sizes = Counter(row.golden_id for row in id_map)
        assert sorted(row.account_id for row in id_map) == sorted(account_ids)
        assert cluster_sizes == {
            record.golden_id: record.source_accounts for record in records
        }
        assert all(
            row.golden_id <= row.account_id
            and row.source_accounts == cluster_sizes[row.golden_id]
            for row in id_map
        )
