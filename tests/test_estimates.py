"""Test that sketches, samples and the similarity search stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import rand

from shelfline.matching.duplicates import similar_account_names
from shelfline.quality.load_audits import approx_transaction_audit
from shelfline.reports.stock import (
    approx_stock_health_quantiles,
    inventory_review_sample,
    sample_for_review,
)
from shelfline.streaming.frequent_products import (
    FrequentProducts,
    approx_frequent_products,
)
from tests.compare import run_query
from tests.crashes import crash_after


@pytest.fixture(params=["large_extract", "hostile_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_tolerance(spark, tables):
    query = """SELECT month, count(*), count(DISTINCT transaction_id), count(DISTINCT account_id)
        FROM (SELECT *, month_of(ingestion_timestamp) AS month FROM bronze_transactions) GROUP BY ROLLUP (month)"""
    exact = {month: counts for month, *counts in run_query(query, tables)}
    rows = approx_transaction_audit(spark, tables).collect()
    assert len(rows) == len(exact)
    for row in rows:
        record_count, *distinct_counts = exact[row.ingestion_month]
        assert row.total_records == record_count
        assert [row.approx_transactions, row.approx_accounts] == pytest.approx(
            distinct_counts, rel=0.05
        )


def test_stock_health_quantiles_within_rank_error(spark, tables):
    exact = dict(
        run_query(
            "SELECT store_id, list(100 * q / r) FROM readings WHERE r > 0 GROUP BY ALL",
            tables,
        )
    )
    rows = approx_stock_health_quantiles(spark, tables).collect()
    assert len(rows) == len(exact)
    for store, reading_count, *estimates in rows:
        assert reading_count == len(exact[store])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (
                sum(health < estimate for health in exact[store])
                <= (quantile + 0.01) * reading_count
            )
            assert (
                sum(health <= estimate for health in exact[store])
                >= (quantile - 0.01) * reading_count
            )


def test_frequent_product_counts_within_error_bound(spark, tables):
    exact = dict(
        run_query(
            "SELECT product_id, count(*) FROM lines WHERE product_id IS NOT NULL GROUP BY ALL",
            tables,
        )
    )
    exact_total = sum(exact.values())
    rows = approx_frequent_products(spark, tables).collect()
    assert {product for product in exact if exact[product] >= 0.002 * exact_total} <= {
        row[0] for row in rows
    }
    for product, estimate, total_records in rows:
        assert total_records == exact_total
        assert exact[product] >= 0.001 * exact_total >= abs(estimate - exact[product])


def test_sketch_stays_bounded_and_finds_heavy_hitter_across_batches(spark, warehouse):
    source = warehouse.table("lines")
    job = FrequentProducts(warehouse, counters=9)
    for batch in range(3):
        product = f"CASE WHEN id < 25 THEN 'steady' WHEN id < 55 THEN 'burst{batch}' ELSE '{batch}-' || id END"
        source.append(spark.range(100).selectExpr(f"{product} AS product_id"))
        with crash_after(1):
            job.run(source.read_stream())
        job.run(source.read_stream())
        assert job.table.read().count() <= 10
    [(product, estimate, total_records)] = job.read(one_in=7).collect()
    assert (product, total_records) == ("steady", 300) and 75 - 30 <= estimate <= 75


def test_review_sample_draws_up_to_five_per_stratum(spark, tables):
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for row in run_query(
        "SELECT store_id, stock_status, product_id, stock_quantity FROM positions",
        tables,
    ):
        strata[row[:2]].add(row[2:])
    for row in sorted(inventory_review_sample(spark, tables).collect()):
        assert row[3:5] in strata[row[:2]] and row[3:5] not in sampled[row[:2]]
        sampled[row[:2]].append(row[3:5])
        assert (row.draw_number, row.stratum_size) == (
            len(sampled[row[:2]]),
            len(strata[row[:2]]),
        )
    assert all(
        len(sampled[stratum]) == min(5, len(members))
        for stratum, members in strata.items()
    )


def test_review_sample_is_uniform_and_deterministic(spark):
    stock_df = spark.range(40_000).selectExpr(
        "string(id div 20) AS store_id",
        "string(id % 20) AS product_id",
        "0 AS stock_quantity",
        "1 AS reorder_level",
    )
    sample = sorted(sample_for_review(stock_df).collect())
    product_counts = Counter(row.product_id for row in sample)
    assert len(product_counts) == 20 and all(
        abs(count - 500) < 80 for count in product_counts.values()
    )
    assert sorted(sample_for_review(stock_df.orderBy(rand(1))).collect()) == sample
    assert sorted(sample_for_review(stock_df, seed=1).collect()) != sample


@pytest.mark.parametrize("source", ["extract", "hostile_tables"])
def test_similar_names_against_brute_force_jaccard(spark, request, source):
    tables = request.getfixturevalue(source)
    trigrams = {}
    for account_id, name in sorted(run_query("SELECT Id, Name FROM accounts", tables)):
        normalized = "".join(
            char for char in name.lower() if char.isalpha() or char.isdecimal()
        )
        trigrams[account_id] = {
            normalized[start : start + 3] for start in range(len(normalized) - 2)
        }
    scored = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
        if trigrams[a]
    )
    expected = {pair for pair in scored if pair[2] >= 0.7}

    actual = set(map(tuple, similar_account_names(spark, tables).collect()))
    assert {pair for pair in expected if pair[2] == 1} <= actual <= expected
    assert len(expected - actual) <= math.ceil(0.1 * len(expected))
