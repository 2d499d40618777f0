"""Tests that the models beat their baselines on held-out data without data leakage."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from shelfline.functions.dates import utc
from shelfline.models import recommendations, stockouts
from shelfline.models.anomalies import transaction_anomaly_scores
from shelfline.models.categories import predict_product_category, suggest_categories
from shelfline.models.demand import forecast_demand, forecast_store_demand
from shelfline.models.segments import RFM_FEATURES, segment_accounts, with_segments
from shelfline.plans.entities import deduplicate_readings, get_timestamped_readings
from shelfline.sources.bronze import INVENTORY, PRODUCTS, TRANSACTIONS, Bronze
from tests.compare import run_query
from tests.made_up import bronze_rows, write_tables


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_forecast_beats_mean_baseline(spark, extract):
    result = to_pandas(forecast_store_demand(spark, extract))
    mse = (
        result[["forecast_units", "baseline_units"]]
        .sub(result["actual_units"], axis=0)
        .pow(2)
        .mean()
    )
    assert mse["forecast_units"] < mse["baseline_units"]
    query = """SELECT store_id, 28, sum(if(day BETWEEN '2023-12-04' AND '2023-12-31', quantity, 0))::BIGINT,
            sum(if(day BETWEEN '2023-11-06' AND '2023-12-03', quantity, 0))::BIGINT
        FROM (SELECT *, transaction_ts::DATE AS day FROM sales WHERE quantity > 0 AND store_id IS NOT NULL)
        GROUP BY 1 HAVING bool_or(day BETWEEN '2023-01-01' AND '2023-12-03') ORDER BY 1"""
    aggregations = {
        "forecast_date": "nunique",
        "actual_units": "sum",
        "baseline_units": "sum",
    }
    store_totals = result.groupby("store_id").agg(aggregations)
    assert list(store_totals.round(6).itertuples(name=None)) == run_query(
        query, extract
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    days = [utc("2023-01-02") + timedelta(offset) for offset in range(35)]
    rows = [
        {
            "store_id": "S",
            "transaction_ts": day,
            "quantity": day.isoweekday() if offset < 28 else 1_000,
        }
        for offset, day in enumerate(days)
    ]
    result = forecast_demand(
        bronze_rows(spark, TRANSACTIONS, rows),
        date(2023, 1, 2),
        date(2023, 1, 29),
        horizon=7,
    )
    assert [row.forecast_units for row in sorted(result.collect())] == pytest.approx(
        [1, 2, 3, 4, 5, 6, 7]
    )


def test_stockout_auc_beats_stock_level_baseline(spark, extract):
    result = to_pandas(
        stockouts.predict_stockouts(spark, extract).orderBy(
            "store_id", "product_id", "reading_at"
        )
    )
    query = """SELECT lead(q) OVER (PARTITION BY store_id, product_id ORDER BY last_stock_update) = 0 AS ran_out, q
        FROM series QUALIFY ran_out IS NOT NULL AND last_stock_update >= '2023-11-01'
        ORDER BY store_id, product_id, last_stock_update"""
    expected_labels, result["quantity"] = zip(*run_query(query, extract), strict=True)
    assert (
        tuple(result["ran_out"]) == expected_labels
        and result["probability"].between(0, 1).all()
    )
    labels = result["ran_out"]
    assert area_under_roc(labels, result["probability"]) > area_under_roc(
        labels, -result["quantity"]
    )


def test_stockout_probabilities_ignore_future_readings(spark, extract):
    readings = deduplicate_readings(
        get_timestamped_readings(Bronze(spark, extract).read(INVENTORY))
    )
    zeroed = readings.withColumn(
        "stock_quantity",
        expr("IF(last_stock_update < '2023-12-01', stock_quantity, 0)"),
    )
    november_predictions = [
        sorted(
            stockouts.stockout_probabilities(df, utc("2023-11-01"))
            .where("reading_at < '2023-12-01'")
            .collect()
        )
        for df in (readings, zeroed)
    ]
    original, altered = (
        [row.probability for row in rows] for rows in november_predictions
    )
    assert original and original == pytest.approx(altered, rel=1e-9)


@pytest.mark.parametrize(
    ("source", "accuracy"), [("extract", 0.65), ("large_extract", 0.85)]
)
def test_category_predictions_meet_held_out_accuracy_threshold(
    spark, request, source, accuracy
):
    result = to_pandas(predict_product_category(spark, request.getfixturevalue(source)))
    held_out = result[result["data_split"] == "test"]
    assert (
        held_out["predicted_category"] == held_out["known_category"]
    ).mean() >= accuracy
    assert set(result["predicted_category"]) <= set(
        result[result["data_split"] == "train"]["known_category"]
    )


def test_category_predictions_use_only_training_labels(spark):
    products = [
        ("P1", "green tea", " drinks"),
        ("P2", "black tea", "Drinks"),
        ("P3", "red sock", "clothes"),
    ]
    products += [
        ("P4", "\tBLUE SOCK ", " "),
        ("P5", "white tea", "secret"),
        ("P6", "", None),
    ]
    rows = [
        dict(zip(("product_id", "product_name", "category"), product, strict=True))
        for product in products
    ]
    assert sorted(suggest_categories(bronze_rows(spark, PRODUCTS, rows)).collect())[
        3:
    ] == [
        ("P4", "unlabelled", None, "CLOTHES"),
        ("P5", "test", "SECRET", "DRINKS"),
        ("P6", "unlabelled", None, "DRINKS"),
    ]


def test_segments_have_low_inertia_and_are_deterministic(spark, extract):
    segmented_df = segment_accounts(spark, extract)
    query = """SELECT account_id, DATE '2024-01-01' - max(transaction_ts)::DATE, count(*), sum(amount_cents)::BIGINT
        FROM sales WHERE account_id IS NOT NULL AND amount_cents > 0 AND year(transaction_ts) = 2023 GROUP BY 1"""
    rows = sorted(segmented_df.collect())
    assert [row[:4] for row in rows] == sorted(run_query(query, extract))
    assert (
        sorted(with_segments(segmented_df.drop("segment").repartition(5)).collect())
        == rows
    )

    result = to_pandas(segmented_df)
    features = np.log(result[list(RFM_FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        (features - features.groupby(result["segment"]).transform("mean"))
        .pow(2)
        .to_numpy()
        .sum()
    )
    assert set(result["segment"]) == set(range(5)) and inertia <= 0.35 * features.size


def test_identical_accounts_share_one_segment(spark):
    profiles_df = spark.range(3).select(
        "id", *(lit(1).alias(name) for name in RFM_FEATURES)
    )
    assert [row.segment for row in with_segments(profiles_df).collect()] == [0, 0, 0]


def test_recommendations_beat_popularity_baseline(spark, extract):
    query = """SELECT account_id, list(product_id) FILTER (transaction_ts < '2023-11-01') AS past,
            list(product_id) FILTER (transaction_ts >= '2023-11-01')
        FROM sales WHERE quantity > 0 AND account_id || product_id IS NOT NULL GROUP BY 1 HAVING len(past) > 0"""
    purchases = {
        account: (set(train), set(test or []))
        for account, train, test in run_query(query, extract)
    }
    products = {product for train, _ in purchases.values() for product in train}
    best_sellers = sorted(
        products, key=lambda p: (-sum(p in train for train, _ in purchases.values()), p)
    )
    baseline_hits = sum(
        len(test.intersection([p for p in best_sellers if p not in train][:10]))
        for train, test in purchases.values()
    )

    rows = recommendations.recommend_products(spark, extract).collect()
    assert sorted(row[:2] for row in rows) == [
        (account, rank) for account in sorted(purchases) for rank in range(1, 11)
    ]
    assert len({(row.account_id, row.product_id) for row in rows}) == len(rows)
    for account, _, product, bought_later in rows:
        train, test = purchases[account]
        assert (
            product in products
            and product not in train
            and bought_later == (product in test)
        )
    assert sum(row.bought_later for row in rows) > baseline_hits


def test_recommends_remaining_products_when_account_bought_nearly_all(
    spark, thin_slices
):
    purchases = [("big", f"P{i:02d}") for i in range(58)] + [
        ("small", "P58"),
        ("other", "P59"),
    ]
    rows = [
        {"account_id": a, "product_id": p, "transaction_ts": utc("2023-01-01")}
        for a, p in purchases
    ]
    result = to_pandas(
        recommendations.backtest(
            bronze_rows(spark, TRANSACTIONS, rows), utc("2023-02-01")
        )
    )
    assert sorted(result[result["account_id"] == "big"]["product_id"]) == ["P58", "P59"]
    assert (result["account_id"] == "small").sum() == 10


def test_association_rules_use_full_baskets_regardless_of_product_ids(spark):
    for names in ("012345", "530142"):
        rows = [
            (f"A{n}", f"P{name}", utc("2023-01-01"))
            for n in range(50)
            for name in names[: 6 if n % 5 else 2]
        ]
        purchases_df = spark.createDataFrame(
            rows, "account_id string, product_id string, transaction_ts timestamp"
        )
        rules = recommendations.association_rules(purchases_df).collect()
        actual = {
            (names.index(lhs[1]), names.index(rhs[1])): float(confidence)
            for lhs, rhs, confidence in rules
        }
        # The first two products appear in all 50 baskets, and the others in 40.
        counts = [50, 50, 40, 40, 40, 40]
        expected = {
            (a, b): min(counts[a], counts[b]) / (counts[a] + 10)
            for a in range(6)
            for b in range(6)
            if a != b
        }
        assert actual == pytest.approx(expected)


def test_unlisted_products_flag_small_sample_outliers_and_leave_single_sale_unscored(
    spark, tmp_path
):
    rows = [
        {
            "transaction_id": f"{num_sales}-{n}",
            "product_id": f"P{num_sales}",
            "amount_cents": 500 if n else 500_000,
        }
        for num_sales in (1, 3, 7, 8)
        for n in range(num_sales)
    ]
    scored = transaction_anomaly_scores(
        spark, write_tables(tmp_path, {TRANSACTIONS: rows})
    ).collect()
    assert {row.transaction_id for row in scored if row.is_anomaly} == {
        "3-0",
        "7-0",
        "8-0",
    }
    assert [row.transaction_id for row in scored if row.amount_score is None] == ["1-0"]


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    def make_sale(transaction_id, product="P", quantity=2, discount=0.0, factor=1.0):
        return {
            "transaction_id": transaction_id,
            "product_id": product,
            "store_id": "S",
            "quantity": quantity,
            "discount_pct": discount,
            "amount_cents": round(500 * quantity * (1 - discount / 100) * factor),
            "transaction_ts": utc("2023-06-01"),
        }

    normal = [
        make_sale(f"{p}{n}", p, 1 + n % 4, 10.0 * (n % 3))
        for p in ("P", "unlisted")
        for n in range(40)
    ]
    normal += [
        make_sale("return", quantity=-1),
        {"transaction_id": "all null", "quantity": None},
    ]
    anomalies = [
        make_sale("tenfold", factor=10),
        make_sale("tenth", "unlisted", factor=0.1),
        make_sale("sign", factor=-1),
    ]
    anomalies += [
        make_sale("pallet", quantity=500),
        make_sale("giveaway", discount=99.0),
    ]
    tables = write_tables(
        tmp_path,
        {TRANSACTIONS: normal + anomalies, PRODUCTS: [{"unit_price": Decimal(5)}]},
    )
    rows = transaction_anomaly_scores(spark, tables).collect()
    assert len(rows) == len(normal + anomalies)
    assert {row.transaction_id: row.main_reason for row in rows if row.is_anomaly} == {
        **dict.fromkeys(("tenfold", "tenth", "sign"), "amount"),
        "pallet": "quantity",
        "giveaway": "discount",
    }


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (forecast_store_demand, "forecast_units"),
        (stockouts.predict_stockouts, "probability"),
        (segment_accounts, "segment"),
        (recommendations.recommend_products, "recommendation_rank"),
    ],
)
def test_edge_case_rows_produce_finite_results(spark, hostile_tables, job, column):
    values = [row[column] for row in job(spark, hostile_tables).collect()]
    assert values and all(math.isfinite(value) and value >= 0 for value in values)


def test_edge_case_sales_have_finite_scores_unless_features_are_missing(
    spark, hostile_tables
):
    rows = transaction_anomaly_scores(spark, hostile_tables).collect()
    assert any(row.anomaly_score for row in rows)
    for row in rows:
        if row.quantity is None and (
            row.discount_pct is None or math.isnan(row.discount_pct)
        ):
            assert row.anomaly_score is None and row.is_anomaly is False
        else:
            assert math.isfinite(row.anomaly_score) and row.anomaly_score >= 0
