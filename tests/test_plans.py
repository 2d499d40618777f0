"""Query plan tests for performance at scale: predicate pushdown, column pruning, no Python UDFs and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from shelfline.folders import Folder
from shelfline.jobs import discover_jobs
from shelfline.models.categories import classify
from shelfline.models.recommendations import recommend
from shelfline.operators.graphs import connected_components
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.ordered import count_before, with_running_aggregates
from shelfline.operators.point_in_time import with_value_as_of
from shelfline.operators.versions import END, START
from shelfline.plans.accounts import SILVER_ACCOUNTS
from shelfline.plans.entities import get_latest_sales
from shelfline.plans.update import SILVER_DATASETS
from shelfline.quality.rule_reports import dry_run
from shelfline.scratch import create_scratch_folder, store
from shelfline.sinks.clustering import (
    MAX_IN_LIST_KEYS,
    repartition_by_key_range,
    build_key_pruning_filter,
)
from shelfline.sources.bronze import TRANSACTIONS, Bronze
from shelfline.streaming.enrich import join_dimensions
from shelfline.streaming.ingest import CsvIngest

PYTHON_STEP = "Python|InPandas|InArrow"
SHUFFLE = r"\bExchange"


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written_plans(explain, monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(explain(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("dataset", SILVER_DATASETS, ids=lambda dataset: dataset.name)
def test_silver_transform_has_no_python_udf_or_shuffle(
    spark, extract, explain, dataset
):
    plan = explain(dataset.transform(Bronze(spark, extract).read(dataset.source)))
    assert not re.search(f"{PYTHON_STEP}|{SHUFFLE}", plan)
    assert ("PushedFilters: [IsNull(__END_AT)]" in plan) == dataset.versioned


def test_rule_report_prunes_unused_columns(spark, extract, explain):
    plan = explain(dry_run(SILVER_ACCOUNTS, Bronze(spark, extract)))
    assert columns_read(plan) == {
        "Id",
        "Name",
        "IsDeleted",
        "OwnerId",
        "CreatedDate",
        "__END_AT",
    }


def test_sales_are_partially_aggregated_before_single_shuffle(spark, extract, explain):
    plan = explain(
        get_latest_sales(Bronze(spark, extract).read(TRANSACTIONS), "product_id")
    )
    assert columns_read(plan) == {
        "transaction_id",
        "account_id",
        "product_id",
        "ingestion_timestamp",
    }
    assert "partial_max" in plan and plan.count("hashpartitioning") == 1


def merge_versions(table, ids_df, version: int, key: str = "id") -> None:
    updates_df = ids_df.selectExpr(f"{key} AS key", f"{version} AS version")
    table.merge(updates_df, lambda df: get_latest_rows(df, ["key"], ["version"]))


def test_keyed_table_rewrite_shuffles_once(spark, warehouse, written_plans):
    table = warehouse.keyed_table("stock", ["key"])
    for version, id_range in enumerate([(0, 100_000), (97_000, 103_000), (0, 98_000)]):
        merge_versions(table, spark.range(*id_range), version)
    for plan in (written_plans[0], written_plans[-1]):
        assert (
            re.findall("(hash|range)partitioning", plan) == ["range"]
            and "Join" not in plan
        )
    assert dict(table.read().groupBy("version").count().collect()) == {
        1: 5_000,
        2: 98_000,
    }


def test_hot_key_is_pre_aggregated_before_keyed_table_rewrite(
    spark, warehouse, written_plans
):
    table = warehouse.keyed_table("stock", ["key"])
    for version in range(2):
        merge_versions(
            table, spark.range(100_000), version, key="if(id < 5000, NULL, id)"
        )
        assert re.findall("(hash|range)partitioning", written_plans[-1]) == [
            "hash",
            "range",
        ]
    assert table.read().groupBy("version").count().collect() == [(1, 95_001)]


def test_small_files_load_without_join_or_shuffle(
    tmp_path, landing, warehouse, written_plans
):
    (tmp_path / "landing" / "a.csv").write_text("id\n1")
    CsvIngest(landing, warehouse.table("bronze")).run()
    [plan] = written_plans
    assert not re.search(f"{PYTHON_STEP}|{SHUFFLE}|Join", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sales_against_list_price",
        "stock_transfer_plan",
        "products_bought_together",
        "similar_account_names",
        "stream_sales_after_stockout",
        "predict_product_category",
        "recommend_products",
    ],
)
def test_pairwise_jobs_use_only_equi_joins(
    spark, hostile_tables, explain, written_plans, name
):
    result = discover_jobs()[name](spark, hostile_tables)
    for plan in [*written_plans, explain(result)]:
        assert not re.search(f"{PYTHON_STEP}|CartesianProduct|NestedLoop", plan)


def test_running_count_spreads_hot_key_across_partitions(spark, setting, thin_slices):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key", "id")
    assert (
        largest_task_share(
            with_running_aggregates(df, ["key"], ["id"], before=count_before())
        )
        < 0.2
    )


def test_clustering_spreads_duplicate_rows_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 30_000, 1, 30).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert largest_task_share(repartition_by_key_range(df, ["key"])) < 0.2


@pytest.mark.parametrize(
    ("keys", "pushed"),
    [(3, r"In\(id, \[7,8,9\]"), (MAX_IN_LIST_KEYS + 1, r"GreaterThanOrEqual\(id,")],
)
def test_key_pruning_filter_is_pushed_down(spark, explain, keys, pushed):
    keys_df = spark.range(7, 7 + keys)
    filtered_df = store(spark.range(9_000)).where(
        build_key_pruning_filter(keys_df, "id")
    )
    assert sorted(filtered_df.collect()) == keys_df.collect()
    assert re.search(f"PushedFilters: .*{pushed}", explain(filtered_df))


def test_running_aggregates_skip_materialization_for_small_groups(spark, written_plans):
    df = spark.range(30_000).selectExpr("id % 100 AS key", "id")
    assert (
        with_running_aggregates(df, ["key"], ["id"], before=count_before()).count()
        == 30_000
        and not written_plans
    )


def test_connected_components_cleans_up_intermediate_results(spark):
    scratch = Folder(
        spark, create_scratch_folder(spark, "trial").uri.rpartition("/")[0]
    )
    initial_count = scratch.count("*")
    components_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        scratch.count("*") == initial_count + 1
        and components_df.where("component = 0").count() == 41
    )


@pytest.fixture
def large_table_joins(setting) -> None:
    """Configure Spark to use large-table join strategies on a few thousand rows."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")


@pytest.fixture(params=["NULL", "'7'"], ids=["walk-ins", "one account"])
def skewed_lines(request, spark, large_table_joins):
    """Return skewed sales where a third of the rows share one account ID, which may be null."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "md5(string(id)) AS transaction_id",
        "string(id) AS product_id",
        f"IF(id % 3 = 0, {request.param}, string(id)) AS account_id",
        "timestamp_seconds(id) AS transaction_ts",
    )


def test_enrichment_spreads_hot_account_across_partitions(spark, skewed_lines):
    dimensions = [
        spark.range(99).selectExpr(f"string(id) AS {dim}_id", f"id AS {dim}")
        for dim in ("product", "account")
    ]
    assert (
        largest_task_share(join_dimensions(skewed_lines, *map(store, dimensions))) < 0.2
    )


def test_as_of_lookup_spreads_hot_account_across_partitions(spark, skewed_lines):
    validity_exprs = (f"timestamp_seconds(id) AS {START}", f"timestamp(NULL) AS {END}")
    versions_df = spark.range(99).selectExpr(
        "string(id) AS account_id", "id AS tier", *validity_exprs
    )
    result = with_value_as_of(
        skewed_lines, versions_df, "account_id", "transaction_ts", "tier", col("tier")
    )
    assert largest_task_share(result) < 0.2


def get_skew_join_keys(df) -> set[str]:
    """Execute ``df`` and return the first key of each join where AQE split a skewed partition."""
    df.collect()
    return set(
        re.findall(
            r"Join\(skew=true\) \[(\w+)",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def test_recommend_uses_skew_joins_for_best_seller_and_top_ranks(
    spark, large_table_joins, setting
):
    setting("spark.sql.shuffle.partitions", 32)
    purchases_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "md5(string(id)) AS account_id",
        "string(IF(id % 3 = 0, 0, id)) AS product_id",
        "id AS transaction_ts",
    )
    rules_df = spark.range(99).selectExpr(
        "string(id) AS bought", "string(id + 1) AS product_id", "0.5 AS confidence"
    )
    assert get_skew_join_keys(recommend(purchases_df, rules_df, count=2)) >= {
        "bought",
        "place",
    }


def test_classify_uses_skew_joins_for_frequent_token_and_label(
    spark, large_table_joins
):
    token_expr = "string(IF(id % 3 = 0, 0, id))"
    items_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "md5(string(id))", f"array({token_expr})", token_expr
    )
    assert get_skew_join_keys(classify(items_df.toDF("id", "tokens", "label"))) >= {
        "token",
        "label",
    }
