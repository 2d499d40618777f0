"""Tests for warehouse tables: atomic writes, idempotent replays, schema evolution and upserts."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.folders import Folder
from shelfline.operators.latest import get_latest_rows
from shelfline.scratch import create_scratch_folder, store
from shelfline.sinks.keyed import DELETED
from shelfline.sinks.warehouse import Warehouse
from shelfline.streaming.runner import process_available_batches


def collect_sorted_rows(table) -> list:
    return sorted(table.read().collect())


def make_failing_df(spark):
    return spark.range(0, 8, 1, 8).selectExpr(
        "IF(id = 7, raise_error('broken on purpose'), id) AS id"
    )


def test_append_skips_replayed_batch(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id, value in (("b-1", 1), ("b-11", 11), ("b-1", 1)):
        table.append(spark.range(value, value + 1), batch_id)
    assert collect_sorted_rows(table) == [(1,), (11,)]


def test_append_adds_new_columns_and_rejects_type_changes(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'x' AS `a b.c`", "id"))
    assert sorted(spark.table(table.name).collect()) == [(0, None), (1, "x")]
    with pytest.raises(ValueError, match="differ in type"):
        table.append(spark.sql("SELECT 'one' AS id"))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="broken on purpose"):
        getattr(table, write)(make_failing_df(spark))
    assert collect_sorted_rows(table) == [(0,), (1,)]


def test_previous_snapshot_is_readable_after_replace(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.sql("SELECT 'new' AS word"))
    assert (snapshot_df.collect(), collect_sorted_rows(table)) == ([(0,)], [("new",)])
    assert [folder.name for folder in table.superseded()] == ["v000001"]


def test_drop_removes_catalog_entry_data_and_checkpoint(spark, warehouse):
    table = warehouse.table("numbers")
    table.drop()
    table.append(spark.range(1), "first")
    checkpoint_name = table.progress().name
    table.drop()
    assert not spark.catalog.tableExists(table.name)
    table.append(spark.range(5, 6), "first")
    assert (
        collect_sorted_rows(table) == [(5,)]
        and table.progress().name != checkpoint_name
    )


def test_new_catalog_discovers_table_at_existing_location(spark, tmp_path):
    location = str(tmp_path / "a folder")
    Warehouse(spark, "first_session", location).table("numbers").append(spark.range(2))
    table = Warehouse(spark, "second_session", location).table(
        "numbers", "It's a comment"
    )
    assert collect_sorted_rows(table) == [(0,), (1,)]
    assert spark.catalog.getTable(table.name).description == "It's a comment"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "trial")
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in folder.uri


def test_batch_cleans_up_only_its_own_intermediate_results(spark, warehouse):
    source = warehouse.table("source")
    target = warehouse.table("joined")
    source.append(spark.range(3))
    lookup_df = store(spark.range(1, 9))
    scratch_files = []

    def join_batch(batch_df, batch_id):
        materialized_df = store(batch_df)
        scratch_files.extend(materialized_df.inputFiles())
        target.append(materialized_df.join(lookup_df, "id"), batch_id)

    process_available_batches(source.read_stream(), target.progress(), join_batch)
    assert collect_sorted_rows(target) == [(1,), (2,)] and lookup_df.count() == 8
    assert scratch_files and not any(
        Folder(spark, file).exists() for file in scratch_files
    )


def test_small_merges_do_not_rewrite_keyed_table(spark, warehouse):
    table = warehouse.keyed_table("stock", ["key"])

    def merge(df):
        table.merge(
            df, lambda changes_df: get_latest_rows(changes_df, ["key"], ["version"])
        )

    def make_changes(*rows):
        return spark.createDataFrame(rows, f"key long, version int, {DELETED} boolean")

    def assert_table_contents(expected_subset, expected_count):
        for df in (table.read(), spark.table(table.name)):
            assert set(df.filter("key IS NULL OR key < 3").collect()) == expected_subset
            assert df.count() == expected_count

    base_df = spark.range(50_000).select(
        col("id").alias("key"), lit(5).alias("version")
    )
    base_df = base_df.withColumn(DELETED, lit(False))
    merge(base_df)
    merge(make_changes((0, 6, False), (1, 6, True), (None, 1, False), (-1, 1, False)))
    merge(make_changes((0, 7, False), (1, 4, False), (2, 4, False), (None, 2, False)))
    assert (warehouse.location / "stock").names("v*") == ["v000001"]
    assert_table_contents({(None, 2), (-1, 1), (0, 7), (2, 5)}, 50_001)

    merge(base_df)
    merge(make_changes((1, 8, False)))
    assert (warehouse.location / "stock").names("v*") == ["v000001", "v000002"]
    assert_table_contents({(None, 2), (-1, 1), (0, 7), (1, 8), (2, 5)}, 50_002)


def test_rewrite_does_not_double_count_superseded_rows(spark, warehouse):
    table = warehouse.keyed_table("totals", ["key"])
    for batch_size in (100_000, 10, 5, 100_000):
        batch_df = spark.range(batch_size).selectExpr(
            "nullif(id, 0) AS key", "1L AS total"
        )
        table.merge(
            batch_df, lambda df: df.groupBy("key").agg(F.sum("total").alias("total"))
        )
    assert table.was_just_rewritten()
    assert dict(table.read().groupBy("total").count().collect()) == {
        4: 5,
        3: 5,
        2: 99_990,
    }


def test_small_batches_are_compacted_without_full_rewrite(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("shelfline.sinks.keyed.MAX_CHANGE_BATCHES", 3)
    table = warehouse.keyed_table("stock", ["id"])
    expected = dict.fromkeys(range(200), 0)
    table.upsert(spark.range(200).withColumn("value", lit(0)))
    for value in range(1, 8):
        table.upsert(
            spark.range(value % 5, value % 5 + 1).withColumn("value", lit(value))
        )
        expected[value % 5] = value
    assert (
        dict(table.read().collect())
        == dict(spark.table(table.name).collect())
        == expected
    )
    assert (warehouse.location / "stock").names("v*") == ["v000001"]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
