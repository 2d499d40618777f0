"""Tests for exact deduplication across batches. All texts are synthetic."""

from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from shelfline.folders import Folder
from shelfline.llm.digest_index import DigestIndex
from shelfline.llm.jobs import exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    fold_case,
    table_rows,
)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "an index"))


def collect_verdicts(index, rows, batch_id, commits=1) -> list:
    result = index.add(documents(index.spark, rows), batch_id, commits)
    return sorted(
        result.select("key.doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_matches_python_reference_on_extract(spark, extract):
    texts = table_rows(extract, "documents", "doc_id", "text")
    rows = [(i, sha256(fold_case(text).encode()).hexdigest()) for i, text in texts]
    keep_ids = {digest: i for i, digest in sorted(rows)}
    group_sizes = Counter(digest for _, digest in rows)
    expected = [
        (i, keep_ids[digest], group_sizes[digest], i == keep_ids[digest], digest)
        for i, digest in sorted(rows)
    ]
    assert sorted(exact_duplicates(spark, extract).collect()) == expected


def test_ignores_only_ascii_case_and_treats_null_as_empty(folder):
    rows = enumerate(["Tea", "tEA", "tea ", "Été", "été", None, ""])
    assert [
        row.keep_id
        for row in collect_verdicts(DigestIndex(folder), rows, "first", commits=3)
    ] == [1, 1, 2, 3, 4, 6, 6]


def test_deduplicates_across_batches_and_replay_is_idempotent(spark, folder):
    first_verdicts = collect_verdicts(
        DigestIndex(folder, buckets=3), [(1, "a"), (2, "a")], "monday"
    )
    assert first_verdicts == [(1, 2, 2, False), (2, 2, 2, True)]
    for _ in range(2):
        second_verdicts = collect_verdicts(
            DigestIndex(folder), [(2, "a"), (7, "A"), (8, "b")], "tuesday"
        )
        assert second_verdicts == [(2, 2, 2, False), (7, 2, 2, False), (8, 8, 1, True)]
    assert spark.read.parquet(f"{folder}/digests").count() == 2


def test_compaction_writes_one_file_per_bucket_and_preserves_digests(
    spark, folder, tmp_path
):
    index = DigestIndex(folder, buckets=2)
    target = Folder(spark, str(tmp_path / "compact"))
    collect_verdicts(index, [(n, f"text {n}") for n in range(60)], "first", commits=3)
    compacted_index = index.compacted(target, buckets=3)
    assert [
        (location / "digests").count("*.parquet") for location in (folder, target)
    ] == [6, 3]
    verdicts = collect_verdicts(
        compacted_index, [(100 + n, f"text {n}") for n in range(61)], "second"
    )
    assert [row.keep_id for row in verdicts] == [*range(60), 160]
    with pytest.raises(FileExistsError):
        index.compacted(target)


def test_retry_recovers_from_failure_between_commits(folder):
    rows = [(n, f"text {n % 3}" if n else "alone") for n in range(8)]
    original_insert = DataFrameWriter.insertInto

    def insert_and_fail(writer, table):
        original_insert(writer, table)
        raise InterruptedError

    with patch.object(DataFrameWriter, "insertInto", insert_and_fail), pytest.raises(
        InterruptedError
    ):
        collect_verdicts(DigestIndex(folder), rows, "all", commits=2)
    assert [
        row.doc_id
        for row in collect_verdicts(DigestIndex(folder), rows, "all", commits=2)
        if row.kept
    ] == [0, 5, 6, 7]


def test_deduplicates_edge_case_rows_and_preserves_schema(spark, folder):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = DigestIndex(folder).new_documents(docs, "odd", commits=2)
    max_id_by_text = {
        fold_case(text): i
        for i, text in sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0)
    }
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(
        (fold_case(row.text), row.doc_id) for row in deduplicated.collect()
    ) == Counter(max_id_by_text.items())


def test_empty_batch_returns_no_new_documents(spark, folder):
    assert (
        DigestIndex(folder)
        .new_documents(documents(spark, []), "none", commits=2)
        .count()
        == 0
    )


def test_bucketed_join_does_not_shuffle_index(spark, folder):
    index = DigestIndex(folder, buckets=5)
    collect_verdicts(index, [(1, "a")], "first")
    with index.table() as table:
        plan = get_executed_plan(
            index.merge(
                spark.range(9).selectExpr("binary(string(id)) AS digest"),
                table,
                "left_anti",
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_heavily_duplicated_text_triggers_skew_join(spark, folder, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    assert "skew=true" in get_executed_plan(DigestIndex(folder).add(docs, "hot"))
