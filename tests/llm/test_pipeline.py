"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfline.scratch import store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    words,
)

CLEAN = [(n, generate_text(100 + n, 300), ["a", "b", None][n % 3]) for n in range(60)]
INJECTED_ROWS = [
    (60, CLEAN[0][1].upper().replace(" ", "!! "), "a"),
    (61, CLEAN[1][1].replace("a", "A"), "b"),
    (62, CLEAN[2][1].replace(" ", "  "), None),
]


def stage_results(spark, rows) -> dict[str, list]:
    input_docs = docs = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = store(stage(spark, docs, ""))
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark):
    results = stage_results(spark, CLEAN + INJECTED_ROWS)
    ids = {name: sorted(row.doc_id for row in rows) for name, rows in results.items()}
    assert ids["quality_rules"] == [*range(60), 61, 62]
    assert ids["exact_dedup"] == [0, *range(2, 60), 61, 62]
    assert ids["near_dedup"] == [0, *range(2, 60), 61]
    mixed = results["mix_sources"]
    assert Counter(row.source for row in mixed for _ in words(row.text)) == {
        "a": 12_000,
        "b": 5_000,
        None: 10_000,
    }
    assert all(
        row.n_chars == len(row.text) and row.doc_id in ids["near_dedup"]
        for row in mixed
    )
    decoded_hashes = Counter(
        (row.doc_id, row.decoded_sha256) for row in results["encode_tokens"]
    )
    assert decoded_hashes == Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    assert store(stage(spark, documents(spark, EDGE_CASE_ROWS), "")).count() > 0


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.exact_dedup, corpus_pipeline.mix_sources]
)
def test_join_shuffles_documents_only_once(spark, setting, stage):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(stage(spark, store(documents(spark, CLEAN)), ""))
    assert len(re.findall(r"Exchange hashpartitioning\(key#\d+, \d+\)", plan)) == 2
    assert "hashpartitioning(cast(key" not in plan


@pytest.mark.parametrize("rows", [[], CLEAN[:1]], ids=["no rows", "one row"])
def test_pipeline_runs_on_input_directory(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 2 * len(rows)
