"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are written
as Parquet to the shared checkpoint folder, so losing an executor only reruns tasks of the current stage.
Every stage except the last preserves its input columns, including extra ones. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfline.llm.digest_index import DigestIndex
from shelfline.llm.jobs import (
    BACKFILL_COMMITS,
    tokenize_with_checksums,
    build_training_mix,
)
from shelfline.llm.quality import drop_rejected
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.scratch import create_scratch_folder, stores_only_its_result
from shelfline.session import configure
from shelfline.sources.bronze import Bronze


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    configure(spark)
    return drop_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ignores ASCII case and treats null as empty."""
    return DigestIndex(
        create_scratch_folder(configure(spark), "digests")
    ).new_documents(docs, "backfill", BACKFILL_COMMITS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts share one cluster."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight. Drops blank texts.

    Repeated documents keep their id. Partially sampled documents contain only the sampled passages.
    """
    configure(spark)
    mixed = build_training_mix(docs).documents()
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including repeats, with checksums of the ids and decoded text. Null text has no ids."""
    configure(spark)
    return tokenize_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = Bronze(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = stores_only_its_result(stage)(spark, docs, sf_dir)
    return docs
