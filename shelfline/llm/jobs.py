"""Jobs that run the corpus operators with production settings on a directory's ``documents`` and ``pages`` tables."""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, isnull, length, lit, sha2, size, zeroifnull

from shelfline.llm import bpe
from shelfline.llm.digest_index import DigestIndex
from shelfline.llm.main_text import extract_main_text, fit_block_classifier
from shelfline.llm.mixing import Mix, PackedSources
from shelfline.llm.passages import remove_repeated_passages
from shelfline.llm.quality import BASE_RULES, any_rule_failed, evaluate_rules
from shelfline.llm.shards import Shards, row_size
from shelfline.llm.simhash import find_near_duplicate_groups
from shelfline.llm.token_files import TokenFiles
from shelfline.llm.token_ids import tokenize
from shelfline.llm.urls import SiteRule, classify_urls
from shelfline.scratch import create_scratch_folder
from shelfline.session import configure
from shelfline.sources.bronze import Bronze

# Number of commits used to backfill a new digest index with the full corpus.
BACKFILL_COMMITS = 2
# Weights are assigned round-robin to sources sorted by name. The mix targets 1.5x the corpus word count.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to URL keywords."""
    return classify_urls(Bronze(spark, data_dir).read("pages"), SITE_RULES)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a block classifier fitted on the same pages."""
    pages = Bronze(spark, data_dir).read("pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_rules(_read_documents(spark, data_dir), report=metrics).select(
        "doc_id",
        *metrics,
        any_rule_failed(BASE_RULES).alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new digest index and report, for each document, which copy deduplication keeps."""
    docs = _read_documents(spark, data_dir)
    dedup_results = DigestIndex(create_scratch_folder(spark, "digests")).add(
        docs, "backfill", BACKFILL_COMMITS
    )
    return dedup_results.selectExpr(
        "key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "removed_words > 0 AS has_repeats",
        "removed_words",
        "array_distinct(passages.source_doc_id) AS source_doc_ids",
        "passages",
        "text",
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted source mix and report the number of words sampled from each document."""
    usage = build_training_mix(_read_documents(spark, data_dir, "source")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning checksums of the token ids and decoded bytes."""
    return tokenize_with_checksums(
        _read_documents(spark, data_dir), tokenizer_dir
    ).drop("ids")


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to Huffman-coded files, then read them back and compute checksums."""
    tokens = tokenize(
        _read_documents(spark, data_dir),
        _tokenizer_file(tokenizer_dir, TOKENIZER_FILE),
        END_ID,
    )
    files = TokenFiles(create_scratch_folder(spark, "tokens")).write(tokens)
    return files.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Rebalance the documents into shards of equal byte size and return each document's shard and slot."""
    input_shards = Shards.of_table(configure(spark), f"{data_dir}/documents.parquet")
    return (
        input_shards.reshard(n_shards, create_scratch_folder(spark, "shards"))
        .read()
        .select(
            "row.doc_id",
            row_size().alias("size"),
            zeroifnull(crc32("row.text")).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            # Only key-based sharding can derive from the row alone which shard it moves to when one is added.
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build the training mix from ``docs`` using the production source weights."""
    sources = PackedSources(docs)
    weights = dict(zip(sources.sizes, cycle(SOURCE_WEIGHTS)))
    return sources.mix(weights, MIX_SCALE * sum(sources.sizes.values()), MAX_EPOCHS)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the production vocabulary and return (doc_id, n_tokens, ids_sha256, decoded_sha256, ids)."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        _tokenizer_file(tokenizer_dir, RANK_FILE)
    )
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return (
        Bronze(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", *extra_columns)
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
