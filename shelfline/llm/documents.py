"""Definitions of text, word and document shared by all corpus operators.

Documents are rows with a ``doc_id`` (long) and a ``text``. Ids may be null or duplicated, so a row is identified by its
id together with a hash of its values. To avoid name collisions with extra input columns, operators either select
only the columns they read or pack the whole row into a struct.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text) with text as UTF-8 bytes. Null text becomes empty and invalid bytes become U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )


def words_of(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or inside lambdas."""
    # Aggregating an empty array passes the initial value straight to the finish function without copying it.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def document_key(docs: DataFrame) -> Column:
    """Build ``key``, a non-null struct of ``doc_id`` and a hash of all columns. Only duplicate rows share a key."""
    hash_inputs = [
        expr
        for col in map(column, docs.columns)
        for expr in (col.cast("string"), col.isNull())
    ]
    # Cast to the exact type the key has when read back, or a join with stored keys would add a cast and a shuffle.
    return (
        struct("doc_id", xxhash64(*hash_inputs))
        .cast("struct<doc_id: long, content: long>")
        .alias("key")
    )


def aggregate_by_document_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by document keys. Spark uses a sort for this, which is much faster with a leading numeric column."""
    return (
        df.groupBy(xxhash64(*keys).alias("_group"), *keys)
        .agg(*agg_exprs)
        .drop("_group")
    )


def distinct_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and return (key, row) for each distinct row."""
    return docs.select(document_key(docs), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )


def lookup_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``docs`` whose ``key`` appears in ``keys_df``."""
    return (
        distinct_rows(docs)
        .join(keys_df.select("key"), "key", "left_semi")
        .select("row.*")
    )
