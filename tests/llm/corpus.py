"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CLASHING_NAMES = "key row digest fingerprint size taken number shard slot index path ids words n_words kept a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random words. Texts with different seeds share no passages."""
    rng = Random(str(seed))
    random_words = (
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice("        \n") for word in random_words).strip()


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"changed{i}" if i in positions else word for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS ",
    "ÄÖÜ äöü Straße İI 𐐨 🙂 it's 12.5%,and.so",
    "a\N{NO-BREAK SPACE}b\N{EM SPACE} c\x1cd\x85 e\x00f\N{IDEOGRAPHIC SPACE}\n g",
    "x" * 30_000,
    "again " * 3_000,
    generate_text(-1, 70_000),
]
# One row per edge-case text, followed by duplicate rows, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9_000),
    *[(9_100, generate_text(-2, 80))] * 3,
    (9_100, generate_text(-3, 80)),
    (None, generate_text(-4, 80)),
    (None, generate_text(-3, 80)),
    (None, None),
]


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with extra columns that must not affect operators."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    extra_columns = {name: lit(name) for name in names or CLASHING_NAMES}
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
