"""Integrity checks for the version histories that all point-in-time reports depend on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, when

from shelfline.functions.numbers import total
from shelfline.functions.text import clean_id
from shelfline.operators.columns import union_with_label
from shelfline.operators.ordered import max_before, with_running_aggregates
from shelfline.operators.versions import (
    END,
    START,
    end_micros,
    has_positive_duration,
    is_open,
)
from shelfline.sources.bronze import ACCOUNTS, PRODUCTS, Bronze


def find_history_violations(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return records with multiple open rows, or with validity intervals that are empty, leave gaps or overlap.

    Each interval is compared with the maximum end time of all preceding intervals. Duplicate intervals count once.
    """
    intervals = versions.groupBy(*keys, START, END).count()
    intervals = with_running_aggregates(
        intervals,
        keys,
        [START, end_micros()],
        reach=max_before(when(has_positive_duration(), end_micros())),
    )
    start = when(has_positive_duration(), unix_micros(START))
    max_previous_end = col("reach")
    return (
        intervals.groupBy(*keys)
        .agg(
            F.sum("count").alias("version_rows"),
            total(when(is_open(), col("count"))).alias("open_rows"),
            count_if(~has_positive_duration()).alias("empty_spans"),
            count_if(start > max_previous_end).alias("gap_count"),
            count_if(start < max_previous_end).alias("overlap_count"),
        )
        .filter("open_rows > 1 OR empty_spans + gap_count + overlap_count > 0")
    )


def version_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and products with an invalid version history. Having no open version is allowed."""
    bronze = Bronze(spark, data_dir)
    intervals_by_dataset = {
        dataset: bronze.read(table).select(
            clean_id(id_column).alias("record_id"), START, END
        )
        for dataset, table, id_column in (
            ("accounts", ACCOUNTS, "Id"),
            ("products", PRODUCTS, "product_id"),
        )
    }
    intervals = union_with_label("dataset", intervals_by_dataset).filter(
        "record_id IS NOT NULL"
    )
    return find_history_violations(intervals, ["dataset", "record_id"])
