"""Pre-ingestion checks on the landing folder. None of them affect the ingestion checkpoint."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    count,
    lit,
    max_by,
    min_by,
    nullif,
    sha2,
    sort_array,
)

from shelfline.folders import Folder
from shelfline.functions.numbers import total
from shelfline.plans.transactions import EXPECTED_COLUMNS
from shelfline.scratch import store
from shelfline.sources.bronze import UPLOADS, Bronze
from shelfline.sources.column_types import infer_types, read_csv
from shelfline.sources.csv_files import count_records, read_files
from shelfline.sources.uploads import (
    latest_uploads,
    create_landing_folder,
    uploaded_name,
)

logger = logging.getLogger(__name__)

PREVIEW_RECORDS = 10


def preview(
    landing: Folder, columns: list[str] | None = None, records: int = PREVIEW_RECORDS
) -> tuple[DataFrame, dict[str, str]]:
    """Return an arbitrary sample of records as raw strings, and the column types inferred from the whole folder."""
    files = read_files(landing)
    types = infer_types(files, files.column_names())
    raw_df, raw_cols = files.values(columns or list(types))
    sample = raw_df.select(
        *(col.alias(name) for name, col in raw_cols.items()), "source_file"
    ).limit(records)
    return sample, types


def find_resent_files(uploads: DataFrame) -> DataFrame:
    """Find files that were re-uploaded with different content, or whose latest content duplicates an earlier file.

    Ingestion reads each file name once, so it misses records added by a rewrite and reloads those in a duplicate.
    Files are compared by hash to avoid shuffling their contents.
    """
    hashed_uploads = uploads.withColumns(
        {"digest": sha2("content", 256), "records": count_records(F.col("content"))}
    )
    file_stats = store(
        hashed_uploads.groupBy("file_name").agg(
            count("*").alias("uploads"),
            (F.min("digest") != F.max("digest")).alias("was_rewritten"),
            min_by("records", "upload_id").alias("first_records"),
            max_by("records", "upload_id").alias("final_records"),
            max_by("digest", "upload_id").alias("digest"),
            F.max("upload_id").alias("final_upload"),
        )
    )
    original_name = min_by("file_name", "final_upload").alias("original")
    originals = store(
        file_stats.filter("final_records > 0").groupBy("digest").agg(original_name)
    )
    return (
        file_stats.join(originals, "digest", "left")
        .withColumn("copy_of", nullif("original", "file_name"))
        .filter("was_rewritten OR copy_of IS NOT NULL")
        .select(
            "file_name",
            "uploads",
            "was_rewritten",
            "first_records",
            "final_records",
            "copy_of",
        )
    )


def preview_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten uploaded records. Inferred types are logged and set as ``inferred_type`` column metadata."""
    sample, types = preview(
        create_landing_folder(Bronze(spark, data_dir).read(UPLOADS)),
        list(EXPECTED_COLUMNS),
    )
    logger.info("Inferred column types: %s", types)
    columns = [
        F.col(name).alias(name, metadata={"inferred_type": types.get(name, "string")})
        for name in EXPECTED_COLUMNS
    ]
    return sample.select(*columns, uploaded_name("source_file").alias("source_file"))


def read_landing_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded records, naming columns from the headers and inferring the narrowest type that fits each."""
    return read_csv(create_landing_folder(Bronze(spark, data_dir).read(UPLOADS)))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per header layout: first upload time, added and missing columns, and ragged row counts."""
    uploads = Bronze(spark, data_dir).read(UPLOADS)
    file_stats = (
        read_files(create_landing_folder(uploads))
        .shapes()
        .withColumn("file_name", uploaded_name("source_file"))
    )
    # Left join to keep empty files, which appear only in the uploads table.
    files = latest_uploads(uploads).join(file_stats, "file_name", "left")
    actual_columns = coalesce("names", array())
    expected_columns = lit(list(EXPECTED_COLUMNS))
    return files.groupBy(array_join(actual_columns, ",").alias("header_layout")).agg(
        count("*").alias("source_files"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        *(
            total(name).alias(name)
            for name in ("total_records", "short_records", "long_records")
        ),
        F.min(_join_sorted_names(array_except(actual_columns, expected_columns))).alias(
            "added_columns"
        ),
        F.min(_join_sorted_names(array_except(expected_columns, actual_columns))).alias(
            "missing_columns"
        ),
    )


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rewritten or duplicate files, which incremental loads mishandle, to show when to reprocess."""
    return find_resent_files(Bronze(spark, data_dir).read(UPLOADS))


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")
