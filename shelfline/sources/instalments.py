"""Replay a table as a stream in increments, regardless of how many files it has."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from shelfline.scratch import create_scratch_folder

DEFAULT_INCREMENTS = 3


def stream_in_increments(
    df: DataFrame, num_increments: int = DEFAULT_INCREMENTS
) -> Iterator[DataFrame]:
    """Add ``df`` to a stream one increment at a time, yielding the same stream after each.

    A file stream cannot produce a batch smaller than a file, so the rows are redistributed into new files in
    arbitrary order. Running a job after each increment bounds its batch size, and each run resumes from
    the previous run's checkpoint. The temporary copy is removed after the last run.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "instalments")
    staging_dir = folder / "waiting"
    source_dir = (folder / "arrived").create()
    with_increment = df.withColumn(
        "instalment", monotonically_increasing_id() % num_increments
    )
    with_increment.write.partitionBy("instalment").parquet(staging_dir.uri)
    stream = spark.readStream.schema(df.schema).parquet(
        source_dir.uri, recursiveFileLookup=True
    )
    for increment in range(num_increments):
        partition_dir = staging_dir / f"instalment={increment}"
        if not partition_dir.exists():
            df.limit(0).write.parquet(partition_dir.uri)
        partition_dir.move_to(source_dir / str(increment))
        yield stream
    folder.remove()
