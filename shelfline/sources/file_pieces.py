"""Split large and compressed CSV files into chunks, each prefixed with the header of its source file."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    map_from_arrays,
    sequence,
    substring_index,
    when,
)

from shelfline.session import bytes_per_task, shuffle_partitions

CHUNK_BYTES = 1 << 20

# Compression codec by file extension. Snappy cannot be streamed, so a Snappy file fails the load.
CODECS = {"deflate": "gzip", "gz": "gzip", "zst": "zstd"} | {
    codec: codec for codec in ("bz2", "gzip", "lz4", "snappy", "zstd")
}


def detect_codec(path: Column) -> Column:
    """Return the compression codec for the file's extension, or null if there is none."""
    codecs = map_from_arrays(lit(list(CODECS)), lit(list(CODECS.values())))
    return codecs[lower(substring_index(path, ".", -1))]


def read_in_chunks(files: DataFrame, headers_only: bool = False) -> DataFrame:
    """Read ``files`` (source_file, file_size) as (source_file, text) chunks that contain each record exactly once.

    Executors open the files directly, so the file list is never collected. Uncompressed files are split into
    byte ranges, each of which rereads the header line. Compressed files are not splittable.
    """
    split_size = bytes_per_task(files.sparkSession)
    codec = detect_codec(col("source_file"))
    max_start = (
        lit(0)
        if headers_only
        else when(codec.isNull(), col("file_size") - 1).otherwise(0)
    )
    start = explode(sequence(lit(0), max_start, lit(split_size)))
    splits = files.select(
        "source_file", codec.alias("compression"), start.alias("start")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, compression, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            end = (
                -1
                if headers_only
                else float("inf") if compression else start + split_size
            )
            for chunk in _pieces(uri, compression, start, end):
                yield pa.record_batch(
                    {"source_file": [uri], "text": [chunk.encode("latin-1")]}
                )

    repartitioned = splits.repartition(shuffle_partitions(files.sparkSession))
    return repartitioned.mapInArrow(
        read_splits, "source_file string, text binary"
    ).withColumn("text", col("text").cast("string"))


def _pieces(uri: str, compression: str | None, start: int, end: float) -> Iterator[str]:
    """Yield the header alone, then header-prefixed chunks of the lines that begin in (``start``, ``end``]."""
    filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    raw = (
        filesystem.open_input_stream(path, compression)
        if compression
        else filesystem.open_input_file(path)
    )
    # Latin-1 has one character per byte, so string lengths can be used as byte offsets.
    with io.TextIOWrapper(raw, "latin-1", newline="") as file:
        offset, header = 0, ""
        while not header.strip(" \r\n") and (line := file.readline()):
            header = line if offset else line.removeprefix("\xef\xbb\xbf")
            offset += len(line)
        if start >= offset > 0:
            file.seek(start)
            offset = start + len(file.readline())
        yield f"\n{header}"
        while offset <= end and (
            lines := file.read(min(CHUNK_BYTES, end - offset)) + file.readline()
        ):
            offset += len(lines)
            yield f"\n{header}\n{lines}"
