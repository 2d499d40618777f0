"""Read CSV files whose headers differ from file to file.

Spark's CSV reader binds fields by position under one header, so a reordered file silently swaps values.
This reader parses each line with its own file's header, using the same plan for any number of header layouts.
A small file is read as one row, header included, which avoids the line reader's high per-file overhead. Large
or compressed files are split into chunks that each repeat the header, so no line is joined or shuffled.

Format: one record per line; lines that are empty or all spaces are skipped; the first line is the
header; fields may be double-quoted, with embedded quotes doubled; an empty field is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat,
    count_if,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from shelfline.folders import Folder
from shelfline.functions.text import strip
from shelfline.session import bytes_per_task, configure
from shelfline.sources.bronze import ANY_FILE_AGE
from shelfline.sources.file_pieces import detect_codec, read_in_chunks

# A file is small if this many files of its size fit into one task's input (up to 4 MB by default).
SMALL_FILES_PER_TASK = 32

# Schema of Spark's binary file source, which streaming reads must declare explicitly.
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_FIELD = rf",((?:{_QUOTED})?[^,]*+)"
_BEFORE_HEADER = r"\A﻿?+(?: *+[\r\n])*+"


def stream_files(landing: Folder, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream files whose paths have not been processed yet. Overwritten files are not read again."""
    reader = landing.spark.readStream.schema(_BINARY_FILE).options(**ANY_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _classify_files_by_size(
        reader.load(landing.uri, "binaryFile", recursiveFileLookup=True)
    )


def read_files(landing: Folder) -> CsvFiles:
    """Read all files currently in the folder."""
    reader = configure(landing.spark).read
    return CsvFiles(
        _classify_files_by_size(
            reader.load(landing.uri, "binaryFile", recursiveFileLookup=True)
        )
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and take the fast path."""

    def unquote(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, rf"\A{_QUOTED}", "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).otherwise(field)

    unquoted_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1), unquote
    )
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def count_records(content: Column) -> Column:
    """Count the records in a file's content, excluding the header and blank lines."""
    line_count = regexp_count(
        regexp_replace(content, r"\A﻿", ""), lit(r"[^ \r\n][^\r\n]*+")
    )
    return greatest(line_count - 1, lit(0)).cast("long")


class CsvFiles:
    """The headers and records of a set of files, such as a batch from ``stream_files``."""

    def __init__(self, files: DataFrame, header_observation: Observation | None = None):
        """The first pass over the records collects the distinct header ``names`` lists in ``header_observation``."""
        self._small = files.filter("is_small")
        self._large = files.filter("NOT is_small")
        # Large files come first. Micro-batches have no filter pushdown, so filtering would read all other files.
        self._has_large = files.select("is_small").take(1) == [(False,)]
        self._layouts = header_observation

    def column_names(self) -> list[str]:
        """Return all header names, ordered by their leftmost position in any file."""
        header_columns = self._texts(headers_only=True).select(
            posexplode("names").alias("position", "name")
        )
        min_positions = header_columns.groupBy("name").agg(F.min("position")).collect()
        return [
            name
            for _, name in sorted((position, name) for name, position in min_positions)
        ]

    def values(self, names: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
        """Return the records and each name's raw string column. Duplicate header names use the first occurrence."""
        positions = {
            f"at_{i}": array_position("names", name).cast("int")
            for i, name in enumerate(names)
        }
        value_exprs = [
            f"nullif(get(fields, at_{i} - 1), '') AS text_{i}"
            for i in range(len(names))
        ]
        records = (
            self._lines(positions)
            .filter("NOT is_header")
            .selectExpr("source_file", *value_exprs)
        )
        return records, {name: col(f"text_{i}") for i, name in enumerate(names)}

    def shapes(self) -> DataFrame:
        """For each file with a header, return its ``names`` and its counts of total, short and long records."""
        is_header = col("is_header")
        field_count_diff = size("fields") - size("names")
        conditions = {
            "total_records": ~is_header,
            "short_records": field_count_diff < 0,
            "long_records": field_count_diff > 0,
        }
        return (
            self._lines({"names": col("names")})
            .groupBy("source_file", when(is_header, col("names")).alias("header"))
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
            .groupBy("source_file")
            .agg(
                F.max("header").alias("names"),
                *(F.sum(name).alias(name) for name in conditions),
            )
        )

    def _lines(self, file_columns: Mapping[str, Column]) -> DataFrame:
        """Return (source_file, is_header, fields), plus columns computed once per file from its ``names``."""
        contents = self._texts()
        if self._layouts:
            contents = contents.observe(
                self._layouts, collect_set("names").alias("names")
            )
        normalized_text = replace(
            regexp_replace("text", _BEFORE_HEADER, ""), lit("\r"), lit("\n")
        )
        lines = posexplode(split(normalized_text, "\n")).alias("number", "line")
        numbered_lines = (
            contents.withColumns(file_columns)
            .select("source_file", *file_columns, lines)
            .filter(trim("line") != "")
        )
        return numbered_lines.withColumns(
            {"is_header": col("number") == 0, "fields": split_fields(col("line"))}
        )

    def _texts(self, headers_only: bool = False) -> DataFrame:
        """Return (source_file, text, names) for each small file and each chunk of a large file."""
        contents = self._small.select("source_file", "text")
        if self._has_large:
            contents = contents.union(read_in_chunks(self._large, headers_only))
        header = regexp_extract("text", rf"{_BEFORE_HEADER}( *+[^\r\n]++)", 1)
        with_header = contents.withColumn("header", nullif(header, lit("")))
        return with_header.withColumn("names", _header_names(col("header")))


def _classify_files_by_size(files: DataFrame) -> DataFrame:
    """Return (source_file, file_size, is_small) for each file, plus ``text`` for small, uncompressed files."""
    size_threshold = bytes_per_task(files.sparkSession) // SMALL_FILES_PER_TASK
    files = files.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_size",
        "string(content) AS text",
    )
    is_small = (col("file_size") <= size_threshold) & detect_codec(
        col("source_file")
    ).isNull()
    # Scan the same listing twice so that the scan for large files never opens them.
    large_files = files.filter(~is_small).withColumns(
        {"text": lit(None), "is_small": lit(False)}
    )
    return large_files.union(files.filter(is_small).withColumn("is_small", lit(True)))


def _header_names(line: Column) -> Column:
    return transform(split_fields(line), lambda name: lower(strip(name)))
