"""Write uploaded files, stored as table rows, to a landing folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substring_index, url_decode

from shelfline.folders import Folder
from shelfline.scratch import create_scratch_folder

# Safe as a suffix marker because it never appears in a URL-encoded name.
_END_MARK = "="


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the upload with the highest ID for each file name, keeping file contents out of the aggregation."""
    latest_ids = uploads.groupBy("file_name").agg(F.max("upload_id").alias("upload_id"))
    return uploads.join(latest_ids, "upload_id", "left_semi")


def write_landing_files(uploads: DataFrame, landing: Folder) -> None:
    """Write the latest version of each file to the landing folder from the executors.

    Each file is written under a hidden name and then renamed, so readers never see a partial file and
    task retries are idempotent.
    """
    scheme, path = landing.create().uri.split(":", 1)
    uri = f"{scheme}:{quote(path, safe='/:@')}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(content.as_buffer())
                filesystem.move(temp_path, f"{folder}/{_escape_file_name(name)}")
            yield batch.select(["file_name"])

    contents = latest_uploads(uploads).select("file_name", "content")
    contents.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def create_landing_folder(uploads: DataFrame) -> Folder:
    """Create a scratch landing folder and write the uploads to it."""
    landing = create_scratch_folder(uploads.sparkSession, "landing")
    write_landing_files(uploads, landing)
    return landing


def uploaded_name(path: Column | str) -> Column:
    """Recover a landing file's original upload name from the URI that Spark read it from."""
    escaped_name = url_decode(substring_index(path, "/", -1))
    return url_decode(replace(escaped_name, lit(_END_MARK)))


def _escape_file_name(name: str) -> str:
    """Escape a file name to prevent path traversal and stop Spark from treating it as hidden or compressed."""
    escaped = quote(name, safe="") + ("" if name.endswith(".csv") else _END_MARK)
    return (
        f"%{ord(escaped[0]):X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )
