"""Loading CSV files over several runs. All file contents are made up, some of them broken on purpose."""

import bz2
import csv
import gzip
import io
import json
import os
import zlib
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, day, substring_index

from shelfline.functions.dates import utc
from shelfline.plans.transactions import ingest_transactions
from shelfline.quality.landing import (
    landing_header_drift,
    preview,
    preview_landing_files,
)
from shelfline.quality.load_audits import audit_column_completeness
from shelfline.sources.column_types import read_csv
from shelfline.sources.csv_files import split_fields
from shelfline.streaming.ingest import CsvIngest
from tests.compare import run_query, assert_matches_definition
from tests.crashes import crash_after


@pytest.fixture
def land(landing, tmp_path):
    def write(name: str, content: str):
        file = tmp_path / "landing" / name
        file.write_bytes(content.encode())
        return file

    return write


@pytest.fixture(params=["128MB", "100"], ids=["whole files", "split files"])
def ingest(request, landing, warehouse, setting) -> CsvIngest:
    setting("spark.sql.files.maxPartitionBytes", request.param)
    return CsvIngest(landing, warehouse.table("bronze"))


def loaded(ingest, *columns) -> list:
    return sorted(ingest.table.read().select(*columns).collect())


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(6)
    records = [
        ["".join(rng.choices('a ,"\\#é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(["x", 'a "long", text' * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_each_file_name_is_loaded_once(ingest, land):
    land("a.csv", "id\n1\n")
    land("empty.csv", "")
    ingest.run(utc("2024-01-01"))
    land("a.csv", "id\n100\n")
    land("empty.csv", "id\n200\n")
    os.utime(land("copied late.csv", "id\n1\n2"), (10**9, 10**9))
    ingest.run(utc("2024-01-02"))
    ingest.run(utc("2024-01-03"))
    lineage = (day("ingestion_timestamp"), substring_index("source_file", "/", -2))
    late_file = "landing/copied%20late.csv"
    assert loaded(ingest, "id", *lineage) == [
        (1, 1, "landing/a.csv"),
        (1, 2, late_file),
        (2, 2, late_file),
    ]


def test_columns_are_mapped_by_per_file_header(ingest, land):
    land("a.csv", "id,code\r\n1,007\r\n2\r\n3,x,ignored")
    land("b.csv", '\N{BYTE ORDER MARK}\r  \r" CODE ",ID\r"a,""b""",4\r"",5\r')
    ingest.run()
    assert loaded(ingest, "id", "code") == [
        (1, "007"),
        (2, None),
        (3, "x"),
        (4, 'a,"b"'),
        (5, None),
    ]


def test_large_file_splits_share_one_header(ingest, land, setting):
    setting("spark.sql.files.maxPartitionBytes", 2_000)
    land("large.csv", "\n" * 3_000 + "id\n" + "\n".join(map(str, range(2_000))))
    ingest.run()
    assert loaded(ingest, "id") == [(i,) for i in range(2_000)]
    assert len(ingest.table.read().inputFiles()) > 1


def test_small_large_and_compressed_files_load_together(
    landing, warehouse, land, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1k")
    land("small.csv", "id,code\n1,s")
    land(
        "large [a] {b} 5%.csv",
        "extra,ID\n" + "\n".join(f"true,{i}" for i in range(3, 300)),
    )
    land("packed.csv.gz", "").write_bytes(gzip.compress(b"code,id\nz,2"))
    ingest = CsvIngest(landing, warehouse.table("bronze"))
    assert ingest.run() == {"code": "string", "extra": "boolean", "id": "int"}
    assert ingest.run() == {}
    large_file_rows = [(i, None, True) for i in range(3, 300)]
    assert loaded(ingest, "id", "code", "extra") == [
        (1, "s", None),
        (2, "z", None),
        *large_file_rows,
    ]


def test_many_compressed_files_load_with_file_split_at_arbitrary_offsets(
    landing, warehouse, land, setting
):
    setting("spark.sql.files.maxPartitionBytes", 7)
    codecs = {
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "deflate": zlib.compress,
        "ZST": pa.Codec("zstd").compress,
    }
    for i, (extension, compress) in enumerate([*codecs.items()] * 10):
        land(f"{i}.csv.{extension}", "").write_bytes(
            compress(f"code,id\r\nz,{i}".encode())
        )
    rng = Random(7)
    # A repeated header line is treated as a data row.
    lines = ["id", *(f"é{'x' * rng.randrange(20)}{i}" for i in range(200))]
    records = "".join(rng.choice(["\n", "\r", "\r\n"]) + line for line in lines)
    land("large.csv", "\N{BYTE ORDER MARK} \r\nid" + records)
    ingest = CsvIngest(landing, warehouse.table("bronze"))
    ingest.run()
    assert loaded(ingest, "id") == sorted(
        (text,) for text in [*lines, *map(str, range(40))]
    )


@pytest.mark.parametrize("job", [ingest_transactions, landing_header_drift])
def test_edge_case_uploads_match_reference_when_most_are_split(
    spark, hostile_tables, setting, job
):
    setting("spark.sql.files.maxPartitionBytes", "4k")
    assert_matches_definition(job, spark, hostile_tables)


def test_types_are_inferred_from_all_values(landing, land):
    columns = {
        "int": ("+1", "-2147483648"),
        "bigint": ("1", "2147483648"),
        "double": ("9" * 20, "1e3"),
        "date": ("2024-02-29", ""),
        "timestamp": ("2024-02-29 23:59:59", ""),
        "boolean": ("TRUE", "false"),
        "string of mixed kinds": ("2024-02-29", "2024-02-29 23:59:59"),
        "string of an unreal date": ("2023-02-29", ""),
        "string of a padded number": ("1", " 2"),
        "string without values": ("", ""),
    }
    for i in (0, 1):
        land(
            f"{i}.csv",
            ",".join(columns)
            + "\n"
            + ",".join(values[i] for values in columns.values()),
        )
    assert preview(landing)[1] == {name: name.split()[0] for name in columns}


def test_read_csv_merges_files_and_infers_schema(landing, land):
    land("a.csv", "id,price\n1,2.5")
    land("b.csv", "ID,sold\n2,TRUE")
    df = read_csv(landing)
    assert df.dtypes == [("id", "int"), ("price", "double"), ("sold", "boolean")]
    assert sorted(df.collect()) == [(1, 2.5, None), (2, None, True)]


def test_schema_evolution_adds_columns_and_rescues_type_mismatches(ingest, land):
    land("a.csv", "id,units\n1,5")
    ingest.run()
    land("b.csv", 'id,units,price\n2,"2 ""boxes""",1.5\nthree,2.0,')
    ingest.run()
    assert ingest.tracked_schema() == {"id": "int", "units": "int", "price": "double"}
    rows = ingest.table.read().collect()
    rows_by_id = {
        row.id: (row.units, row.price, json.loads(row["_rescued_data"] or "null"))
        for row in rows
    }
    assert rows_by_id == {
        1: (5, None, None),
        2: (None, 1.5, {"units": '2 "boxes"'}),
        None: (None, None, {"id": "three", "units": "2.0"}),
    }
    expected_completeness = [
        ("id", "int", 2, 1, 1),
        ("units", "int", 1, 2, 2),
        ("price", "double", 1, 0, 2),
    ]
    assert audit_column_completeness(ingest).collect() == expected_completeness


def test_ingest_is_exactly_once_after_crash_between_write_and_checkpoint(ingest, land):
    for i in range(3):
        land(f"{i}.csv", f"id\n{i}\n{i}")
    ingest.max_files_per_batch = 1
    with crash_after(writes=2):
        ingest.run()
    assert len(loaded(ingest, "id")) == 4
    ingest.run()
    assert loaded(ingest, "id") == [(0,), (0,), (1,), (1,), (2,), (2,)]


@pytest.mark.parametrize(
    ("keep_rows", "expected"), [(False, [("x",)]), (True, [(1,), (None,)])]
)
def test_reprocess_reloads_all_files(ingest, land, keep_rows, expected):
    land("a.csv", "id\n1")
    ingest.run()
    land("a.csv", "id\nx")
    ingest.reprocess(keep_rows)
    ingest.run()
    assert (
        ingest.table.read().orderBy("ingestion_timestamp").select("id").collect()
        == expected
    )


def test_preview_returns_ten_source_records(spark, extract):
    sample_df = preview_landing_files(spark, extract)
    exprs = ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '')"
        for name in sample_df.columns[:-1]
    )
    records = run_query(
        f"SELECT {exprs}, file_name FROM csv_records SEMI JOIN latest_uploads USING (upload_id)",
        extract,
    )
    rows = sample_df.collect()
    assert len(rows) == 10 and all(
        rows.count(row) <= records.count(row) for row in rows
    )
    assert sample_df.schema["transaction_id"].metadata == {"inferred_type": "string"}
