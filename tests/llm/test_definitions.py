"""Check the corpus jobs that can be expressed in SQL against their SQL definitions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.llm.jobs import exact_duplicates, quality_verdicts
from tests.compare import assert_matches_definition
from tests.llm.corpus import EDGE_CASE_ROWS

JOBS = pytest.mark.parametrize("job", [exact_duplicates, quality_verdicts])


@JOBS
def test_matches_sql_definition_on_extract(spark, extract, job):
    assert_matches_definition(job, spark, extract)


@JOBS
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_matches_sql_definition_on_synthetic_rows(spark, tmp_path, job, rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_matches_definition(job, spark, str(tmp_path))
