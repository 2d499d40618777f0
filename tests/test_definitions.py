"""Test that every job with a SQL definition returns exactly the same rows as that query."""

import re
from pathlib import Path

import pytest

from shelfline.jobs import discover_jobs
from shelfline.plans.definitions import get_sql_definition
from tests.compare import assert_same_rows, expected_rows
from tests.made_up import write_tables

JOBS = discover_jobs()
DEFINED = [name for name, job in JOBS.items() if get_sql_definition(job)]

# Expected row counts for jobs that produce output even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_bronze_transactions": 1,
    "approx_transaction_audit": 1,
    "update_all_datasets": 4,
    "accounts_quality_report": 5,
    "product_quality_report": 5,
    "inventory_quality_report": 6,
    "text_standardization_report": 28,
    "bronze_column_profile": 82,
}


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(JOBS)


@pytest.mark.parametrize("name", DEFINED)
def test_matches_sql_on_extract(run_job, extract, name):
    assert_same_rows(
        run_job(JOBS, extract), expected_rows(get_sql_definition(JOBS[name]), extract)
    )


@pytest.mark.parametrize("name", DEFINED)
def test_matches_sql_on_fuzzed_tables(run_job, hostile_tables, thin_slices, name):
    assert_same_rows(
        run_job(JOBS, hostile_tables),
        expected_rows(get_sql_definition(JOBS[name]), hostile_tables),
    )


@pytest.mark.parametrize("name", JOBS)
def test_row_count_on_empty_tables(run_job, tmp_path, name):
    assert len(run_job(JOBS, write_tables(tmp_path, {}))) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
