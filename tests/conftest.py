"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfline.folders import Folder
from shelfline.operators.ordered import MIN_SLICE_SETTING
from shelfline.session import build_session
from shelfline.sinks.warehouse import Warehouse
from tests.made_up import write_fuzzed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once to mimic cluster behaviour.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, which need little memory each but a large code cache for codegen.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def extract() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_extract() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory) -> str:
    return write_fuzzed_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "landing")).create()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def thin_slices(setting) -> None:
    """Lower the minimum slice size so that groups of a few dozen rows are treated as hot keys."""
    setting(MIN_SLICE_SETTING, 10)


@pytest.fixture(scope="session")
def finished_runs() -> dict:
    return {}


@pytest.fixture
def run_job(request, spark, finished_runs):
    """Return a function that gets the current case's job output, for tests parametrized only by job ``name``.

    A job on a small input uses only one core, so the first case runs the jobs of all selected cases concurrently.
    """

    def run(jobs, data_dir: str):
        if request.function not in finished_runs:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]

            def run_case(case):
                return jobs[case.callspec.params["name"]](spark, data_dir).toArrow()

            with ThreadPoolExecutor(max_workers=6) as pool:
                finished_runs[request.function] = {
                    case: pool.submit(run_case, case) for case in cases
                }
        return finished_runs[request.function][request.node].result()

    return run
