"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfline.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a temporary folder that all executors can access and that is removed on application exit."""
    return TemporaryFolder(Folder(spark, _shared_location(spark)), prefix)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Delete results that this thread stores inside the block on block exit instead of application exit."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stores_only_its_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result with ``store`` and then delete its intermediate results."""

    @wraps(compute)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_scope = _scope.get()
        with short_lived_results():
            result_df = compute(*args, **kwargs)
            _scope.set(outer_scope)
            return store(result_df)

    return wrapper


def store(rows: DataFrame, **parquet_options: object) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back.

    This truncates the lineage and gives the planner accurate size statistics: a materialized join side is
    broadcast only if it really is small, and is otherwise a plain scan, which lets Spark split skewed partitions.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    if scope := _scope.get():
        scope.callback(folder.remove)
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**parquet_options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def store_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``store`` and also return the given aggregate metrics, computed in the same pass."""
    observation = Observation()
    stored_df = store(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return stored_df, observation.get


def store_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``store`` and also return the row count."""
    stored_df, metrics = store_with_metrics(rows, rows_written=count("*"))
    return stored_df, metrics["rows_written"]


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        yield


def _shared_location(spark: SparkSession) -> str:
    sc = spark.sparkContext
    location = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if location:
        return location
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()
