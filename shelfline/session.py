"""Spark session configuration that the jobs rely on."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import shelfline

# IN lists up to this length are pushed down to Parquet value by value; longer ones only as a min/max range.
MAX_PUSHDOWN_IN_VALUES = 64

REQUIRED_SETTINGS = {
    # Business days and months are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Overflow and unparseable dates must raise instead of producing wrong values.
    "spark.sql.ansi.enabled": "true",
    # Title case needs the full Unicode mappings.
    "spark.sql.icu.caseMappings.enabled": "true",
    # Split skewed join partitions across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, plus any tuning defaults that are not already set."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in _get_tuning_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle the few Python UDFs by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(shelfline)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("shelfline")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site of every expression makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of input bytes per task."""
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)",
        spark.conf.get("spark.sql.files.maxPartitionBytes").lower(),
    ).groups()
    return int(size) * 1024 ** "bkmgtp".index(unit or "b")


def _get_tuning_settings(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    return {
        # The default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The default skew threshold of five times the median is too high when there are few partitions.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        # The JVM does not JIT-compile larger methods, and the code generated to clean a wide table would hit the limit.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # The landing folder holds many small files, so list and read hundreds of them per task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(cores, shuffle_partitions(spark))
        ),
        "spark.sql.files.openCostInBytes": "256k",
        # Rows may be whole files or documents, and both the JVM and the Python worker hold an Arrow batch in memory.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_IN_VALUES),
    }
