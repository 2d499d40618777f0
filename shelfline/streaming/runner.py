"""Run a stream until its backlog is empty."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shelfline.folders import Folder
from shelfline.scratch import short_lived_results
from shelfline.session import configure
from shelfline.sinks.table import Table

BatchHandler = Callable[[DataFrame, str], None]

# PySpark starts its Py4J callback server on first use, and that initialization is not thread-safe.
_CALLBACK_SETUP = Lock()


def process_available_batches(
    stream: DataFrame, checkpoint_dir: Folder, handler: BatchHandler
) -> None:
    """Pass all new data in ``stream`` to ``handler``, one micro-batch at a time, and then stop.

    After a crash, Spark replays the last batch with the same rows and the same label. ``handler`` passes
    that label to the tables it writes, which makes the writes idempotent. Exceptions raised by ``handler``
    propagate to the caller unwrapped. Intermediate results are cleaned up after each batch.
    """
    errors: list[Exception] = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        configure(batch_df.sparkSession)
        try:
            with short_lived_results():
                handler(batch_df, f"{checkpoint_dir.name}-{batch_id}")
        except Exception as error:
            errors.append(error)
            raise

    with _CALLBACK_SETUP:
        writer = stream.writeStream.foreachBatch(run_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{checkpoint_dir}/stream")
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()


def append_stream(stream: DataFrame, table: Table) -> None:
    """Append all new data in ``stream`` to ``table`` exactly once, creating the table if it does not exist."""
    table.create(dict(stream.dtypes))
    process_available_batches(stream, table.progress(), table.append)
