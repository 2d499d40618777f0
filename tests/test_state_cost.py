"""Rows read per batch do not scale with state size, and each file is read once. All data is synthetic."""

from collections.abc import Callable

import pytest

from shelfline.operators.columns import conform_to_schema
from shelfline.sinks.warehouse import Warehouse
from shelfline.streaming.hourly_revenue import HourlyRevenue
from shelfline.streaming.ingest import CsvIngest
from shelfline.streaming.reorder_alerts import ReorderAlerts
from shelfline.streaming.upserts import CurrentInventory, LatestTransactions
from tests.made_up import SCHEMAS

COLUMNS = (
    *(
        f"concat('X', id) AS {name}"
        for name in ("transaction_id", "inventory_id", "product_id")
    ),
    *(
        f"timestamp_seconds(1.6e9 + id * 900) AS {name}"
        for name in ("transaction_ts", "last_stock_update")
    ),
    "concat('S', id % 5) AS store_id",
    "id % 7 AS stock_quantity",
    "3 AS reorder_level",
)


def rows_read_by_stage(spark) -> dict[int, int]:
    """Return input record counts by stage ID, from the task metrics Spark also writes to its event log."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    recent_stages = (stages.apply(i) for i in range(min(stages.size(), 200)))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}


def rows_read(spark, action: Callable[[], object]) -> int:
    last_stage_id = max(rows_read_by_stage(spark), default=-1)
    action()
    return sum(
        row_count
        for stage_id, row_count in rows_read_by_stage(spark).items()
        if stage_id > last_stage_id
    )


def test_files_with_known_columns_are_read_once(spark, tmp_path, landing, warehouse):
    for i in range(100):
        (tmp_path / "landing" / f"{i}.csv").write_text(f"id\n{i}")
    assert (
        100
        <= rows_read(
            spark, CsvIngest(landing, warehouse.table("bronze"), {"id": "int"}).run
        )
        < 110
    )


@pytest.mark.parametrize(
    "job_type", [CurrentInventory, LatestTransactions, HourlyRevenue, ReorderAlerts]
)
def test_small_batch_reads_do_not_scale_with_state_size(spark, job_type):
    def measure_rows_read(state_size: int) -> int:
        warehouse, (source_name,) = Warehouse.scratch(spark), job_type.streamed
        source = warehouse.table(source_name)
        job = job_type(warehouse)
        # The second batch updates ten existing keys spread across the table.
        for step in (1, state_size // 10):
            source.append(
                conform_to_schema(
                    spark.range(0, state_size, step).selectExpr(*COLUMNS),
                    SCHEMAS[source_name],
                )
            )
            row_count = rows_read(spark, lambda: job.run(source.read_stream()))
        return row_count

    assert 0 < measure_rows_read(300_000) < 1.5 * measure_rows_read(30_000)
