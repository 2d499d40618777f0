"""Point-in-time (as-of) joins that enrich each event with a value from the version valid at event time.

A range join pairs every event for a key with every version of that key, and must re-aggregate the events
where versions overlap. This module avoids that fan-out. Short histories are packed into one array per key,
which is searched for each event. Long histories are flattened into a timeline, unioned with the events and
forward-filled in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    xxhash64,
)

from shelfline.operators.ordered import (
    count_before,
    next_non_null,
    previous_non_null,
    with_running_aggregates,
)
from shelfline.operators.versions import (
    END,
    OPEN_END_MICROS,
    START,
    end_micros,
    has_positive_duration,
)
from shelfline.scratch import store, store_with_count, store_with_metrics

# Up to this many versions per key, scanning the history for each event is cheaper than sorting the events.
MAX_PACKED_VERSIONS = 512


def with_value_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    output_column: str,
    value: Column,
    max_packed_versions: int = MAX_PACKED_VERSIONS,
) -> DataFrame:
    """Add ``output_column`` with ``value`` from the version valid at event time, or null if there is none.

    If versions overlap, the latest start takes precedence, then the highest values column by column, so
    pass only the columns of ``versions`` that can affect the selected value.
    """
    intervals = _get_validity_intervals(versions, key, value)
    long_history_keys, long_history_count = store_with_count(
        intervals.groupBy(key).count().filter(col("count") > max_packed_versions)
    )
    if long_history_count == 0:
        return _as_of_join_packed(events, intervals, key, time_column, output_column)
    events, intervals = store(events), store(intervals)
    packed_inputs = [
        df.join(long_history_keys, key, "left_anti") for df in (events, intervals)
    ]
    timeline_inputs = [
        df.join(long_history_keys, key, "left_semi") for df in (events, intervals)
    ]
    enriched = _as_of_join_packed(
        *packed_inputs, key, time_column, output_column
    ).unionByName(
        _as_of_join_timeline(*timeline_inputs, key, time_column, output_column)
    )
    return enriched.select(*events.columns, output_column)


def build_value_periods(
    versions: DataFrame, key: str, output_column: str, value: Column
) -> DataFrame:
    """Return (key, valid_from, valid_to, output_column) for each contiguous period with the same value.

    Periods do not overlap, and match ``with_value_as_of`` at every timestamp. Gaps in the history are preserved.
    """
    timeline = _build_timeline(
        store(_get_validity_intervals(versions, key, value)), key
    ).filter(col("_moment") < OPEN_END_MICROS)
    timeline = timeline.withColumn("valid_from", timestamp_micros("_moment"))
    timeline = with_running_aggregates(
        timeline, [key], ["_moment"], before=previous_non_null(struct("value"))
    )
    changes = timeline.filter("value IS DISTINCT FROM before.value")
    periods = with_running_aggregates(
        changes, [key], ["_moment"], valid_to=next_non_null(col("valid_from"))
    )
    return periods.filter("value IS NOT NULL").select(
        key, "valid_from", "valid_to", col("value").alias(output_column)
    )


def _get_validity_intervals(versions: DataFrame, key: str, value: Column) -> DataFrame:
    """Return (key, end, choice) for versions with a positive duration. The highest ``choice`` takes precedence."""
    tiebreakers = [
        column for column in versions.columns if column not in (key, START, END)
    ]
    candidate = struct(
        unix_micros(START).alias("start"),
        struct(*tiebreakers).alias("tie"),
        value.alias("value"),
    )
    return versions.filter(has_positive_duration()).select(
        key, end_micros().alias("end"), candidate.alias("choice")
    )


def _as_of_join_packed(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_column: str,
    output_column: str,
) -> DataFrame:
    sorted_intervals = sort_array(collect_list(struct("choice.*", "end")), asc=False)
    histories = intervals.groupBy(key).agg(
        transform(sorted_intervals, lambda interval: interval.dropFields("tie")).alias(
            "_history"
        )
    )
    event_time = unix_micros(time_column)
    matches = F.filter(
        "_history",
        lambda interval: (interval["start"] <= event_time)
        & (event_time < interval["end"]),
    )
    joined = events.join(store(histories), key, "left")
    return joined.select(*events.columns, get(matches, 0)["value"].alias(output_column))


def _as_of_join_timeline(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_column: str,
    output_column: str,
) -> DataFrame:
    changes = _build_timeline(intervals, key).select(
        key, "_moment", struct("value").alias("_change")
    )
    combined = events.withColumn("_moment", unix_micros(time_column)).unionByName(
        changes, allowMissingColumns=True
    )
    # Changes sort before events with the same timestamp. The hash lets simultaneous events be split across slices.
    order_by = ["_moment", isnull("_change"), xxhash64(*events.columns)]
    filled = with_running_aggregates(
        combined, [key], order_by, _found=previous_non_null(col("_change"))
    )
    return filled.filter("_change IS NULL").select(
        *events.columns, col("_found.value").alias(output_column)
    )


def _build_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Return the ``value`` effective from each interval boundary (``_moment``), or null in gaps.

    Boundaries are indexed, and each interval is split into aligned blocks of 1, 2, 4, ... boundaries, as in a
    segment tree. Each boundary then looks up one block per level, regardless of how many intervals overlap it.
    """
    boundaries = intervals.select(
        key, explode(array("choice.start", "end")).alias("_moment")
    ).distinct()
    boundaries = store(
        with_running_aggregates(boundaries, [key], ["_moment"], number=count_before())
    )
    indexed_intervals = (
        intervals.withColumn("start", col("choice.start"))
        .join(boundaries.toDF(key, "start", "first"), [key, "start"])
        .join(boundaries.toDF(key, "end", "beyond"), [key, "end"])
    )
    indexed_intervals, metrics = store_with_metrics(
        indexed_intervals, width=F.max(expr("beyond - first"))
    )
    level = explode(lit(list(range((metrics["width"] or 1).bit_length()))))
    # The interval covers blocks low to high - 1. Keep a block at either end only if its sibling is not covered.
    blocks = (
        indexed_intervals.withColumn("level", level)
        .withColumns(
            {
                "low": expr("-shiftright(-first, level)"),
                "high": expr("shiftright(beyond, level)"),
            }
        )
        .filter("low < high")
        .withColumn(
            "block",
            expr(
                "explode(array(IF(low % 2 = 1, low, -1), IF(high % 2 = 1, high - 1, -1)))"
            ),
        )
        .filter("block >= 0")
        .groupBy(key, "level", "block")
        .agg(F.max("choice").alias("choice"))
    )
    return (
        boundaries.withColumn("level", level)
        .withColumn("block", expr("shiftright(number, level)"))
        .join(store(blocks), [key, "level", "block"], "left")
        .groupBy(key, "_moment")
        .agg(F.max("choice")["value"].alias("value"))
    )
