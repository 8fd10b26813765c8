"""Correlate fault readings with the overheat readings that preceded them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.measures import (
    has_status,
    exceeds_temperature,
    has_device_and_time,
)
from voltrail.functions.times import MINUTE, period_number, shift_timestamp
from voltrail.operators.series import (
    PRECEDING_ROWS,
    SLICE,
    with_overlapping_slices,
    slice_window,
    drop_slice_overlap,
)
from voltrail.schema import FAULT, OPERATIONAL
from voltrail.storage.batches import BatchFolder, HourlyBatchFolder
from voltrail.storage.files import cached
from voltrail.streaming import sinks

MATCH_SCHEMA = (
    "reading_id bigint, device_id string, fault_time timestamp, hot_time timestamp, "
    "hot_temperature double"
)

_EVENT_SCHEMA = (
    "reading_id bigint, device_id string, event_time timestamp, temperature double, "
    "is_fault boolean, batch_id bigint"
)
_EVENT_KEY_COLUMNS = ["event_time", "device_id"]


def emit_faults_after_overheat(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    within: timedelta = 5 * MINUTE,
    interval: str = "1 minute",
) -> StreamingQuery:
    """As-of join each fault to its device's latest overheat reading at most ``within`` earlier.

    Either side may arrive first and arbitrarily late, so a match can be updated; the output is a
    changelog keyed by ``reading_id``. A stream-stream join would pair every fault with every nearby
    overheat reading. Instead, both sides are stored in the checkpoint directory, partitioned by
    hour, and each micro-batch reads and rejoins only the affected time ranges.
    """
    is_fault = has_status(FAULT)
    stream_df = readings.filter(
        has_device_and_time()
        & (is_fault | (has_status(OPERATIONAL) & exceeds_temperature()))
    ).select(
        "reading_id",
        *_EVENT_KEY_COLUMNS,
        "temperature",
        is_fault.alias("is_fault"),
        F.col("event_time").alias("data_time"),
    )
    event_store = HourlyBatchFolder(
        readings.sparkSession, f"{checkpoint}/faults_and_hot_readings"
    )
    output_store = BatchFolder(readings.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            previous_events_df = _find_nearby_events(
                batch_df, event_store, within
            ).filter(F.col("batch_id") < batch_id)
            events_df = batch_df.unionByName(
                previous_events_df, allowMissingColumns=True
            )
            changed_matches_df = _find_changed_matches(
                events_df.withColumn("is_new", F.isnull("batch_id")), within
            )
            output_store.append(changed_matches_df, batch_id)
            event_store.append(batch_df, batch_id)

    return sinks.for_each_batch(
        stream_df, process_batch, [output], checkpoint, interval
    )


def _find_nearby_events(
    events_df: DataFrame, event_store: HourlyBatchFolder, tolerance: timedelta
) -> DataFrame:
    """Return a superset of the stored events within ``tolerance`` of the same device's events."""
    affected_slices_df = with_overlapping_slices(
        events_df, earlier=tolerance, later=tolerance
    ).select("slice", "device_id")
    return (
        event_store.read_around(_EVENT_SCHEMA, events_df, tolerance)
        .withColumn("slice", period_number("event_time", SLICE))
        .join(affected_slices_df.distinct(), affected_slices_df.columns, "left_semi")
        .drop("slice")
    )


def _find_changed_matches(events_df: DataFrame, within: timedelta) -> DataFrame:
    """Return the matches in which the fault or the overheat reading is new."""
    overheat_struct = F.struct("event_time", "reading_id", "temperature", "is_new")
    per_timestamp_df = events_df.groupBy(*_EVENT_KEY_COLUMNS).agg(
        F.max(F.when(~F.col("is_fault"), overheat_struct)).alias("hot"),
        F.bool_or("is_fault").alias("has_fault"),
    )
    preceding_window = slice_window().orderBy("event_time").rowsBetween(*PRECEDING_ROWS)
    latest_overheat = F.last("hot", ignorenulls=True).over(preceding_window)
    sliced_df = with_overlapping_slices(per_timestamp_df, later=within).withColumn(
        "hot", latest_overheat
    )
    is_match = F.col("has_fault") & (
        F.col("event_time") <= shift_timestamp("hot.event_time", within)
    )
    return (
        events_df.filter("is_fault")
        .groupBy(*_EVENT_KEY_COLUMNS, "reading_id")
        .agg(F.bool_and("is_new").alias("is_new"))
        .join(drop_slice_overlap(sliced_df).filter(is_match), _EVENT_KEY_COLUMNS)
        .filter("is_new OR hot.is_new")
        .select(
            "reading_id",
            "device_id",
            F.col("event_time").alias("fault_time"),
            F.col("hot.event_time").alias("hot_time"),
            F.col("hot.temperature").alias("hot_temperature"),
        )
    )
