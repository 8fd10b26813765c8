"""Change detection streams that emit a row only when a device's state changes.

Readings arrive in ``received_at``, ``reading_id`` order. A reading is processed only if it advances
its device's maximum event time, so replays, resends and out-of-order readings are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.measures import alert_set, is_finite, has_device_and_time
from voltrail.operators.folds import min_fold
from voltrail.operators.series import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    slice_window,
    with_following_aggregate,
)
from voltrail.schema import HIGH_TEMPERATURE_CELSIUS
from voltrail.streaming.digests import start_stateful_stream
from voltrail.streaming.sinks import DEFAULT_INTERVAL

TRANSITION_SCHEMA = (
    "device_id string, event_time timestamp, temperature double, transition string, "
    "incident_no bigint"
)
UPDATE_SCHEMA = (
    "device_id string, update_no bigint, event_time timestamp, status string, "
    "raised array<string>, cleared array<string>"
)

_EVENT_KEY_COLUMNS = ("event_time", "device_id")
_ARRIVAL_ORDER_COLUMNS = ("received_at", "reading_id")


def emit_overheat_transitions(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    fire_above: float = HIGH_TEMPERATURE_CELSIUS,
    resolve_at: float = 33.0,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Emit one row when a device's overheat alert fires and one when it resolves.

    Temperatures between the thresholds leave the alert unchanged (hysteresis) to prevent flapping.
    """
    if resolve_at > fire_above:
        raise ValueError("resolve_at must not exceed fire_above")
    temperature = F.col("temperature")
    is_firing = F.when(temperature > fire_above, True).when(
        temperature <= resolve_at, False
    )
    stream_df = readings.filter(has_device_and_time() & is_finite(temperature)).select(
        *_EVENT_KEY_COLUMNS,
        *_ARRIVAL_ORDER_COLUMNS,
        temperature,
        is_firing.alias("value"),
    )
    output_columns = [
        "device_id",
        "event_time",
        "temperature",
        F.when(F.col("value"), "firing").otherwise("resolved").alias("transition"),
        F.ceil(F.col("change_no") / 2).alias("incident_no"),
    ]
    detector = _ValueChangeDetector(
        stream_df, output_columns, initial_value=F.lit(False)
    )
    return start_stateful_stream(stream_df, detector, output, checkpoint, interval)


def emit_live_updates(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Emit each device's status changes and raised or cleared alerts for dashboards."""
    device_state = F.struct("status", alert_set().alias("alerts"))
    stream_df = readings.filter(has_device_and_time()).select(
        *_EVENT_KEY_COLUMNS, *_ARRIVAL_ORDER_COLUMNS, device_state.alias("value")
    )
    previous_alerts = F.coalesce("previous_value.alerts", F.array())
    output_columns = [
        "device_id",
        F.col("change_no").alias("update_no"),
        "event_time",
        "value.status",
        F.array_except("value.alerts", previous_alerts).alias("raised"),
        F.array_except(previous_alerts, "value.alerts").alias("cleared"),
    ]
    detector = _ValueChangeDetector(
        stream_df, output_columns, initial_value=F.lit(None)
    )
    return start_stateful_stream(stream_df, detector, output, checkpoint, interval)


@dataclass(frozen=True)
class _ValueChangeDetector:
    """Detects rows where a device's ``value`` changes, ignoring nulls.

    For each device and event-time slice, the state holds the rows that change the value within the
    slice, plus the slice's last row. The output ``columns`` may reference the stream's columns,
    ``previous_value``, and ``change_no``, a 1-based sequence number per device.
    """

    stream: DataFrame
    columns: list[Column | str]
    initial_value: Column

    @property
    def schema(self) -> str:
        return (
            f"{self.stream.drop(*_ARRIVAL_ORDER_COLUMNS).schema.toNullable().toDDL()}, changes bigint, "
            f"previous_value {self.stream.schema['value'].dataType.simpleString()}, "
            "slice bigint, is_new_value boolean"
        )

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        window_spec = slice_window().orderBy("event_time")
        previous_value = F.last("value", ignorenulls=True).over(
            window_spec.rowsBetween(*PRECEDING_ROWS)
        )
        is_last = F.isnull(F.lead("event_time").over(window_spec))
        is_new_value = F.isnotnull("value") & ~F.equal_null("value", "previous_value")
        return (
            _filter_in_order_rows(
                batch_df.unionByName(self._standing(state_df), allowMissingColumns=True)
            )
            .withColumns({"previous_value": previous_value, "is_last": is_last})
            .withColumn("is_new_value", is_new_value)
            .filter("is_new_value OR is_last")
            .drop("is_last")
        )

    def results(self, state_df: DataFrame) -> DataFrame:
        later_change_count = (
            F.row_number().over(slice_window().orderBy(F.desc("event_time"))) - 1
        )
        change_columns = {
            "change_no": F.col("changes_so_far") - later_change_count,
            "previous_value": F.coalesce("previous_value", "value_before"),
        }
        return (
            state_df.filter("is_new_value")
            .join(self._slices(state_df), ["slice", "device_id"])
            .filter("previous_value IS NOT NULL OR opens_with_change")
            .withColumns(change_columns)
            .select(self.columns)
        )

    def _slices(self, state_df: DataFrame) -> DataFrame:
        """Return one row per device and slice, with the prior value and running change count."""
        window_spec = Window.partitionBy("device_id").orderBy("slice")
        previous_slice_value = F.last("last_value", ignorenulls=True).over(
            window_spec.rowsBetween(*PRECEDING_ROWS)
        )
        change_time = F.when(F.col("is_new_value"), F.col("event_time"))
        first_value_changed = F.isnotnull("first_value") & ~F.equal_null(
            "first_value", "value_before"
        )
        initial_change_count = F.coalesce(
            "carried_changes", F.col("opens_with_change").cast("int")
        )
        running_change_count = F.sum(
            initial_change_count + F.col("inner_changes")
        ).over(window_spec.rowsBetween(*CUMULATIVE_ROWS))
        return (
            state_df.groupBy("slice", "device_id")
            .agg(
                F.min_by("value", change_time).alias("first_value"),
                F.max_by("value", change_time).alias("last_value"),
                F.max("event_time").alias("last_time"),
                F.max("changes").alias("carried_changes"),
                F.greatest(F.count(change_time) - 1, F.lit(0)).alias("inner_changes"),
            )
            .withColumn(
                "value_before", F.coalesce(previous_slice_value, self.initial_value)
            )
            .withColumn(
                "opens_with_change", F.isnull("carried_changes") & first_value_changed
            )
            .withColumn("changes_so_far", running_change_count)
        )

    def _standing(self, state_df: DataFrame) -> DataFrame:
        """Return one state row per device. With no arrival columns, it sorts before batch rows."""
        return (
            self._slices(state_df)
            .groupBy("device_id")
            .agg(
                F.max("last_time").alias("event_time"),
                F.max_by(F.coalesce("last_value", "value_before"), "slice").alias(
                    "value"
                ),
                F.max("changes_so_far").alias("changes"),
            )
        )


def _filter_in_order_rows(df: DataFrame) -> DataFrame:
    """Keep rows that arrived before all others of their device with the same or a later time."""
    value_columns = [
        name
        for name in df.columns
        if name not in (*_EVENT_KEY_COLUMNS, *_ARRIVAL_ORDER_COLUMNS)
    ]
    first_arrivals_df = df.groupBy(*_EVENT_KEY_COLUMNS).agg(
        F.min(F.struct(*_ARRIVAL_ORDER_COLUMNS, *value_columns)).alias("first")
    )
    return (
        with_following_aggregate(first_arrivals_df, "first_of_later", min_fold("first"))
        .filter(F.isnull("first_of_later") | (F.col("first") < F.col("first_of_later")))
        .select(
            "slice", *_EVENT_KEY_COLUMNS, *(f"first.{name}" for name in value_columns)
        )
    )
