"""Window metrics with a watermark that ignores event times later than their arrival time.

Spark's watermark tracks the global maximum event time, so one device whose clock is a year ahead
closes every device's windows. Here, future-dated rows are aggregated but do not advance it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.measures import finite_or_null, partial_mean_aggregates
from voltrail.functions.times import MINUTE, period_start, shift_timestamp
from voltrail.streaming.digests import start_stateful_stream
from voltrail.streaming.sinks import DEFAULT_INTERVAL

GUARDED_WINDOW_SCHEMA = (
    "device_id string, window_start timestamp, reading_count bigint, ahead_count bigint, "
    "min_temperature double, max_temperature double, mean_temperature double, mean_power double"
)

# Partial aggregates of an open window: column name -> (data type, merge function).
_WINDOW_METRICS = {
    "reading_count": ("bigint", F.sum),
    "ahead_count": ("bigint", F.sum),
    "min_temperature": ("double", F.min),
    "max_temperature": ("double", F.max),
    "temperature_sum": ("double", F.sum),
    "temperature_count": ("bigint", F.sum),
    "power_output_sum": ("double", F.sum),
    "power_output_count": ("bigint", F.sum),
    "trusted_time": ("timestamp", F.max),
}


def emit_guarded_window_metrics(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    width: timedelta = 5 * MINUTE,
    lateness: timedelta = 10 * MINUTE,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append metrics per device and closed window. Future-dated rows cannot close a window.

    A window closes after the micro-batch in which an event time no later than its arrival time
    reaches the window end plus ``lateness``. Rows that arrive for a closed window are dropped.
    """
    if width <= timedelta(0) or lateness < timedelta(0):
        raise ValueError("width must be positive and lateness must not be negative")
    timestamped_df = readings.filter(F.isnotnull("event_time"))
    stream_df = timestamped_df.select(
        "device_id", "event_time", "received_at", "temperature", "power_output"
    )
    return start_stateful_stream(
        stream_df, _WindowAggregator(width, lateness), output, checkpoint, interval
    )


@dataclass(frozen=True)
class _WindowAggregator:
    """Aggregates windows open before the last batch. The one with max trusted time stays open."""

    width: timedelta
    lateness: timedelta

    @property
    def schema(self) -> str:
        metrics_ddl = ", ".join(
            f"{name} {data_type}" for name, (data_type, _) in _WINDOW_METRICS.items()
        )
        return f"device_id string, window_start timestamp, {metrics_ddl}"

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        is_future_dated = F.col("event_time") > F.col("received_at")
        window_start = period_start("event_time", self.width).alias("window_start")
        batch_metrics_df = batch_df.groupBy("device_id", window_start).agg(
            F.count("*").alias("reading_count"),
            F.count_if(is_future_dated).alias("ahead_count"),
            F.min(finite_or_null("temperature")).alias("min_temperature"),
            F.max(finite_or_null("temperature")).alias("max_temperature"),
            *partial_mean_aggregates("temperature", "power_output"),
            F.max(F.when(~is_future_dated, F.col("event_time"))).alias("trusted_time"),
        )
        return (
            batch_metrics_df.unionByName(state_df)
            .filter(~self._is_closed(state_df))
            .groupBy("device_id", "window_start")
            .agg(
                *(
                    merge_fn(name).alias(name)
                    for name, (_, merge_fn) in _WINDOW_METRICS.items()
                )
            )
        )

    def results(self, state_df: DataFrame) -> DataFrame:
        return state_df.filter(self._is_closed(state_df)).select(
            *state_df.columns[:6],
            F.try_divide("temperature_sum", "temperature_count").alias(
                "mean_temperature"
            ),
            F.try_divide("power_output_sum", "power_output_count").alias("mean_power"),
        )

    def _is_closed(self, state_df: DataFrame) -> Column:
        max_trusted_time = state_df.select(F.max("trusted_time")).scalar()
        closes_at = shift_timestamp("window_start", self.width + self.lateness)
        return F.coalesce(closes_at <= max_trusted_time, F.lit(False))
