"""Streaming aggregations over readings, backed by Spark's state store.

All use partial aggregation before the shuffle, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.measures import (
    finite_or_null,
    exceeds_temperature,
    has_device_and_time,
)
from voltrail.functions.times import MINUTE, to_micros, shift_timestamp, utc
from voltrail.schema import MEASURES, READING_SCHEMA
from voltrail.session import scoped_settings
from voltrail.sources.topics import require_arrival_order
from voltrail.streaming import sinks
from voltrail.streaming.sinks import DEFAULT_INTERVAL

WINDOW_SCHEMA = (
    "device_id string, window_start timestamp, reading_count bigint, min_temperature double, "
    "max_temperature double, mean_temperature double, mean_power double"
)
LATEST_SCHEMA = f"{READING_SCHEMA}, reading_id bigint, rows_seen bigint"
PANEL_SCHEMA = (
    "window_start timestamp, status string, reading_count bigint, hot_count bigint, "
    "mean_temperature double, mean_power double, mean_charge double"
)

# By default, a window still accepts rows for one micro-batch after the watermark has passed it.
_IMMEDIATE_WINDOW_CLOSE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def emit_window_metrics(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    width: timedelta = 5 * MINUTE,
    lateness: timedelta = 10 * MINUTE,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append temperature and power metrics per device for each closed tumbling window.

    A window closes after the micro-batch in which any event time reaches the window end plus
    ``lateness``. Rows that arrive after that are dropped, so the state holds only open windows.
    """
    require_arrival_order(readings)
    # The watermark starts at the Unix epoch, so shift event times forward to keep pre-1970 rows.
    time_offset = width * ((utc(1971, 1, 1) - utc(1, 1, 1)) // width)
    temperature = finite_or_null("temperature")
    windowed_df = (
        readings.filter(F.isnotnull("event_time"))
        .withColumn("clock", shift_timestamp("event_time", time_offset))
        .withWatermark("clock", _format_duration(lateness))
        .groupBy("device_id", F.window("clock", _format_duration(width)))
        .agg(
            F.count("*").alias("reading_count"),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.avg(temperature).alias("mean_temperature"),
            F.avg(finite_or_null("power_output")).alias("mean_power"),
        )
    )
    window_start = shift_timestamp("window.start", -time_offset).alias("window_start")
    metrics_df = windowed_df.select("device_id", window_start, *windowed_df.columns[2:])
    with scoped_settings(readings.sparkSession, _IMMEDIATE_WINDOW_CLOSE_SETTINGS):
        return sinks.to_parquet(metrics_df, output, checkpoint, interval)


def emit_latest_state(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write each updated device's latest reading and row count to a changelog per micro-batch.

    Readings are ranked by event time and then ``reading_id``, so arrival order does not matter.
    """
    reading_struct = F.struct("event_time", "reading_id", *MEASURES, "status", "alerts")
    latest_df = (
        readings.filter(has_device_and_time())
        .groupBy("device_id")
        .agg(F.max(reading_struct).alias("newest"), F.count("*").alias("rows_seen"))
        .select("device_id", "newest.*", "rows_seen")
    )
    return sinks.to_changelog(latest_df, output, checkpoint, interval)


def emit_fleet_panel(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    width: timedelta = 10 * MINUTE,
    slide: timedelta = 2 * MINUTE,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write updated fleet metrics by status and sliding window to a changelog per micro-batch.

    Late rows always update their windows. State size grows with time, not with the device count.
    """
    windowed_df = (
        readings.filter(F.isnotnull("event_time"))
        .groupBy(
            F.window("event_time", _format_duration(width), _format_duration(slide)),
            "status",
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(exceeds_temperature()).alias("hot_count"),
            F.avg(finite_or_null("temperature")).alias("mean_temperature"),
            F.avg(finite_or_null("power_output")).alias("mean_power"),
            F.avg(finite_or_null("state_of_charge")).alias("mean_charge"),
        )
    )
    panel_df = windowed_df.select(
        F.col("window.start").alias("window_start"), *windowed_df.columns[1:]
    )
    return sinks.to_changelog(panel_df, output, checkpoint, interval)


def _format_duration(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"
