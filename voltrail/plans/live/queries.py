"""Queries that replay history through a stateful stream, restarting between input batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.times import utc
from voltrail.schema import HISTORY_SCHEMA
from voltrail.sources.tables import load_readings
from voltrail.storage.batches import BatchFolder, HourlyBatchFolder
from voltrail.streaming import aggregates, changes, correlate, deduplicate, offline
from voltrail.streaming.replay import Replay
from voltrail.streaming.sinks import read_changelog

TWO_DELIVERY_CUTOFFS = (utc(2025, 1, 1, 12),)
THREE_DELIVERY_CUTOFFS = (utc(2024, 12, 31), utc(2025, 1, 3))

_READING_KEY_COLUMNS = ("reading_id", "device_id", "event_time")


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute metrics per device for the windows finalized after three input batches."""
    readings = _load_history_columns(
        spark, data_dir, "device_id", "event_time", "temperature", "power_output"
    )
    output_path = _run_replay(
        readings, aggregates.emit_window_metrics, THREE_DELIVERY_CUTOFFS
    )
    return spark.read.schema(aggregates.WINDOW_SCHEMA).parquet(output_path)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device at the end of the stream."""
    output_path = _run_replay(
        load_readings(spark, data_dir), aggregates.emit_latest_state
    )
    return read_changelog(spark, output_path, aggregates.LATEST_SCHEMA, ["device_id"])


def stream_sliding_fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final fleet metrics by status for ten-minute windows sliding every two minutes."""
    columns = ("event_time", "status", "temperature", "power_output", "state_of_charge")
    output_path = _run_replay(
        _load_history_columns(spark, data_dir, *columns), aggregates.emit_fleet_panel
    )
    return read_changelog(
        spark, output_path, aggregates.PANEL_SCHEMA, ["window_start", "status"]
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first arrival of each reading."""
    output_path = _run_replay(
        load_readings(spark, data_dir), deduplicate.pass_first_arrivals
    )
    return HourlyBatchFolder(spark, output_path).read(HISTORY_SCHEMA)


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications emitted when a device starts or stops overheating."""
    readings = _load_history_columns(
        spark, data_dir, *_READING_KEY_COLUMNS, "temperature"
    )
    output_path = _run_replay(readings, changes.emit_overheat_transitions)
    return BatchFolder(spark, output_path).read(changes.TRANSITION_SCHEMA)


def stream_live_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of each device's status and alerts."""
    readings = _load_history_columns(
        spark, data_dir, *_READING_KEY_COLUMNS, "status", "alerts"
    )
    output_path = _run_replay(readings, changes.emit_live_updates)
    return BatchFolder(spark, output_path).read(changes.UPDATE_SCHEMA)


def stream_offline_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline notifications emitted after 15 minutes without data from a device."""
    readings = _load_history_columns(
        spark, data_dir, "reading_id", "device_id", "status"
    )
    output_path = _run_replay(readings, offline.emit_offline_notices)
    return BatchFolder(spark, output_path).read(offline.NOTICE_SCHEMA)


def stream_faults_after_overheat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fault readings to the latest overheating reading in the preceding five minutes."""
    readings = _load_history_columns(
        spark, data_dir, *_READING_KEY_COLUMNS, "status", "temperature"
    )
    output_path = _run_replay(readings, correlate.emit_faults_after_overheat)
    return read_changelog(spark, output_path, correlate.MATCH_SCHEMA, ["reading_id"])


def _load_history_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load only ``received_at`` and the given columns, so the replay does not copy unused ones."""
    return load_readings(spark, data_dir).select("received_at", *columns)


def _run_replay(
    readings: DataFrame,
    job: Callable[..., StreamingQuery],
    cutoffs: Sequence[datetime] = TWO_DELIVERY_CUTOFFS,
) -> str:
    replay = Replay(readings, "received_at", cutoffs)
    replay.run(job, replay.topic.stream(), replay.output)
    return replay.output
