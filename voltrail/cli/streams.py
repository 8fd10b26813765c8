"""Subcommands that run a streaming job on a topic until they are stopped."""

from __future__ import annotations

import inspect
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltrail.cli.common import (
    Subparsers,
    add_command,
    add_limit_argument,
    add_topic_arguments,
    open_topic,
    setting,
)
from voltrail.functions.payloads import AddedField
from voltrail.operators.decode import (
    MAX_TOPIC_PARTITIONS,
    decode_stream_readings,
    nullify_future_event_times,
)
from voltrail.sources.tables import TABLE_SCHEMAS
from voltrail.sources.topics import EARLIEST, START_POSITIONS
from voltrail.storage.batches import DailyBatchFolder
from voltrail.storage.serving import JdbcServingTable
from voltrail.streaming import (
    aggregates,
    callbacks,
    changes,
    correlate,
    current_state,
    deduplicate,
    guarded_windows,
    history,
    ingest,
    landing,
    offline,
    validation,
)
from voltrail.streaming.replay import Job

JobArgsFactory = Callable[[SparkSession, Namespace], tuple]

MESSAGE_JOBS = {
    "land-raw": landing.land_raw,
    "land-backlog": landing.land_backlog,
    "land-history": history.land_history,
    "archive-json": landing.archive_json,
    "tail": landing.tail_messages,
    "watch-temperature": landing.watch_temperature,
    "upsert-states": current_state.upsert_device_states,
}
READING_JOBS = {
    "window-metrics": aggregates.emit_window_metrics,
    "guarded-window-metrics": guarded_windows.emit_guarded_window_metrics,
    "latest-state": aggregates.emit_latest_state,
    "fleet-panel": aggregates.emit_fleet_panel,
    "deduplicate": deduplicate.pass_first_arrivals,
    "overheat-transitions": changes.emit_overheat_transitions,
    "live-updates": changes.emit_live_updates,
    "offline-notices": offline.emit_offline_notices,
    "faults-after-overheat": correlate.emit_faults_after_overheat,
}


def add_commands(subparsers: Subparsers) -> None:
    for name, job in MESSAGE_JOBS.items():
        _add_job(subparsers, name, job, _build_message_job_args)
    for name, job in READING_JOBS.items():
        parser = _add_job(subparsers, name, job, _build_reading_job_args)
        parser.add_argument("--start", choices=START_POSITIONS, default=EARLIEST)
        parser.add_argument(
            "--max-topic-partitions", type=int, default=MAX_TOPIC_PARTITIONS
        )
        parser.add_argument(
            "--max-clock-lead",
            type=seconds,
            metavar="SECONDS",
            help="distrust event times that are further ahead of their arrival",
        )

    parser = _add_job(
        subparsers,
        "land-readings",
        landing.land_readings,
        _build_args_with_added_fields,
    )
    for option in ("--add-text", "--add-measure"):
        parser.add_argument(
            option, action="append", default=[], type=setting, metavar="COLUMN=A.B"
        )
    _add_job(
        subparsers, "land-batches", landing.land_batches, _build_args_with_daily_store
    )
    parser = _add_job(
        subparsers,
        "ingest-validated",
        validation.ingest_validated,
        _build_args_with_limits,
    )
    parser.add_argument(
        "--quarantine", dest="second_output", required=True, metavar="FOLDER"
    )
    add_limit_argument(parser)
    parser = _add_job(
        subparsers,
        "land-monitored",
        ingest.land_monitored,
        _build_args_with_second_output,
    )
    parser.add_argument(
        "--monitoring", dest="second_output", required=True, metavar="FOLDER"
    )
    parser = _add_job(
        subparsers, "raise-alerts", ingest.raise_rule_alerts, _build_args_with_rules
    )
    parser.add_argument(
        "--rules", required=True, help="the Parquet table of alert rules"
    )
    parser = _add_job(
        subparsers, "serve", ingest.serve_and_archive, _build_args_with_serving_table
    )
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument("--jdbc-table", required=True)
    parser.add_argument(
        "--jdbc-property", action="append", type=setting, metavar="KEY=VALUE"
    )
    _add_job(
        subparsers,
        "log-messages",
        callbacks.for_each_message,
        _build_args_with_message_log,
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_job(
    subparsers: Subparsers, name: str, job: Job, build_args: JobArgsFactory
) -> ArgumentParser:
    """Adds a job's subcommand, exposing its keyword-only parameters and defaults as options."""
    parameters = inspect.signature(job).parameters
    keyword_defaults = job.__kwdefaults__

    def run_job(spark: SparkSession, options: Namespace) -> None:
        job_kwargs = {
            key: getattr(options, key) for key in ("checkpoint", *keyword_defaults)
        }
        _run_until_signalled(job(*build_args(spark, options), **job_kwargs))

    parser = add_command(subparsers, name, run_job, job.__doc__)
    add_topic_arguments(parser)
    output_optional = "output" in parameters and parameters["output"].default is None
    parser.add_argument("--output", required=not output_optional, metavar="FOLDER")
    parser.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="one per job"
    )
    for key, default in keyword_defaults.items():
        is_duration = isinstance(default, timedelta)
        parser.add_argument(
            f"--{key.replace('_', '-')}",
            type=seconds if is_duration else type(default),
            default=default,
            metavar="SECONDS" if is_duration else None,
            help="default: %(default)s",
        )
    return parser


def _run_until_signalled(query: StreamingQuery) -> None:
    """Waits for a query to terminate, stopping it gracefully on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        while not (query.awaitTermination(timeout=1) or stop_event.is_set()):
            pass
    finally:
        query.stop()
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _build_message_job_args(spark: SparkSession, options: Namespace) -> tuple:
    return open_topic(spark, options), options.output


def _build_reading_job_args(spark: SparkSession, options: Namespace) -> tuple:
    messages = open_topic(spark, options).subscribe(options.start, options.checkpoint)
    readings = decode_stream_readings(messages, options.max_topic_partitions)
    if options.max_clock_lead is not None:
        readings = nullify_future_event_times(readings, options.max_clock_lead)
    return readings, options.output


def _build_args_with_second_output(spark: SparkSession, options: Namespace) -> tuple:
    return open_topic(spark, options), options.output, options.second_output


def _build_args_with_limits(spark: SparkSession, options: Namespace) -> tuple:
    return *_build_args_with_second_output(spark, options), dict(options.limit)


def _build_args_with_added_fields(spark: SparkSession, options: Namespace) -> tuple:
    added_fields = [
        AddedField(column, tuple(path.split(".")), is_measure)
        for is_measure, fields in (
            (False, options.add_text),
            (True, options.add_measure),
        )
        for column, path in fields
    ]
    return open_topic(spark, options), options.output, added_fields


def _build_args_with_daily_store(spark: SparkSession, options: Namespace) -> tuple:
    return open_topic(spark, options), DailyBatchFolder(spark, options.output)


def _build_args_with_rules(spark: SparkSession, options: Namespace) -> tuple:
    rules = spark.read.schema(TABLE_SCHEMAS["alert_rules"]).parquet(options.rules)
    return open_topic(spark, options), rules, options.output


def _build_args_with_serving_table(spark: SparkSession, options: Namespace) -> tuple:
    properties = dict(options.jdbc_property or ())
    table = JdbcServingTable(spark, options.jdbc_url, options.jdbc_table, properties)
    return open_topic(spark, options), table, options.output


def _build_args_with_message_log(spark: SparkSession, options: Namespace) -> tuple:
    return open_topic(spark, options), callbacks.message_log(spark, options.output)
