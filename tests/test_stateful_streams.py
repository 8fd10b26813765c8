"""Tests that stateful stream results are unaffected by micro-batch boundaries and crashes."""

from __future__ import annotations

import pytest

from tests.support.builders import at, reading, readings
from tests.support.compare import assert_rows, connect_duckdb, rows
from tests.support.crashes import crash_after
from voltrail.functions.times import MINUTE, utc
from voltrail.plans.statements import load_sql_statements
from voltrail.schema import HISTORY_SCHEMA
from voltrail.session import scoped_settings
from voltrail.sources.tables import load_readings
from voltrail.storage.batches import BatchFolder, HourlyBatchFolder
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming import aggregates, changes, correlate, deduplicate, offline
from voltrail.streaming.replay import Replay, run_available_now
from voltrail.streaming.sinks import read_changelog

# Query name -> (job, output schema, key columns if the output is a changelog).
JOBS = {
    "stream_alert_transitions": (
        changes.emit_overheat_transitions,
        changes.TRANSITION_SCHEMA,
        [],
    ),
    "stream_live_update_feed": (changes.emit_live_updates, changes.UPDATE_SCHEMA, []),
    "stream_offline_notices": (offline.emit_offline_notices, offline.NOTICE_SCHEMA, []),
    "stream_deduplicate": (deduplicate.pass_first_arrivals, HISTORY_SCHEMA, []),
    "stream_latest_state": (
        aggregates.emit_latest_state,
        aggregates.LATEST_SCHEMA,
        ["device_id"],
    ),
    "stream_sliding_fleet_metrics": (
        aggregates.emit_fleet_panel,
        aggregates.PANEL_SCHEMA,
        ["window_start", "status"],
    ),
    "stream_faults_after_overheat": (
        correlate.emit_faults_after_overheat,
        correlate.MATCH_SCHEMA,
        ["reading_id"],
    ),
}
MID_SEQUENCE_CUTOFFS = [
    utc(2024, 12, 30, 23, 45),
    utc(2024, 12, 31, 0, 1),
    utc(2025, 1, 2, 6),
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def replay_batches(spark, job, *batches: list[dict], **options) -> str:
    """Run a job over batches that arrive one day apart and return its output path."""
    arrivals = [at(1440 * i) for i in range(len(batches))]
    records = [
        {**row, "received_at": ts}
        for ts, batch in zip(arrivals, batches)
        for row in batch
    ]
    replay = Replay(readings(spark, *records), "received_at", arrivals[1:])
    replay.run(job, replay.topic.stream(), replay.output, **options)
    return replay.output


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_batch_boundaries_and_crash(spark, awkward_dir, name):
    job, schema, keys = JOBS[name]
    folder_cls = HourlyBatchFolder if name == "stream_deduplicate" else BatchFolder
    replay = Replay(
        load_readings(spark, awkward_dir), "received_at", MID_SEQUENCE_CUTOFFS
    )
    run_args = (job, replay.topic.stream(), replay.output)
    replay.deliver()
    run_available_now(*run_args, checkpoint=replay.checkpoint)
    replay.deliver()
    with crash_after(folder_cls, "append"):
        run_available_now(*run_args, checkpoint=replay.checkpoint)
    replay.run(*run_args)

    if keys:
        result_df = read_changelog(spark, replay.output, schema, keys)
    else:
        result_df = folder_cls(spark, replay.output).read(schema)
    assert_rows(
        result_df,
        rows(
            connect_duckdb(awkward_dir)
            .sql(load_sql_statements()[name])
            .to_arrow_table()
        ),
    )


def test_batch_is_not_reapplied_after_state_commit(spark):
    history_df = readings(
        spark, reading(0), reading(20, device_id="b"), reading(40, device_id=None)
    )
    replay = Replay(history_df, "received_at", [at(30)])
    run_args = (offline.emit_offline_notices, replay.topic.stream(), replay.output)
    replay.deliver()
    with crash_after(VersionedTable, "commit"):
        run_available_now(*run_args, checkpoint=replay.checkpoint)
    replay.run(*run_args)
    notices_df = spark.read.parquet(replay.output).select(
        "device_id", "offline_at", "batch_id"
    )
    assert rows(notices_df) == [("a", at(15), 0), ("b", at(35), 1)]


def test_alert_does_not_flap_and_ignores_stale_readings_across_batches(spark):
    def make_reading(minute, temperature):
        return reading(minute, temperature=temperature)

    output_path = replay_batches(
        spark,
        changes.emit_overheat_transitions,
        [make_reading(0, 35.0), make_reading(1, 35.1), make_reading(5, 33.1)],
        [
            make_reading(4, 20.0),
            make_reading(5, 20.0),
            make_reading(6, 36.0),
            make_reading(7, 33.0),
            make_reading(8, 40.0),
        ],
    )
    assert_rows(
        BatchFolder(spark, output_path)
        .read(changes.TRANSITION_SCHEMA)
        .drop("device_id"),
        [
            (at(1), 35.1, "firing", 1),
            (at(7), 33.0, "resolved", 1),
            (at(8), 40.0, "firing", 2),
        ],
    )


def test_closed_window_drops_late_rows_and_open_window_is_not_emitted(spark):
    output_path = replay_batches(
        spark,
        aggregates.emit_window_metrics,
        [reading(0), reading(2), reading(3)],
        [reading(1.9), reading(2.5), reading(5)],
        width=2 * MINUTE,
        lateness=MINUTE,
    )
    closed_windows_df = spark.read.parquet(output_path).select(
        "window_start", "reading_count"
    )
    assert rows(closed_windows_df) == [(at(0), 1), (at(2), 3)]


def test_latest_state_emits_only_devices_in_batch_and_keeps_latest_reading(spark):
    output_path = replay_batches(
        spark,
        aggregates.emit_latest_state,
        [reading(5), reading(5, device_id="b")],
        [reading(4)],
    )
    changelog_df = spark.read.parquet(output_path).select(
        "batch_id", "device_id", "event_time", "rows_seen"
    )
    assert rows(changelog_df) == [
        (0, "a", at(5), 1),
        (0, "b", at(5), 1),
        (1, "a", at(5), 2),
    ]


def test_late_overheat_reading_creates_or_updates_match_across_midnight(spark):
    output_path = replay_batches(
        spark,
        correlate.emit_faults_after_overheat,
        [reading(2, status="fault"), reading(2, temperature=44.0)],
        [reading(-3, temperature=36.0)],
        [reading(-1, temperature=37.0)],
        [reading(-2, temperature=38.0)],
    )
    changelog_df = spark.read.parquet(output_path).select(
        "batch_id", "hot_time", "hot_temperature"
    )
    assert rows(changelog_df) == [(1, at(-3), 36.0), (2, at(-1), 37.0)]
