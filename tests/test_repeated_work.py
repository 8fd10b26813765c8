"""Tests that jobs avoid redundant scans and shuffles. All readings are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.builders import at, payload, reading, readings, table
from tests.support.compare import assert_rows, physical_plan, rows
from tests.support.tasks import Task, recorded_tasks
from voltrail.analytics.thermal import daily_overheating
from voltrail.jobs import backfill, compaction
from voltrail.schema import HISTORY_SCHEMA
from voltrail.session import scoped_settings
from voltrail.sources.topics import FolderTopic
from voltrail.storage import merging
from voltrail.storage.batches import HourlyBatchFolder
from voltrail.storage.files import materialize, write_parquet
from voltrail.storage.folders import Location
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming.deduplicate import pass_first_arrivals
from voltrail.streaming.replay import Replay, run_available_now

STORED_COUNT = 500
RESTART_TIME = at(2000)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def compacted(spark, tmp_path) -> VersionedTable:
    """Return a compacted table with one day of readings, at a path that needs URI escaping."""
    history_table = compaction.compacted_table(spark, str(tmp_path / "100% of a+b"))
    compaction.compact_history(
        readings(spark, *map(reading, range(STORED_COUNT))), history_table
    )
    return history_table


def files_per_day(df: DataFrame) -> dict[date | None, int]:
    files_df = df.select("event_day", F.input_file_name()).distinct()
    return dict(files_df.groupBy("event_day").count().collect())


def test_compaction_scans_incoming_batch_twice_and_existing_partitions_once(
    spark, tmp_path, compacted
):
    batch_df = materialize(readings(spark, *map(reading, range(490, 520))), "delivery")
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        compaction.compact_history(batch_df, compacted)
    assert sum(task.read_rows for task in tasks) == 2 * 30 + STORED_COUNT
    assert rows(compacted.read().groupBy("source_rows").count()) == [(1, 510), (2, 10)]


def test_backfill_scans_existing_partitions_once(spark, tmp_path, compacted):
    dump = {
        "dump_id": 1,
        "exported_at": at(9),
        "dump_text": f"[{payload(0)}, {payload(STORED_COUNT)}]",
    }
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        backfill.backfill_compacted(table(spark, "history_dumps", [dump]), compacted)
    assert STORED_COUNT <= sum(task.read_rows for task in tasks) < 2 * STORED_COUNT
    assert rows(compacted.read().groupBy("source_rows").count()) == [
        (0, 1),
        (1, STORED_COUNT),
    ]


@pytest.mark.parametrize("copies", [1, 900])
def test_partition_file_count_accounts_for_existing_rows(
    spark, compacted, monkeypatch, copies
):
    monkeypatch.setattr(merging, "FILE_ROWS", 200)
    compaction.compact_history(readings(spark, *[reading(None)] * 300), compacted)
    late_records = [
        *[reading(0, reading_id=1000)] * copies,
        reading(None, reading_id=1001),
    ]
    compaction.compact_history(readings(spark, *late_records), compacted)
    stored_df = compacted.read()
    assert files_per_day(stored_df) == {date(2025, 1, 1): 3, None: 2}
    totals_df = stored_df.agg(F.count("*"), F.sum("source_rows"))
    assert rows(totals_df) == [(STORED_COUNT + 301, STORED_COUNT + 301 + copies)]


def test_compaction_handles_empty_batches_duplicates_null_keys_and_out_of_range_dates(
    spark, tmp_path
):
    history_table = compaction.compacted_table(spark, str(tmp_path))
    edge_cases_df = readings(
        spark, reading(0), reading(0, device_id=None), reading(None), reading(1)
    )
    beyond_year_9999 = F.when(
        F.col("reading_id") == 4, F.timestamp_seconds(F.lit(10**12))
    )
    edge_cases_df = edge_cases_df.withColumn(
        "event_time", F.coalesce(beyond_year_9999, "event_time")
    )
    for batch_df in (
        edge_cases_df.limit(0),
        edge_cases_df,
        edge_cases_df.unionByName(edge_cases_df),
    ):
        compaction.compact_history(batch_df, history_table)
    folders_before = history_table.current().folders
    compaction.compact_history(edge_cases_df.limit(0), history_table)
    assert history_table.current().folders == folders_before
    assert_rows(
        history_table.read()["reading_id", "source_rows"],
        [(1, 3), (2, 3), (3, 3), (4, 3)],
    )


def run_dedup_with_restart(
    spark, log_dir, first_batch: list[dict], second_batch: list[dict]
) -> tuple[DataFrame, list[list[Task]]]:
    """Deduplicate two batches with a restart in between. Return the output and per-batch tasks."""
    history_df = readings(
        spark,
        *first_batch,
        *({**row, "received_at": RESTART_TIME} for row in second_batch),
    )
    replay = Replay(history_df, "received_at", [RESTART_TIME])
    tasks_per_batch = []
    for name in ("first", "second"):
        with recorded_tasks(spark, log_dir / name) as tasks:
            replay.step(pass_first_arrivals, replay.topic.stream(), replay.output)
        tasks_per_batch.append(tasks)
    return HourlyBatchFolder(spark, replay.output).read(HISTORY_SCHEMA), tasks_per_batch


def make_fleet_readings(device_numbers: range) -> list[dict]:
    return [reading(0, device_id=f"unit {number}") for number in device_numbers]


def test_large_batch_is_shuffled_once_for_dedup_and_once_for_write(spark, tmp_path):
    with scoped_settings(spark, NO_BROADCAST):
        deduped_df, (first_tasks, second_tasks) = run_dedup_with_restart(
            spark,
            tmp_path,
            make_fleet_readings(range(50)),
            make_fleet_readings(range(900)),
        )
    assert_rows(
        deduped_df.select("reading_id"),
        [(n,) for n in (*range(1, 51), *range(101, 951))],
    )
    assert sum(task.read_rows for task in first_tasks) == 50
    assert sum(task.shuffled_rows for task in first_tasks) == 2 * 50
    assert sum(task.shuffled_rows for task in second_tasks) < 2.5 * 900


def test_small_batch_does_not_shuffle_stored_keys(spark, tmp_path):
    stored_records = make_fleet_readings(range(STORED_COUNT))
    late_records = make_fleet_readings(range(STORED_COUNT - 1, STORED_COUNT + 1))
    deduped_df, (_, second_tasks) = run_dedup_with_restart(
        spark, tmp_path, stored_records, late_records
    )
    assert deduped_df.count() == STORED_COUNT + 1
    assert sum(task.shuffled_rows for task in second_tasks) < 20


@pytest.mark.parametrize("stored", [1, 20_000])
def test_duplicate_readings_are_combined_before_shuffle(spark, tmp_path, stored):
    with scoped_settings(spark, NO_BROADCAST):
        duplicates = make_fleet_readings(range(1)) * 2000
        deduped_df, (_, second_tasks) = run_dedup_with_restart(
            spark, tmp_path, make_fleet_readings(range(stored)), duplicates
        )
    assert deduped_df.count() == stored
    assert sum(task.shuffled_rows for task in second_tasks) < stored + 1000


@pytest.mark.parametrize("copies", [1, 300])
def test_readings_with_null_device_or_time_are_deduplicated_by_id_across_batches(
    spark, tmp_path, copies
):
    null_device_reading = reading(0, device_id=None, reading_id=2)
    first_batch = [
        reading(0, reading_id=9, temperature=None),
        null_device_reading,
        null_device_reading,
    ]
    second_batch = [
        reading(0, reading_id=1),
        null_device_reading,
        reading(0, device_id=None, reading_id=3),
        reading(0, device_id="", reading_id=4),
        reading(None, reading_id=5),
        reading(None, device_id=None, reading_id=6),
    ]
    deduped_df, _ = run_dedup_with_restart(
        spark, tmp_path, first_batch, second_batch * copies
    )
    expected = [(9, None), *((reading_id, 30.0) for reading_id in range(2, 7))]
    assert_rows(deduped_df.select("reading_id", "temperature"), expected)


@pytest.mark.parametrize("sizes", [(0, 1), (1, 0)])
def test_empty_batch_emits_no_rows(spark, tmp_path, sizes):
    topic = FolderTopic(spark, f"{tmp_path}/topic", HISTORY_SCHEMA)
    output = f"{tmp_path}/passed"
    for size in sizes:
        segment = Location(spark, str(tmp_path / "segment"))
        write_parquet(readings(spark, reading(0)).limit(size), segment.path)
        topic.add_segment(segment)
        run_available_now(
            pass_first_arrivals,
            topic.stream(),
            output,
            checkpoint=str(tmp_path / "checkpoint"),
        )
    sink = HourlyBatchFolder(spark, output)
    assert (sink.last_batch(), rows(sink.read("reading_id bigint"))) == (1, [(1,)])


def test_daily_report_shuffles_compacted_history_once(spark, tmp_path, compacted):
    report_df = daily_overheating(compacted.read(), limit=20)
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert_rows(
            report_df,
            [
                (
                    "a",
                    date(2025, 1, 1),
                    STORED_COUNT,
                    STORED_COUNT,
                    at(STORED_COUNT - 1),
                    30.0,
                    1,
                )
            ],
        )
    assert STORED_COUNT <= sum(task.shuffled_rows for task in tasks) < 2 * STORED_COUNT
    assert "reading_id" not in physical_plan(report_df)


def test_daily_report_reflects_revisions_and_skips_missing_values(spark, tmp_path):
    history_table = compaction.compacted_table(spark, str(tmp_path))
    assert rows(daily_overheating(history_table.read())) == []
    temperatures = [40.0, None, math.nan, math.inf, 40.0, 40.0, 40.0]
    initial_records = [
        reading(minute, temperature=value)
        for minute, value in enumerate(temperatures, -1)
    ]
    null_key_records = [
        reading(0, device_id=None, temperature=50.0),
        reading(None, temperature=50.0),
    ]
    compaction.compact_history(
        readings(spark, *initial_records, *null_key_records), history_table
    )
    revision = reading(4, reading_id=99, temperature=10.0)
    compaction.compact_history(readings(spark, revision, revision), history_table)
    assert_rows(
        daily_overheating(history_table.read()),
        [
            ("a", date(2024, 12, 31), 1, 1, at(-1), 40.0, 1),
            ("a", date(2025, 1, 1), 8, 6, at(5), 30.0, 1),
        ],
    )
