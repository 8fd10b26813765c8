"""Pipeline integration tests: landing, compaction, replays and SQL over maintained tables."""

from __future__ import annotations

import json
import re
from datetime import date
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, messages, payload, reading, readings, table
from tests.support.compare import assert_rows, physical_plan, rows
from tests.support.crashes import crash_after
from voltrail.functions.payloads import AddedField
from voltrail.functions.times import utc
from voltrail.jobs import backfill, compaction, tiering
from voltrail.jobs.sql_service import SqlService, create_history_service
from voltrail.operators.decode import decode_stream_readings
from voltrail.plans.lake.queries import topic_to_history_report
from voltrail.schema import HISTORY_SCHEMA
from voltrail.sources.catalog import register_table
from voltrail.sources.topics import FolderTopic, KafkaTopic
from voltrail.sources.versions import register_versioned_table
from voltrail.storage.batches import BatchFolder, DailyBatchFolder, HourlyBatchFolder
from voltrail.storage.files import write_parquet
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming import (
    aggregates,
    changes,
    deduplicate,
    guarded_windows,
    landing,
    offline,
)
from voltrail.streaming.history import land_history
from voltrail.streaming.replay import Replay, run_available_now
from voltrail.streaming.validation import Quarantine, ingest_validated

DAY_MINUTES = 24 * 60


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def run(topic, tmp_path):
    return lambda job, *args: run_available_now(
        job, topic, *args, checkpoint=str(tmp_path / "checkpoint")
    )


def make_topic_message(broker_time, partition: int, offset: int, value: str) -> dict:
    position = {"partition_id": partition, "msg_offset": offset}
    return {**position, "broker_time": broker_time, "msg_value": value.encode()}


def test_topic_to_history_report_uses_latest_revision_across_partitions(
    spark, tmp_path
):
    late_arrival = utc(2025, 1, 6)
    topics = {
        "telemetry_messages": [
            make_topic_message(at(1), 0, 900, payload(0, temperature=30)),
            make_topic_message(at(2), 1, 5, payload(0, temperature=40)),
            make_topic_message(at(3), 0, 901, payload(1, temperature=20)),
            make_topic_message(at(21), 0, 902, payload(20, temperature=50)),
            make_topic_message(late_arrival, 1, 6, payload(20, temperature=None)),
            make_topic_message(at(4), 0, 903, payload(timestamp=None)),
            make_topic_message(at(5), 0, 904, "junk"),
        ],
        "commissioning_messages": [
            make_topic_message(at(3), 7, 7, payload(1, temperature=99)),
            make_topic_message(
                late_arrival, 7, 8, payload(DAY_MINUTES, temperature=36)
            ),
        ],
    }
    for name, records in topics.items():
        write_parquet(table(spark, name, records), f"{tmp_path}/{name}.parquet")
    assert_rows(
        topic_to_history_report(spark, str(tmp_path)),
        [
            ("a", date(2025, 1, 1), 6, 3, late_arrival, 30.0, 1),
            ("a", date(2025, 1, 2), 1, 1, late_arrival, 36.0, 1),
        ],
    )


def test_landed_ids_increase_monotonically_across_tasks_batches_and_crash(
    spark, topic, run, tmp_path
):
    landing_folder = DailyBatchFolder(spark, str(tmp_path / "landed"))
    payloads = [payload(n % 3 * DAY_MINUTES, voltage=n) for n in range(30)]
    with patch("voltrail.streaming.history._TASK_ROWS", 6):
        topic.publish(messages(spark, *payloads[:20]).coalesce(1))
        with crash_after(BatchFolder, "stage"):
            run(land_history, landing_folder.location.path)
        topic.publish(messages(spark, *payloads[20:]).coalesce(1))
        run(land_history, landing_folder.location.path)
    stored_df = (
        landing_folder.read(HISTORY_SCHEMA)
        .dropDuplicates(["reading_id"])
        .orderBy("reading_id")
    )
    assert [row.voltage for row in stored_df.collect()] == list(range(30))

    compacted = compaction.compacted_table(spark, str(tmp_path / "compacted"))
    for _ in range(2):
        compaction.compact_landed(landing_folder, compacted)
    assert rows(compacted.read().select("voltage", "source_rows")) == [
        (27, 10),
        (28, 10),
        (29, 10),
    ]


def test_compaction_tracks_progress_per_landing_folder(spark, tmp_path):
    compacted = compaction.compacted_table(spark, str(tmp_path / "compacted"))
    for site in "ab":
        landing_folder = DailyBatchFolder(spark, str(tmp_path / site))
        history_df = readings(spark, reading(0, device_id=site))
        landing_folder.append(
            history_df.withColumn("event_day", F.lit(date(2025, 1, 1))), 0
        )
        compaction.compact_landed(landing_folder, compacted)
    assert rows(compacted.read().select("device_id")) == [("a",), ("b",)]


def test_compaction_rejects_readings_without_ids(spark, tmp_path):
    history_df = readings(spark, reading(0))
    compacted = compaction.compacted_table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lack reading_id"):
        compaction.compact_history(history_df.drop("reading_id"), compacted)
    with pytest.raises(Exception, match="has no reading_id"):
        compaction.compact_history(
            readings(spark, reading(0, reading_id=None)), compacted
        )
    assert compacted.current().number == 0


def test_registered_table_reflects_compactions_and_backfills_that_rewrite_only_affected_days(
    spark, tmp_path
):
    compacted = compaction.compacted_table(spark, str(tmp_path))
    register_versioned_table(compacted, "routes", "history")
    service = SqlService(spark, "routes")

    def query_temperatures() -> list[float]:
        return [
            value for (value,) in rows(service.typed("SELECT temperature FROM history"))
        ]

    assert query_temperatures() == []
    initial_readings = [
        reading(0, temperature=1),
        reading(None, temperature=2),
        reading(DAY_MINUTES),
    ]
    compaction.compact_history(readings(spark, *initial_readings), compacted)
    first_day_folders = compacted.current().folders_of(["2025-01-01"])
    revision_df = readings(spark, reading(DAY_MINUTES, reading_id=9, temperature=3))
    compaction.compact_history(revision_df, compacted)
    assert query_temperatures() == [1, 2, 3]

    dump = f"[{payload(DAY_MINUTES, temperature=4)}, {payload(DAY_MINUTES + 1, temperature=5)}]"
    dumps_df = table(
        spark,
        "history_dumps",
        [{"dump_id": 1, "exported_at": at(0), "dump_text": dump}],
    )
    backfill.backfill_compacted(dumps_df, compacted)
    compaction.compact_history(revision_df, compacted)
    assert query_temperatures() == [1, 2, 4, 5]
    assert compacted.current().folders_of(["2025-01-01"]) == first_day_folders

    count_df = create_history_service(spark, str(tmp_path)).typed(
        "SELECT count(*) FROM readings"
    )
    assert rows(count_df) == [(compacted.read().count(),)]
    with pytest.raises(ValueError, match="retired"):
        create_history_service(spark, compacted.data.path)
    with pytest.raises(ValueError, match="other columns"):
        backfill.merged_table(spark, str(tmp_path)).read()


def test_registered_tiers_do_not_double_count_rows_during_interrupted_archival(
    spark, tmp_path
):
    recent, archive = (
        tiering.tier_table(spark, str(tmp_path / name)) for name in ("new", "old")
    )
    tiering.store_readings(readings(spark, reading(0), reading(0), reading(10)), recent)
    with crash_after(VersionedTable, "commit"):
        tiering.archive_before(at(5), recent, archive)
    tiering.register_tiers(recent, archive, "routes", "tiers")
    assert spark.table("routes.tiers").count() == 3
    tiering.store_readings(readings(spark, reading(1)), recent)
    assert spark.table("routes.tiers").count() == 4
    tiering.archive_before(at(5), recent, archive)
    assert (spark.table("routes.tiers").count(), archive.read().count()) == (4, 3)


@pytest.mark.parametrize(
    "crashing", [(VersionedTable, "commit"), (BatchFolder, "stage")]
)
def test_interrupted_quarantine_replay_moves_each_message_exactly_once(
    spark, topic, run, tmp_path, crashing
):
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "held")
    topic.publish(
        messages(
            spark, payload(), payload(voltage=410), payload(voltage=410, status="")
        )
    )
    run(ingest_validated, accepted_path, quarantine_path)
    with crash_after(*crashing):
        Quarantine(spark, quarantine_path, accepted_path).replay(
            1, {"voltage": (360, 410)}
        )
    topic.publish(messages(spark, payload(voltage=415)))
    run(ingest_validated, accepted_path, quarantine_path)

    quarantine = Quarantine(spark, quarantine_path, accepted_path)
    for replay_id, low, high in ((1, 360, 410), (2, 405, 420), (3, 405, 420)):
        quarantine.replay(replay_id, {"voltage": (low, high)})
    assert_rows(
        quarantine.verdicts().select("first_verdict", "verdict", "accepted_in"),
        [
            ("accepted", "accepted", 0),
            ("out_of_range", "accepted", 1),
            ("out_of_range", "accepted", 2),
            ("out_of_range", "bad_status", None),
        ],
    )
    partition_df = spark.read.parquet(f"{accepted_path}/event_day=2025-01-01")
    assert rows(partition_df.select("voltage")) == [(380,), (410,), (415,)]


def test_added_fields_appear_in_catalog_without_rewriting_existing_files(
    spark, topic, run, tmp_path
):
    output = tmp_path / "landed"
    topic.publish(messages(spark, payload(tag="early")))
    run(landing.land_readings, str(output))
    register_table(spark, "routes", "landed", str(output))
    existing_files = {file: file.read_bytes() for file in output.rglob("*.parquet")}

    racks = [{"heat": "21.5"}, {"heat": "n/a"}, [{"heat": 1}], json.dumps({"heat": 1})]
    payloads = [payload(tag="v2"), *(payload(tag=2, rack=rack) for rack in racks)]
    topic.publish(messages(spark, *payloads))
    added_fields = [
        AddedField("tag", ("tag",)),
        AddedField("heat", ("rack", "heat"), is_measure=True),
    ]
    run(landing.land_readings, str(output), added_fields)
    landed_df = spark.table(register_table(spark, "routes", "landed", str(output)))
    assert_rows(
        landed_df.select("tag", "heat"),
        [("v2", None), (None, 21.5), *[(None, None)] * 4],
    )
    assert all(file.read_bytes() == content for file, content in existing_files.items())


def test_future_timestamps_are_counted_but_do_not_close_windows_across_crash(spark):
    history_df = readings(
        spark,
        reading(1),
        reading(9000, device_id="fast", received_at=at(1)),
        reading(4, device_id=None, received_at=at(2), temperature=None),
        reading(2, received_at=at(10), temperature=40.0),
        reading(15),
        reading(3, received_at=at(30)),
        reading(5, received_at=at(30)),
        reading(20, received_at=at(30)),
    )
    replay = Replay(history_df, "received_at", [at(10), at(30)])
    job_args = (
        guarded_windows.emit_guarded_window_metrics,
        replay.topic.stream(),
        replay.output,
    )
    replay.step(*job_args)
    with crash_after(VersionedTable, "commit"):
        replay.step(*job_args)
    replay.run(*job_args)
    assert_rows(
        BatchFolder(spark, replay.output).read(guarded_windows.GUARDED_WINDOW_SCHEMA),
        [
            ("a", at(0), 2, 0, 30.0, 40.0, 35.0, 5000.0),
            (None, at(0), 1, 1, None, None, None, 5000.0),
            ("a", at(5), 1, 0, 30.0, 30.0, 30.0, 5000.0),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        aggregates.emit_window_metrics,
        guarded_windows.emit_guarded_window_metrics,
        changes.emit_overheat_transitions,
        changes.emit_live_updates,
        offline.emit_offline_notices,
        deduplicate.pass_first_arrivals,
    ],
)
def test_jobs_requiring_arrival_order_reject_batch_size_limits(spark, tmp_path, job):
    session = MagicMock()
    checkpoint = str(tmp_path / "checkpoint")
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    reader = session.readStream.format.return_value.options.return_value
    reader.load.return_value = spark.readStream.schema(schema).parquet(str(tmp_path))
    for limited_topic in (
        KafkaTopic(session, "one:9092", "telemetry", max_batch_messages=10),
        FolderTopic(spark, str(tmp_path / "topic"), max_batch_bytes=10),
    ):
        stream_df = decode_stream_readings(
            limited_topic.subscribe("earliest", checkpoint)
        )
        with pytest.raises(ValueError, match="order of arrival"):
            job(stream_df, str(tmp_path / "output"), checkpoint=checkpoint)


def test_state_read_per_batch_stays_bounded_throughout_day(spark, tmp_path):
    state_store = HourlyBatchFolder(spark, str(tmp_path))
    rows_read = []
    files_listed = []
    for batch_id in range(24):
        # Each batch has an hour of readings, plus one reading that arrives two hours late.
        minute = F.when(F.col("id") < 60, F.col("id")).otherwise(-90) + 60 * batch_id
        batch_df = spark.range(0, 61, 1, 1).withColumn(
            "data_time", F.timestamp_seconds(60 * minute)
        )
        state_df = state_store.read_around("id bigint", batch_df)
        rows_read.append(state_df.count())
        files_listed.append(len(state_df.inputFiles()))
        state_store.append(batch_df, batch_id)
    assert rows_read[2:] == files_listed[2:] == [1] * 22
    assert re.search(r"PushedFilters: \[[^\]]*data_time", physical_plan(state_df))
