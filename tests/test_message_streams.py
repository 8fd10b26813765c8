"""Tests for message streams: starting offsets, restarts, crash recovery and console output."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, messages, payload, reading, readings
from tests.support.compare import assert_rows, connect_duckdb, collect_records, rows
from tests.support.crashes import crash_after
from voltrail.functions.times import TIME_PARTS
from voltrail.plans.ingest.queries import stream_progress_report
from voltrail.schema import READING_COLUMNS, READING_SCHEMA
from voltrail.sources.catalog import register_table
from voltrail.sources.topics import FolderTopic, StoredTopic
from voltrail.storage.batches import BatchFolder
from voltrail.storage.serving import CatalogServingTable
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming import callbacks, current_state, ingest, landing, validation
from voltrail.streaming.replay import run_available_now


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(topic, tmp_path):
    def run_job(job, *args, **kwargs):
        run_available_now(
            job, topic, *args, checkpoint=str(tmp_path / "checkpoint"), **kwargs
        )

    return run_job


@pytest.mark.parametrize(
    ("start", "expected"), [("latest", "bcc"), ("earliest", "abcc")]
)
def test_starting_offset_applies_to_first_run_and_restarts_are_exactly_once(
    spark, topic, output, run, start, expected
):
    topic.publish(messages(spark, "a"))
    for values in ("b", "cc"):
        run(landing.land_raw, output, start=start)
        topic.publish(messages(spark, *values))
    for _ in range(2):
        run(landing.land_raw, output, start=start)
    assert rows(spark.read.parquet(output)) == [(None, value) for value in expected]


def test_processing_time_trigger_picks_up_new_messages(spark, topic, output, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    query = landing.land_raw(
        topic, output, checkpoint=checkpoint, interval="100 milliseconds"
    )
    try:
        for value in "ab":
            topic.publish(messages(spark, value))
            # Wait twice: a poll that started before the publish can end the first wait early.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(spark.read.parquet(output)) == [(None, "a"), (None, "b")]


def test_console_limits_rows_but_transcript_keeps_all(
    spark, topic, output, run, capsys
):
    hot_payloads = [payload(temperature=35.1, device_id="hot-unit")] * 30
    topic.publish(
        messages(
            spark,
            *hot_payloads,
            payload(temperature=35),
            payload(temperature="41.2"),
            "{",
        )
    )
    run(landing.watch_temperature, output, start="earliest")
    assert capsys.readouterr().out.count("hot-unit") == 20
    assert (
        rows(BatchFolder(spark, output).read("device_id string"))
        == [("hot-unit",)] * 30
    )


@pytest.mark.parametrize("keeps_transcript", [False, True])
def test_tail_prints_untruncated_values_and_omitted_row_count(
    spark, topic, output, run, tmp_path, capsys, keeps_transcript
):
    topic.publish(messages(spark, *[payload()] * 5))
    run(
        landing.tail_messages,
        output if keeps_transcript else None,
        start="earliest",
        max_rows=3,
    )
    stdout = capsys.readouterr().out
    assert stdout.count(payload()) == 3
    assert "Batch 0: 5 rows, 2 not shown" in stdout
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


@pytest.mark.parametrize("grain", ["year", "second"])
def test_partition_grain_only_affects_directory_layout(
    spark, topic, output, run, tmp_path, grain
):
    topic.publish(messages(spark, payload(62.05), payload(timestamp=None), "junk"))
    run(landing.land_readings, output, grain=grain)
    time_values = ("2025", "01", "01", "01", "02", "03")
    partition_dirs = [f"{name}={value}" for name, value in zip(TIME_PARTS, time_values)]
    assert list(
        tmp_path.joinpath(
            "output", *partition_dirs[: TIME_PARTS.index(grain) + 1]
        ).glob("*.parquet")
    )
    landed_df = spark.read.schema(landing.LANDED_SCHEMA).parquet(output)
    assert_rows(landed_df.select(*TIME_PARTS), [time_values, (None,) * 6])


def test_registered_stream_table_ignores_orphan_files(
    spark, topic, output, run, tmp_path
):
    topic.publish(messages(spark, payload()))
    run(landing.land_readings, output)
    (data_file,) = (tmp_path / "output").rglob("*.parquet")
    data_file.with_name("part-orphan.parquet").write_bytes(data_file.read_bytes())
    table_name = register_table(spark, "streams_test", "landed", output)
    assert rows(spark.sql(f"SHOW PARTITIONS {table_name}")) == [
        ("year=2025/month=01/day=01",)
    ]
    assert rows(spark.table(table_name).select("device_id", "month", "hour")) == [
        ("a", "01", "00")
    ]


def test_json_archive_preserves_all_fields_and_timestamp_precision(
    spark, topic, output, run, tmp_path
):
    topic.publish(messages(spark, '{"timestamp":"2025-01-01T00:00:00.000006Z"}'))
    run(landing.archive_json, output, grain="hour")
    (json_file,) = tmp_path.glob("output/year=2025/month=01/day=01/hour=00/*.json")
    assert tuple(json.loads(json_file.read_text())) == READING_COLUMNS
    (record,) = collect_records(landing.read_json_archive(spark, output, "hour"))
    assert record["event_time"] == at(0).replace(microsecond=6)


def test_crash_between_table_and_quarantine_writes_routes_each_message_once(
    spark, topic, output, run, tmp_path
):
    quarantine_path = str(tmp_path / "quarantine")
    topic.publish(
        messages(
            spark, payload(), b"\xff", payload(voltage=400.01), payload(voltage=400)
        )
    )
    with crash_after(BatchFolder, "append"):
        run(validation.ingest_validated, output, quarantine_path)
    run(validation.ingest_validated, output, quarantine_path)
    assert rows(spark.read.parquet(output).select("voltage")) == [(380.0,), (400.0,)]
    assert_rows(
        spark.read.parquet(quarantine_path).select("msg_value", "verdict"),
        [(b"\xff", "undecodable"), (payload(voltage=400.01).encode(), "out_of_range")],
    )


@pytest.mark.parametrize("crashing", [BatchFolder, CatalogServingTable])
def test_serving_table_and_archive_are_consistent_after_crash(
    spark, topic, output, run, tmp_path, crashing
):
    serving_table = CatalogServingTable(
        spark, "streams_test", "serving", str(tmp_path / "serving")
    )
    topic.publish(messages(spark, payload(), payload(), "junk"))
    with crash_after(crashing, "append"):
        run(ingest.serve_and_archive, serving_table, output)
    topic.publish(messages(spark, payload(1)))
    run(ingest.serve_and_archive, serving_table, output)
    assert serving_table.read().count() == 3
    assert rows(serving_table.read()) == rows(
        BatchFolder(spark, output).read(READING_SCHEMA)
    )


def test_existing_output_rejects_new_checkpoint(spark, output, run):
    BatchFolder(spark, output).append(spark.range(1), 0)
    with pytest.raises(ValueError, match="another checkpoint"):
        run(landing.tail_messages, output)


def test_stale_or_replayed_readings_do_not_change_device_state(
    spark, topic, output, run
):
    history_df = readings(spark, reading(5), reading(5, device_id="b"))
    current_state.seed_device_states(
        history_df, current_state.get_device_states_table(spark, output)
    )
    topic.publish(
        messages(
            spark, payload(4, status="older"), payload(5, device_id="b", status="tie")
        )
    )
    with crash_after(VersionedTable, "commit"):
        run(current_state.upsert_device_states, output)
    run(current_state.upsert_device_states, output)
    current_state.seed_device_states(
        history_df, current_state.get_device_states_table(spark, output)
    )
    assert_rows(
        current_state.read_device_states(spark, output).select(
            "device_id", "status", "origin"
        ),
        [("a", "operational", "history"), ("b", "tie", "stream")],
    )


def test_upsert_breaks_event_time_ties_by_partition_then_offset(
    spark, output, tmp_path
):
    messages_df = messages(
        spark, *(payload(status=status) for status in ("first", "second", "third"))
    )
    partitioned_df = messages_df.withColumn(
        "partition_id", (F.col("msg_offset") < 2).cast("bigint")
    )
    partitioned_df.write.parquet(str(tmp_path / "messages"))
    stored_topic = StoredTopic(spark, str(tmp_path / "messages"))
    run_available_now(
        current_state.upsert_device_states,
        stored_topic,
        output,
        checkpoint=str(tmp_path / "progress"),
    )
    assert rows(current_state.read_device_states(spark, output).select("status")) == [
        ("second",)
    ]


def test_for_each_message_accepts_plain_function(spark, topic, run, tmp_path):
    topic.publish(messages(spark, "first", "second"))
    run(
        callbacks.for_each_message,
        lambda message: (tmp_path / f"{message.value}.seen").touch(),
    )
    assert sorted(file.stem for file in tmp_path.glob("*.seen")) == ["first", "second"]


def test_message_log_is_deduplicated_on_read(spark, topic, tmp_path):
    values = ["a\r\nb", "", None, "x" * 100_000, ""]
    log_path = str(tmp_path / "the log")
    topic.publish(messages(spark, *values))
    for attempt in "12":
        logger = callbacks.message_log(spark, log_path)
        run_available_now(
            callbacks.for_each_message,
            topic,
            logger,
            checkpoint=str(tmp_path / attempt),
        )
    assert_rows(
        callbacks.read_message_log(spark, log_path).select("value"),
        [(value,) for value in values],
    )


def test_progress_is_recorded_once_per_batch_after_crash(
    spark, topic, output, run, tmp_path
):
    monitoring_path = str(tmp_path / "monitoring")
    topic.publish(messages(spark, "{}", None, "é"))
    with crash_after(BatchFolder, "append"):
        run(ingest.land_monitored, output, monitoring_path)
    topic.publish(messages(spark, "{}"))
    run(ingest.land_monitored, output, monitoring_path)
    report_df = ingest.build_progress_report(
        BatchFolder(spark, monitoring_path).read(ingest.PROGRESS_SCHEMA)
    )
    counts_df = report_df.drop("last_broker_time", "processing_seconds")
    assert rows(counts_df) == [(1, 3, 4, 2, 3), (2, 1, 2, 0, 4)]
    assert spark.read.parquet(output).count() == 4


def test_progress_report_accounts_for_every_message(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT 1 + (broker_time >= '2025-01-05 00:00:00Z')::INT
                 + (broker_time >= '2025-01-06 00:00:00Z')::INT AS delivery,
               count(*) AS messages,
               sum(octet_length(msg_value))::BIGINT AS bytes,
               count(*) FILTER (
                   try(json_type(decode(msg_value, 'replace'))) IS DISTINCT FROM 'OBJECT'
               ) AS undecodable,
               max(broker_time) AS last_time,
               (sum(count(*)) OVER (ORDER BY delivery))::BIGINT AS so_far
        FROM telemetry_messages
        GROUP BY delivery
        """)
    report_df = stream_progress_report(spark, data_dir)
    assert_rows(report_df.drop("processing_seconds"), rows(expected.to_arrow_table()))
    assert all(row["processing_seconds"] > 0 for row in collect_records(report_df))
