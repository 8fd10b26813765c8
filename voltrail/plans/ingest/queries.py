"""Ingestion queries. Messages are streamed from the source table unless replayed in batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics.audits import archive_inventory, compare_stores
from voltrail.functions.times import TIME_PARTS, interval_number, utc
from voltrail.jobs.imports import import_dumps, import_json_lines
from voltrail.jobs.sql_service import DEFAULT_DATABASE, SqlService
from voltrail.operators.decode import (
    decode_envelope,
    encode_messages,
    normalize_messages,
)
from voltrail.operators.relational import flatten_struct
from voltrail.schema import MESSAGE_ID_COLUMNS, READING_COLUMNS, READING_SCHEMA
from voltrail.sources.catalog import register_table
from voltrail.sources.history import DAY_PARTITION_COLUMNS, DAY_PARTITION_TYPES
from voltrail.sources.tables import (
    load_readings,
    load_repartitioned_table,
    load_table,
    table_path,
)
from voltrail.sources.topics import EARLIEST, LATEST, FolderTopic, StoredTopic
from voltrail.storage.batches import BatchFolder, DailyBatchFolder
from voltrail.storage.folders import scratch_folder, unique_name
from voltrail.storage.serving import CatalogServingTable
from voltrail.streaming import callbacks, current_state, ingest, landing, validation
from voltrail.streaming.replay import Job, Replay, run_available_now

RESTART_AT = utc(2025, 1, 5, 18)
TAIL_STARTS_AT = utc(2025, 1, 5, 12)
DAILY_DELIVERIES = (utc(2025, 1, 5), utc(2025, 1, 6))

# Limit each micro-batch to a few splits per core, so a large backlog is committed incrementally.
BATCH_BYTES_PER_CORE = 256 * 2**20

DAILY_DEVICE_REQUEST = """
    SELECT device_id,
           concat(year, '-', month, '-', day) AS event_day,
           count(*) AS reading_count,
           count_if(temperature > 35) AS hot_count,
           count_if(status = 'fault') AS fault_count,
           count_if(size(alerts) > 0) AS alerting_count
    FROM landed_readings
    WHERE device_id IS NOT NULL
    GROUP BY device_id, year, month, day
"""


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize messages of any payload format to typed readings, flagging undecodable ones."""
    return normalize_messages(
        load_repartitioned_table(spark, data_dir, "telemetry_messages")
    )


def raw_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to an initially empty topic and land its keys and values as raw text."""
    replay = _build_replay(spark, data_dir)
    replay.topic.subscribe(LATEST, replay.checkpoint)
    replay.run(landing.land_raw, replay.topic, replay.output)
    return spark.read.schema(landing.RAW_SCHEMA).parquet(replay.output)


def live_tail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console output from tailing a topic that already has a backlog."""
    replay = _build_replay(spark, data_dir, [TAIL_STARTS_AT])
    replay.deliver()
    run_available_now(
        landing.tail_messages, replay.topic, replay.output, checkpoint=replay.checkpoint
    )
    replay.run(landing.tail_messages, replay.topic, replay.output)
    return BatchFolder(spark, replay.output).read(landing.RAW_SCHEMA)


def high_temperature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console output for payloads above 35 degrees, parsed with the declared schema."""
    topic = _stored_topic(spark, data_dir)
    output_path = scratch_folder(spark, "hot_readings")
    checkpoint = scratch_folder(spark, "checkpoint")
    run_available_now(
        landing.watch_temperature,
        topic,
        output_path,
        checkpoint=checkpoint,
        start=EARLIEST,
    )
    return BatchFolder(spark, output_path).read(landing.DECLARED_SCHEMA)


def backlog_replay_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the entire topic from the earliest offset, using the declared schema."""
    output_path = scratch_folder(spark, "backlog")
    _stream_in_place(spark, data_dir, landing.land_backlog, output_path)
    return flatten_struct(
        spark.read.schema(landing.BACKLOG_SCHEMA).parquet(output_path), "value"
    )


def partitioned_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed readings with their time part columns, partitioned by event day."""
    output_path = scratch_folder(spark, "landed")
    _stream_in_place(spark, data_dir, landing.land_readings, output_path)
    landed = spark.read.schema(landing.LANDED_SCHEMA).parquet(output_path)
    return landed.select(*READING_COLUMNS, *TIME_PARTS)


def json_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream as JSON and summarize each daily partition."""
    output_path = scratch_folder(spark, "json_archive")
    _stream_in_place(spark, data_dir, landing.archive_json, output_path)
    return archive_inventory(
        landing.read_json_archive(spark, output_path), DAY_PARTITION_COLUMNS
    )


def validated_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation result, read from the accepted and quarantine tables."""
    accepted_path = scratch_folder(spark, "accepted")
    quarantine_path = scratch_folder(spark, "quarantine")
    _stream_in_place(
        spark, data_dir, validation.ingest_validated, accepted_path, quarantine_path
    )
    validation_results = validation.Quarantine(
        spark, quarantine_path, accepted_path
    ).verdicts()
    return validation_results.select(*MESSAGE_ID_COLUMNS, "verdict")


def serving_and_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one stream to a serving table and an archive, then compare their per-device metrics."""
    serving_path = scratch_folder(spark, "serving")
    archive_path = scratch_folder(spark, "archive")
    serving = CatalogServingTable(
        spark, DEFAULT_DATABASE, unique_name("serving"), serving_path
    )
    _stream_in_place(spark, data_dir, ingest.serve_and_archive, serving, archive_path)
    archived = DailyBatchFolder(spark, archive_path).read(READING_SCHEMA)
    return compare_stores({"serving": serving.read(), "archive": archived})


def ingest_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stream, register it in the catalog and run the daily dashboard query."""
    output_path = scratch_folder(spark, "landed")
    _stream_in_place(spark, data_dir, landing.land_readings, output_path)
    register_table(
        spark,
        DEFAULT_DATABASE,
        "landed_readings",
        output_path,
        schema=READING_SCHEMA,
        partitions=DAY_PARTITION_TYPES,
    )
    return SqlService(spark).query(DAILY_DEVICE_REQUEST)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply operator-defined alert rules to the message stream and return the alert table."""
    rules = load_table(spark, data_dir, "alert_rules")
    output_path = scratch_folder(spark, "alerts")
    _stream_in_place(spark, data_dir, ingest.raise_rule_alerts, rules, output_path)
    return spark.read.schema(ingest.ALERT_SCHEMA).parquet(output_path)


def stream_row_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a logging callback on the executors for each message and return the log."""
    topic = _stored_topic(spark, data_dir)
    log_path = scratch_folder(spark, "message_log")
    checkpoint = scratch_folder(spark, "checkpoint")
    logger = callbacks.message_log(spark, log_path)
    run_available_now(callbacks.for_each_message, topic, logger, checkpoint=checkpoint)
    return callbacks.read_message_log(spark, log_path)


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress metrics recorded by a landing job over three daily batches."""
    replay = _build_replay(spark, data_dir, DAILY_DELIVERIES)
    monitoring_path = replay.path("monitoring")
    delivery_no = interval_number("broker_time", DAILY_DELIVERIES)
    replay.run(
        ingest.land_monitored, replay.topic, replay.output, monitoring_path, delivery_no
    )
    return ingest.build_progress_report(
        BatchFolder(spark, monitoring_path).read(ingest.PROGRESS_SCHEMA)
    )


def device_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current state, seeded from the history and upserted from the stream."""
    output_path = scratch_folder(spark, "states")
    states = current_state.get_device_states_table(spark, output_path)
    current_state.seed_device_states(load_readings(spark, data_dir), states)
    _stream_in_place(spark, data_dir, current_state.upsert_device_states, output_path)
    return current_state.read_device_states(spark, output_path)


def history_dump_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import readings from history dumps, with one rejected row per malformed file."""
    dumps = load_repartitioned_table(spark, data_dir, "history_dumps")
    imported = import_dumps(dumps, scratch_folder(spark, "imported_dumps"))
    return imported.select("dump_id", "record_no", "rejected", *READING_COLUMNS)


def quoted_lines_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import readings from JSON Lines files in the legacy quoted format, flagging malformed lines."""
    lines = load_repartitioned_table(spark, data_dir, "quoted_lines")
    imported = import_json_lines(lines, scratch_folder(spark, "imported_lines"))
    return imported.select("file_id", "decodable", *READING_COLUMNS)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored readings to a topic in the wire format and read the messages back."""
    topic = FolderTopic(spark, scratch_folder(spark, "published"))
    topic.publish(
        encode_messages(load_repartitioned_table(spark, data_dir, "readings"))
    )
    return decode_envelope(topic.read())


def _build_replay(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = (RESTART_AT,)
) -> Replay:
    messages = load_repartitioned_table(spark, data_dir, "telemetry_messages")
    return Replay(messages, "broker_time", cuts, _batch_bytes(spark))


def _stream_in_place(
    spark: SparkSession, data_dir: str, job: Job, *arguments: object
) -> None:
    """Process the backlog, then restart from the checkpoint to pick up any newly added files."""
    topic = _stored_topic(spark, data_dir)
    checkpoint = scratch_folder(spark, "checkpoint")
    for _ in range(2):
        run_available_now(job, topic, *arguments, checkpoint=checkpoint)


def _stored_topic(spark: SparkSession, data_dir: str) -> StoredTopic:
    return StoredTopic(
        spark, table_path(data_dir, "telemetry_messages"), _batch_bytes(spark)
    )


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
