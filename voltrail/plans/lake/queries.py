"""Queries that verify table consistency across updates, failures, limit changes and schema evolution."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.analytics.thermal import daily_overheating
from voltrail.functions.payloads import AddedField
from voltrail.functions.times import utc
from voltrail.jobs import backfill, compaction, older_lines, rollup, tiering
from voltrail.jobs.sql_service import DEFAULT_DATABASE, SqlService
from voltrail.operators.decode import decode_message_readings
from voltrail.operators.relational import split_at, union_labelled
from voltrail.schema import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_ID_SCHEMA,
    READING_SCHEMA,
    SOURCE_COLUMN,
)
from voltrail.session import small_split_settings
from voltrail.sources.catalog import register_table
from voltrail.sources.history import DAY_PARTITION_TYPES
from voltrail.sources.tables import load_readings, load_repartitioned_table, table_path
from voltrail.sources.topics import MergedTopics, StoredTopic
from voltrail.sources.versions import register_versioned_table
from voltrail.storage.batches import BatchFolder, DailyBatchFolder
from voltrail.storage.files import materialize
from voltrail.storage.folders import Location, scratch_folder
from voltrail.streaming import current_state, guarded_windows, landing, validation
from voltrail.streaming.history import land_history
from voltrail.streaming.replay import Replay, run_available_now

TOPICS = ("telemetry_messages", "commissioning_messages")
DAILY_DELIVERIES = (utc(2025, 1, 5), utc(2025, 1, 6))
NOON_RESTART = (utc(2025, 1, 5, 12),)
HISTORY_DELIVERIES = (utc(2024, 12, 31), utc(2025, 1, 3))
SECOND_LOAD_FROM = utc(2025, 1, 3)
ARCHIVE_BEFORE = utc(2025, 1, 2, 12)

RAISED_LOAD = {"voltage": (360.0, 420.0), "power_output": (4500.0, 6500.0)}
UNHEATED_ROOM = {"temperature": (10.0, 40.0)}
NEW_FIELDS = (
    AddedField("firmware", ("firmware",)),
    AddedField("rack_temperature", ("rack", "temperature"), is_measure=True),
)
EVOLVED_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, device_id string, event_time timestamp, temperature double, "
    "firmware string, rack_temperature double"
)

UNIT_OVERVIEW_REQUEST = """
    WITH history AS (
        SELECT device_id,
               count(*) AS history_count,
               avg(temperature) FILTER (WHERE abs(temperature) < double('inf')) AS mean_temperature
        FROM compacted_history
        WHERE device_id IS NOT NULL AND event_day IS NOT NULL
        GROUP BY device_id
    ),
    summary AS (
        SELECT device_id, count(*) AS hours, sum(reading_count) AS readings
        FROM hourly_summary
        GROUP BY device_id
    )
    SELECT device_id, history_count, mean_temperature,
           zeroifnull(hours) AS summary_hours,
           zeroifnull(readings) AS summary_count,
           event_time AS latest_time,
           status AS latest_status
    FROM history LEFT JOIN summary USING (device_id) LEFT JOIN unit_states USING (device_id)
"""
DAILY_CONTENT_REQUEST = """
    SELECT data_day,
           count(*) AS row_count,
           count(DISTINCT device_id) AS device_count,
           avg(if(abs(temperature) < double('inf'), temperature, NULL)) AS mean_temperature
    FROM tiered_history
    GROUP BY data_day
"""
REPORTED_ALERTS_REQUEST = """
    WITH records AS (
        SELECT 'telemetry_messages' AS source_name,
               device_id, event_time, temperature, status, alerts
        FROM archived_readings
        UNION ALL
        SELECT 'quoted_lines', device_id, event_time, temperature, status, alerts
        FROM older_readings
    )
    SELECT source_name, date(event_time) AS event_day, alert_name,
           count(*) AS record_count,
           count(DISTINCT device_id) AS device_count,
           count_if(status = 'fault') AS fault_count,
           max(event_time) AS last_time,
           avg(temperature) AS mean_temperature
    FROM records LATERAL VIEW OUTER explode(array_except(alerts, array(NULL))) AS alert_name
    GROUP BY ALL
"""


def topic_to_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics into the history table, compact it and report daily overheating."""
    replay = Replay(
        _load_combined_messages(spark, data_dir), "broker_time", NOON_RESTART
    )
    compacted = compaction.compacted_table(spark, replay.path("compacted"))
    while replay.has_more():
        replay.step(land_history, replay.topic, replay.output)
        compaction.compact_landed(DailyBatchFolder(spark, replay.output), compacted)
    # Compacted rows are already deduplicated, so each task holds its entire input split in memory.
    with small_split_settings(spark):
        return materialize(daily_overheating(compacted.read()), "daily_overheating")


def maintained_tables_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the history, summary and state tables after each incremental load and a backfill."""
    history = compaction.compacted_table(spark, scratch_folder(spark, "compacted"))
    summary = rollup.rollup_table(spark, scratch_folder(spark, "hourly_rollup"))
    states = current_state.get_device_states_table(
        spark, scratch_folder(spark, "states")
    )
    register_versioned_table(history, DEFAULT_DATABASE, "compacted_history")
    register_versioned_table(summary, DEFAULT_DATABASE, "hourly_summary")
    register_versioned_table(states, DEFAULT_DATABASE, "unit_states")

    service, results = SqlService(spark), {}
    batches = split_at(
        load_readings(spark, data_dir), "received_at", HISTORY_DELIVERIES
    )
    for batch_number, batch_df in enumerate(batches, start=1):
        compaction.compact_history(batch_df, history)
        rollup.merge_delivery(batch_df, batch_number, summary)
        current_state.seed_device_states(batch_df, states)
        results[batch_number] = _materialize_query(service, UNIT_OVERVIEW_REQUEST)
    backfill.backfill_compacted(
        load_repartitioned_table(spark, data_dir, "history_dumps"), history
    )
    results[len(batches) + 1] = _materialize_query(service, UNIT_OVERVIEW_REQUEST)
    return _union_stage_results(results, "stage_no")


def tiered_history_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily metrics across both tiers before, during and after an interrupted archive job."""
    recent = tiering.tier_table(spark, scratch_folder(spark, "recent"))
    archive = tiering.tier_table(spark, scratch_folder(spark, "archive"))
    tiering.register_tiers(recent, archive, DEFAULT_DATABASE, "tiered_history")
    first_batch, second_batch = split_at(
        load_readings(spark, data_dir), "received_at", [SECOND_LOAD_FROM]
    )
    steps = {
        "loaded": lambda: tiering.store_readings(first_batch, recent),
        "stopped": lambda: tiering.copy_to_archive(ARCHIVE_BEFORE, recent, archive),
        "moved": lambda: tiering.archive_before(ARCHIVE_BEFORE, recent, archive),
        "appended": lambda: tiering.store_readings(second_batch, recent),
    }
    service, results = SqlService(spark), {}
    for stage, step in steps.items():
        step()
        results[stage] = _materialize_query(service, DAILY_CONTENT_REQUEST)
    return _union_stage_results(results)


def json_archive_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily reported alerts from external tables over the JSON archive and legacy files."""
    archive_path = scratch_folder(spark, "json_archive")
    legacy_path = scratch_folder(spark, "older_lines")
    topic = StoredTopic(spark, table_path(data_dir, "telemetry_messages"))
    run_available_now(
        landing.archive_json,
        topic,
        archive_path,
        checkpoint=scratch_folder(spark, "checkpoint"),
    )
    older_lines.store_lines(
        load_repartitioned_table(spark, data_dir, "quoted_lines"), legacy_path
    )

    table_options = {
        "file_format": "json",
        "schema": READING_SCHEMA,
        "partitions": DAY_PARTITION_TYPES,
    }
    register_table(
        spark, DEFAULT_DATABASE, "archived_readings", archive_path, **table_options
    )
    older_lines.register_lines(spark, DEFAULT_DATABASE, "older_lines", legacy_path)
    service = SqlService(spark)
    service.define("older_readings", "older_lines", older_lines.line_readings)
    return service.typed(REPORTED_ALERTS_REQUEST)


def object_store_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visible data by day after a landing job fails mid-batch, recovers and finishes."""
    messages = load_repartitioned_table(spark, data_dir, "telemetry_messages")
    replay = Replay(messages, "broker_time", DAILY_DELIVERIES)
    store = DailyBatchFolder(spark, replay.output)

    def snapshot_metrics() -> DataFrame:
        stored_df = store.read("device_id string, temperature double, event_day date")
        daily_metrics = stored_df.groupBy("event_day").agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.avg("temperature").alias("mean_temperature"),
        )
        return materialize(daily_metrics, "store_content")

    replay.step(landing.land_batches, replay.topic, store)
    try:
        replay.step(
            landing.land_batches, replay.topic, _FailingStore(spark, replay.output)
        )
    except StreamingQueryException as error:
        if _FailingStore.OUTAGE not in str(error):
            raise
    interrupted_df = snapshot_metrics()
    run_available_now(
        landing.land_batches, replay.topic, store, checkpoint=replay.checkpoint
    )
    recovered_df = snapshot_metrics()
    replay.step(landing.land_batches, replay.topic, store)
    return _union_stage_results(
        {
            "interrupted": interrupted_df,
            "recovered": recovered_df,
            "final": snapshot_metrics(),
        }
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine with new limits and return each message's first and last validation result."""
    topics = MergedTopics(
        {name: StoredTopic(spark, table_path(data_dir, name)) for name in TOPICS}
    )
    accepted_path = scratch_folder(spark, "accepted")
    quarantine_path = scratch_folder(spark, "quarantine")
    checkpoint = scratch_folder(spark, "checkpoint")
    run_available_now(
        validation.ingest_validated,
        topics,
        accepted_path,
        quarantine_path,
        checkpoint=checkpoint,
    )
    quarantine = validation.Quarantine(spark, quarantine_path, accepted_path)
    quarantine.replay(1, RAISED_LOAD)
    quarantine.replay(2, RAISED_LOAD | UNHEATED_ROOM)
    return quarantine.verdicts()


def catalog_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a catalog table whose schema gains two payload fields partway through ingestion."""
    replay = Replay(
        load_repartitioned_table(spark, data_dir, "telemetry_messages"),
        "broker_time",
        NOON_RESTART,
    )
    for added_fields in ((), NEW_FIELDS):
        replay.step(
            landing.land_readings,
            replay.topic,
            replay.output,
            added_fields,
            keep=MESSAGE_ID_COLUMNS,
        )
        # Infer the schema from the files, unless none have been written yet.
        schema = EVOLVED_SCHEMA if Location(spark, replay.output).is_empty() else None
        table_name = register_table(
            spark, DEFAULT_DATABASE, "evolving", replay.output, schema=schema
        )
    empty_df = spark.createDataFrame([], EVOLVED_SCHEMA).limit(0)
    return empty_df.unionByName(
        spark.table(table_name), allowMissingColumns=True
    ).select(empty_df.columns)


def stream_window_metrics_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute device metrics from both topics without letting clock skew close windows early."""
    replay = Replay(
        _load_combined_messages(spark, data_dir, "msg_value"),
        "broker_time",
        DAILY_DELIVERIES,
    )
    columns = ["device_id", "event_time", "temperature", "power_output"]
    messages = replay.topic.stream().withColumnRenamed("broker_time", "received_at")
    readings = decode_message_readings(messages, columns, keep=["received_at"])
    replay.run(guarded_windows.emit_guarded_window_metrics, readings, replay.output)
    return BatchFolder(spark, replay.output).read(guarded_windows.GUARDED_WINDOW_SCHEMA)


class _FailingStore(DailyBatchFolder):
    """Fault-injection store for recovery tests that fails after publishing half of a batch's files."""

    OUTAGE = "the store is unreachable, as planned for this drill"

    def append(self, df: DataFrame, batch_id: int) -> bool:
        self.stage(df, batch_id)
        for staged_file, destination in self.waiting_files()[::2]:
            staged_file.publish_as(destination)
        raise ConnectionError(self.OUTAGE)


def _load_combined_messages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    messages = union_labelled(
        {name: load_repartitioned_table(spark, data_dir, name) for name in TOPICS},
        SOURCE_COLUMN,
    )
    return messages.select("broker_time", *columns) if columns else messages


def _materialize_query(service: SqlService, query: str) -> DataFrame:
    return materialize(service.typed(query), "answer")


def _union_stage_results(results: dict, stage_column: str = "stage") -> DataFrame:
    combined_df = union_labelled(results, stage_column)
    return combined_df.select(stage_column, *combined_df.columns[:-1])
