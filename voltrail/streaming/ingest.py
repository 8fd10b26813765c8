"""Multi-sink ingestion for serving, alerting and pipeline monitoring.

When a micro-batch goes to two sinks, each write is idempotent. A job that stops between the two
writes replays the batch on restart and completes the missing write.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.analytics.alerts import detect_rule_breaches
from voltrail.functions.payloads import utf8_text
from voltrail.functions.times import utc_date
from voltrail.operators.decode import decode_readings, decode_message_readings
from voltrail.schema import MEASURES, MESSAGE_ID_COLUMNS, MESSAGE_ID_SCHEMA
from voltrail.sources.topics import EARLIEST, Topic
from voltrail.storage.batches import BatchFolder, DailyBatchFolder
from voltrail.storage.serving import ServingTable
from voltrail.streaming import sinks
from voltrail.streaming.sinks import DEFAULT_INTERVAL

ALERT_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, rule_id bigint, alert_name string, "
    "device_id string, event_time timestamp, observed double"
)
PROGRESS_SCHEMA = (
    "delivery_no int, message_count bigint, value_bytes bigint, undecodable_count bigint, "
    "last_broker_time timestamp, processing_seconds double"
)


def serve_and_archive(
    topic: Topic,
    serving: ServingTable,
    output: str,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write each reading to a Parquet archive partitioned by event day and to a SQL serving table.

    The table is loaded from the archived batch, so messages are decoded once and both sinks match.
    """
    readings = decode_message_readings(topic.subscribe(start, checkpoint))
    archive = DailyBatchFolder(readings.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.append(
            batch_df.withColumn("event_day", utc_date("event_time")), batch_id
        )
        serving.append(archive.read_last(batch_df), batch_id)

    return sinks.for_each_batch(readings, process_batch, [output], checkpoint, interval)


def raise_rule_alerts(
    topic: Topic,
    rules: DataFrame,
    output: str,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append one alert per message and breached rule to a Parquet table."""
    messages = topic.subscribe(start, checkpoint)
    readings = decode_message_readings(
        messages, ["device_id", "event_time", *MEASURES], keep=MESSAGE_ID_COLUMNS
    )
    alerts_df = detect_rule_breaches(readings, rules).select(
        *MESSAGE_ID_COLUMNS,
        "rule_id",
        "alert_name",
        "device_id",
        "event_time",
        "observed",
    )
    return sinks.to_parquet(alerts_df, output, checkpoint, interval)


def land_monitored(
    topic: Topic,
    output: str,
    monitoring: str,
    delivery_no: Column | None = None,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write raw messages and record ingestion metrics and write duration after each micro-batch.

    Metrics are computed from the written files per ``delivery_no``, an expression over the message,
    or per batch if omitted. A batch's duration is prorated across its deliveries by message count.
    """
    messages = topic.subscribe(start, checkpoint)
    output_store, metrics_store = (
        BatchFolder(messages.sparkSession, path) for path in (output, monitoring)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        output_store.append(batch_df, batch_id)
        elapsed_seconds = time.monotonic() - start_time
        delivery_column = F.lit(batch_id + 1) if delivery_no is None else delivery_no
        metrics_store.append(
            _intake(output_store.read_last(batch_df), delivery_column, elapsed_seconds),
            batch_id,
        )

    return sinks.for_each_batch(
        messages, process_batch, [output, monitoring], checkpoint, interval
    )


def build_progress_report(metrics_df: DataFrame) -> DataFrame:
    """Aggregate monitoring metrics per delivery, with a running total of messages."""
    deliveries_df = metrics_df.groupBy("delivery_no").agg(
        F.sum("message_count").alias("message_count"),
        F.sum("value_bytes").alias("value_bytes"),
        F.sum("undecodable_count").alias("undecodable_count"),
        F.max("last_broker_time").alias("last_broker_time"),
        F.sum("processing_seconds").alias("processing_seconds"),
    )
    running_total = F.sum("message_count").over(Window.orderBy("delivery_no"))
    return deliveries_df.select(
        *deliveries_df.columns[:-1],
        running_total.alias("total_messages"),
        "processing_seconds",
    )


def _intake(
    messages: DataFrame, delivery_no: Column, elapsed_seconds: float
) -> DataFrame:
    decoded_df = decode_readings(messages, utf8_text("msg_value"), columns=())
    metrics_df = decoded_df.groupBy(delivery_no.cast("int").alias("delivery_no")).agg(
        F.count("*").alias("message_count"),
        F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("value_bytes"),
        F.count_if(~F.col("decodable")).alias("undecodable_count"),
        F.max("broker_time").alias("last_broker_time"),
    )
    message_fraction = F.col("message_count") / F.sum("message_count").over(
        Window.partitionBy()
    )
    return metrics_df.withColumn(
        "processing_seconds", message_fraction * elapsed_seconds
    )
