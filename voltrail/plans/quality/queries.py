"""Queries that check data quality and audit ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.analytics import audits, quality
from voltrail.functions.payloads import utf8_text
from voltrail.sources.tables import load_readings, load_repartitioned_table, load_table


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps per device, including devices that never resumed reporting."""
    return quality.reporting_gaps(load_readings(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily reporting interval and the readings missed while it was online."""
    return quality.compute_reporting_completeness(load_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that reported an identical value in at least ten consecutive readings."""
    return quality.detect_stuck_sensors(load_readings(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and invalid values in every payload column by day."""
    return quality.quality_profile(load_readings(spark, data_dir))


def payload_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in payloads to detect schema drift."""
    payload_columns = {
        "telemetry_messages": utf8_text("msg_value"),
        "quoted_lines": F.col("line_text"),
    }
    sources = {
        name: load_repartitioned_table(spark, data_dir, name).select(
            column.alias("text")
        )
        for name, column in payload_columns.items()
    }
    return quality.discover_payload_schema(sources)


def device_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device ID variant across all sources to its canonical form."""
    return quality.reconcile_device_ids(
        load_readings(spark, data_dir),
        load_repartitioned_table(spark, data_dir, "telemetry_messages"),
        load_table(spark, data_dir, "quoted_lines"),
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume and ingestion lag to help choose a watermark delay."""
    return audits.ingest_lag_report(load_readings(spark, data_dir))


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices whose clocks run fast or were reset, causing incorrect event times."""
    return audits.clock_skew_report(load_readings(spark, data_dir))


def resend_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of resent readings and how much each measure was revised."""
    return audits.audit_resends(load_readings(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, offset gaps and producer retries per topic partition."""
    return audits.audit_topic_offsets(load_table(spark, data_dir, "telemetry_messages"))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with history by hour, counting matched, missing and mismatched records."""
    messages = load_repartitioned_table(spark, data_dir, "telemetry_messages")
    return audits.reconcile_landing(messages, load_readings(spark, data_dir))
