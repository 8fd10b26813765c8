"""Data quality checks: gaps, stuck sensors, invalid values, schema drift and device ID variants."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions import json_tokens as tokens
from voltrail.functions.measures import finite_or_null, is_nominal, has_device_and_time
from voltrail.functions.payloads import utf8_text
from voltrail.functions.times import (
    to_micros,
    micros_between,
    period_number,
    to_seconds,
    utc_date,
)
from voltrail.operators.decode import with_payload
from voltrail.operators.relational import with_columns_evaluated_once, union_labelled
from voltrail.operators.runs import find_runs
from voltrail.operators.series import device_series, with_next, with_previous
from voltrail.schema import (
    ALERT_NAMES,
    MAX_GAP,
    MAX_PLAUSIBLE_DELAY,
    MEASURES,
    PAYLOAD_FIELDS,
    STATUSES,
)
from voltrail.storage.files import materialize

# These are reported with enough precision that a healthy sensor rarely repeats a value.
NOISY_MEASURES = ("voltage", "current_amps", "power_output")


def reporting_gaps(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Find intervals longer than ``max_gap`` with no readings from a device.

    A gap that extends to the latest event time in the dataset is flagged as ``ongoing``.
    """
    valid_readings = readings.filter(has_device_and_time())
    max_event_time = valid_readings.agg(F.max("event_time")).scalar()
    # A gap cannot fit inside a max_gap-wide bucket, so only each bucket's min and max times matter.
    buckets = valid_readings.groupBy(
        "device_id", period_number("event_time", max_gap)
    ).agg(F.min("event_time").alias("first"), F.max("event_time").alias("gap_start"))
    resumed_at = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    duration = micros_between("gap_start", "gap_end")
    return (
        buckets.withColumn("resumed", resumed_at)
        .withColumn("gap_end", F.coalesce("resumed", max_event_time))
        .filter(duration > to_micros(max_gap))
        .select(
            "device_id",
            "gap_start",
            "gap_end",
            to_seconds(duration).alias("gap_seconds"),
            F.isnull("resumed").alias("ongoing"),
        )
    )


def compute_reporting_completeness(
    readings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Estimate the reporting cadence and the number of missing readings per device and day.

    The cadence is the most frequent interval between readings, in seconds. An interval of three
    times the cadence implies two missing readings. Intervals longer than ``max_gap`` are treated
    as reporting gaps rather than data loss, and are excluded.
    """
    seconds = F.floor(to_seconds(micros_between("event_time", "next_event_time")) + 0.5)
    event_times = (
        readings.filter(has_device_and_time())
        .select("event_time", "device_id")
        .distinct()
    )
    interval_counts = (
        with_next(event_times, max_gap)
        .filter(F.isnotnull("next_event_time"))
        .withColumns(
            {"event_day": utc_date("event_time"), "step": F.greatest(seconds, F.lit(1))}
        )
        .groupBy("device_id", "event_day", "step")
        .count()
    )
    mode_window = Window.partitionBy("device_id", "event_day").orderBy(
        F.desc("count"), "step"
    )
    expected_per_interval = F.greatest(
        F.floor(F.col("step") / F.col("cadence_seconds") + 0.5), F.lit(1)
    )
    received = F.sum("count")
    expected = F.sum(F.col("count") * expected_per_interval)
    return (
        interval_counts.withColumn("cadence_seconds", F.first("step").over(mode_window))
        .groupBy("device_id", "event_day", "cadence_seconds")
        .agg(
            received.alias("step_count"),
            (expected - received).alias("missing_count"),
            (received / expected).alias("completeness"),
        )
    )


def detect_stuck_sensors(
    readings: DataFrame,
    measures: Sequence[str] = NOISY_MEASURES,
    min_readings: int = 10,
    max_gap: timedelta = MAX_GAP,
) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reported the same finite value.

    Runs are built by chaining adjacent pairs of equal readings. Such pairs are rare, so filtering
    to them first keeps the downstream steps cheap.
    """
    if min_readings < 2:
        raise ValueError("a run has at least two readings")
    series = device_series(
        readings, **{name: finite_or_null(name) for name in measures}
    )
    repeated_values = {
        name: F.when(F.col(name) == F.col(f"previous_{name}"), F.col(name))
        for name in measures
    }
    start_col = "previous_event_time"
    repeats = (
        with_previous(series, max_gap)
        .withColumns(repeated_values)
        .unpivot(
            ["device_id", start_col, "event_time"],
            list(measures),
            "measure_name",
            "stuck_value",
        )
        .filter(F.isnotnull("stuck_value"))
    )
    keys = ["device_id", "measure_name"]
    return (
        find_runs(
            repeats, "stuck_value", keys=keys, since=start_col, max_gap=timedelta(0)
        )
        .withColumn("reading_count", F.col("reading_count") + 1)
        .filter(F.col("reading_count") >= min_readings)
        .select(*keys, "start_time", "end_time", "stuck_value", "reading_count")
    )


def quality_profile(readings: DataFrame) -> DataFrame:
    """Count null and invalid values per arrival day and payload column."""
    delay = micros_between("event_time", "received_at")
    checks = {
        "device_id": F.col("device_id") != "",
        "event_time": delay.between(0, to_micros(MAX_PLAUSIBLE_DELAY)),
        **{name: is_nominal(name) for name in MEASURES},
        "status": F.col("status").isin(*STATUSES),
        "alerts": F.array_size(F.array_except("alerts", F.lit(list(ALERT_NAMES)))) == 0,
    }
    defect_counts = [
        F.struct(
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(~is_valid).alias("invalid_count"),
        ).alias(name)
        for name, is_valid in checks.items()
    ]
    return (
        readings.groupBy(utc_date("received_at").alias("received_day"))
        .agg(F.count("*").alias("row_count"), *defect_counts)
        .unpivot(["received_day", "row_count"], list(checks), "column_name", "defects")
        .select("received_day", "column_name", "row_count", "defects.*")
    )


def discover_payload_schema(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report the observed top-level payload fields, their JSON types and whether they are declared.

    Each source has a single ``text`` column. Payloads that are not complete JSON objects are
    ignored. There are few distinct schemas, so they are counted before being exploded into fields.
    """
    raw_payloads = union_labelled(sources, "source_name")
    payloads = (
        with_columns_evaluated_once(
            raw_payloads, {"envelope": tokens.parse_any_object(F.col("text"))}
        )
        .withColumn("payload", tokens.extract_object(F.col("envelope")))
        .filter(F.isnotnull("payload"))
    )
    schema_counts = payloads.groupBy(
        "source_name",
        tokens.field_names(F.col("payload")).alias("names"),
        F.transform(F.map_values("payload"), tokens.json_type).alias("types"),
    ).count()
    schema_counts = materialize(schema_counts, "payload_shapes")
    totals = schema_counts.groupBy("source_name").agg(F.sum("count").alias("objects"))
    fields = tokens.deduplicate_fields(F.col("names"), F.col("types"))
    return (
        schema_counts.select(
            "source_name", "count", F.inline(fields).alias("name", "json_type")
        )
        .filter(F.isnotnull("name"))
        .groupBy(
            "source_name",
            tokens.as_string(F.col("name")).alias("field_name"),
            "json_type",
        )
        .agg(F.sum("count").alias("payload_count"))
        .join(F.broadcast(totals), "source_name")
        .withColumn("payload_share", F.col("payload_count") / F.col("objects"))
        .withColumn("declared", F.col("field_name").isin(*PAYLOAD_FIELDS))
        .drop("objects")
    )


def unit_key(device_id: Column | str) -> Column:
    """Normalize a device ID by lowercasing ASCII letters and removing spaces and hyphens."""
    return F.translate(device_id, string.ascii_uppercase + " -", string.ascii_lowercase)


def reconcile_device_ids(
    readings: DataFrame, messages: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count each device ID variant per source and map it to the device's most frequent variant."""
    sources = {
        "stored_count": readings.select("device_id"),
        "message_count": _extract_device_ids(messages, utf8_text("msg_value")),
        "line_count": _extract_device_ids(lines, F.col("line_text")),
    }
    id_variants = (
        union_labelled(sources, "source")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("uses"),
            *(F.count_if(F.col("source") == name).alias(name) for name in sources),
        )
    )
    # Compute the key once per variant. A plain filter on it would be pushed down to every row.
    keyed = with_columns_evaluated_once(
        id_variants, {"unit_key": unit_key("device_id")}
    ).filter("unit_key != ''")
    mode_window = Window.partitionBy("unit_key").orderBy(F.desc("uses"), "device_id")
    preferred_id = F.first("device_id").over(mode_window).alias("preferred_id")
    return keyed.select("device_id", "unit_key", *sources, preferred_id)


def _extract_device_ids(df: DataFrame, text: Column) -> DataFrame:
    device_id = tokens.as_string(tokens.token(F.col("payload"), "device_id"))
    return with_payload(df, text, ["device_id"]).select(device_id.alias("device_id"))
