"""Analytics for device-reported alerts and alerts detected by operator-defined threshold rules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.measures import alert_set, is_finite
from voltrail.functions.times import micros_between, shift_timestamp, to_seconds
from voltrail.operators.joins import join_lookup
from voltrail.operators.runs import find_runs
from voltrail.operators.series import device_series, with_next
from voltrail.schema import MAX_GAP, MEASURES


def detect_rule_breaches(readings_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per reading and breached rule, for batch or streaming input.

    The measure columns are replaced by the rule's columns and the ``observed`` value. Threshold
    comparisons are strict. Rules without a finite threshold and a valid direction are ignored, as
    are non-finite values.
    """
    direction = F.col("direction")
    observed = F.col("observed")
    threshold = F.col("threshold")
    valid_rules_df = rules_df.filter(
        is_finite(threshold) & direction.isin("above", "below")
    ).withColumn(
        "measure_no", F.array_position(F.lit(list(MEASURES)), F.col("measure_name")) - 1
    )
    exploded_measures = F.posexplode(F.array(*MEASURES)).alias("measure_no", "observed")
    unpivoted_df = readings_df.select("*", exploded_measures).drop(*MEASURES)
    is_breach = F.when(direction == "above", observed > threshold).otherwise(
        observed < threshold
    )
    return join_lookup(unpivoted_df, valid_rules_df, "measure_no").filter(
        is_finite(observed) & is_breach
    )


def detect_alerts(readings_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return all distinct rule breaches. Deduplication runs last so only breaches are shuffled."""
    columns = [
        "reading_id",
        "rule_id",
        "alert_name",
        "threshold",
        "device_id",
        "event_time",
    ]
    return (
        detect_rule_breaches(readings_df, rules_df)
        .select(*columns, "observed")
        .distinct()
    )


def alert_summary(readings_df: DataFrame) -> DataFrame:
    """Return the reading count, share and first/last event time per device and reported alert."""
    # Also count every reading under a null alert name to get the device total in the same pass.
    alert_names = F.array_append(alert_set(), F.lit(None).cast("string"))
    counts_df = (
        readings_df.select(
            "device_id", "event_time", F.explode(alert_names).alias("alert_name")
        )
        .groupBy("device_id", "alert_name")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    device_total = F.max("reading_count").over(Window.partitionBy("device_id"))
    share = (F.col("reading_count") / device_total).alias("reading_share")
    return counts_df.select(
        "device_id", "alert_name", "reading_count", share, "first_time", "last_time"
    ).filter(F.isnotnull("alert_name"))


def compute_alert_flapping(
    readings_df: DataFrame, max_hold: timedelta = MAX_GAP
) -> DataFrame:
    """Compute activation counts and active durations per device and reported alert.

    An alert stays active until the device's next reading, for at most ``max_hold``.
    ``fleeting_count`` counts activations that last a single reading. An alert dominated by these
    causes alert fatigue and needs a delay or a deadband.
    """
    intervals_df = with_next(
        device_series(readings_df, alerts=alert_set()), max_hold
    ).select(
        "device_id",
        F.explode("alerts").alias("alert_name"),
        F.col("event_time").alias("since"),
        F.coalesce("next_event_time", shift_timestamp("event_time", max_hold)).alias(
            "event_time"
        ),
        F.lit(True).alias("is_on"),
    )
    keys = ["device_id", "alert_name"]
    duration_micros = micros_between("start_time", "end_time")
    return (
        find_runs(intervals_df, "is_on", keys=keys, since="since", max_gap=timedelta(0))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("activation_count"),
            F.count_if(F.col("reading_count") == 1).alias("fleeting_count"),
            to_seconds(F.sum(duration_micros)).alias("active_seconds"),
            to_seconds(F.max(duration_micros)).alias("longest_seconds"),
        )
    )


def compare_reported_and_detected_alerts(
    readings_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Count the readings where an alert was reported, detected or both, per device and alert.

    ``reported_only`` suggests false positives and ``detected_only`` suggests false negatives.
    """
    keys = ["reading_id", "device_id", "alert_name"]
    reported_df = readings_df.withColumn("alert_name", F.explode("alerts"))
    all_alerts_df = reported_df.select(*keys, F.lit(True).alias("is_report")).union(
        detect_rule_breaches(readings_df, rules_df).select(*keys, F.lit(False))
    )
    is_reported = F.col("reported")
    is_detected = F.col("detected")
    return (
        all_alerts_df.filter(F.isnotnull("alert_name"))
        .groupBy(*keys)
        .agg(
            F.bool_or("is_report").alias("reported"),
            (~F.bool_and("is_report")).alias("detected"),
        )
        .groupBy("device_id", "alert_name")
        .agg(
            F.count_if(is_reported & is_detected).alias("agreed"),
            F.count_if(~is_detected).alias("reported_only"),
            F.count_if(~is_reported).alias("detected_only"),
        )
    )
