"""Status history, availability, outages and pre-fault conditions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.measures import alert_set, finite_or_null, has_status
from voltrail.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    ceil_period_number,
    numbered_period_start,
    period_number,
    shift_timestamp,
    to_seconds,
)
from voltrail.operators.folds import highest, min_fold, total
from voltrail.operators.runs import find_runs
from voltrail.operators.series import (
    device_series,
    with_overlapping_slices,
    with_next,
    with_trailing_aggregates,
)
from voltrail.schema import FAULT, MAX_GAP, OPERATIONAL, STATUSES
from voltrail.storage.files import materialize


def status_periods(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per device. The current row has a null ``valid_to``."""
    series = device_series(readings, status="status").filter(F.isnotnull("status"))
    return find_runs(series, "status").select(
        "device_id",
        F.col("start_time").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("end_time").alias("last_seen"),
        "status",
        F.col("previous_value").alias("previous_status"),
        "reading_count",
    )


def device_availability(
    readings: DataFrame, max_hold: timedelta = MAX_GAP
) -> DataFrame:
    """Compute the seconds spent in each status and the operational fraction per device and day.

    A status is carried forward to the next reading, for at most ``max_hold``. Intervals are split
    at midnight.
    """
    status_code = F.zeroifnull(F.array_position(F.lit(list(STATUSES)), F.col("status")))
    valid_to = F.coalesce("next_event_time", shift_timestamp("event_time", max_hold))
    days = F.sequence(
        period_number("event_time", DAY), ceil_period_number("held_until", DAY) - 1
    )
    day = F.col("day")
    duration = micros_between(
        F.greatest("event_time", numbered_period_start(day, DAY)),
        F.least("held_until", numbered_period_start(day + 1, DAY)),
    )

    def sum_duration(status: str) -> Column:
        code = STATUSES.index(status) + 1 if status in STATUSES else 0
        return F.sum(F.when(F.col("status_no") == code, F.col("held")).otherwise(0))

    return (
        with_next(device_series(readings, status_no=status_code), max_hold)
        .withColumn("held_until", valid_to)
        .withColumn("day", F.explode(days))
        .withColumn("held", duration)
        .groupBy("device_id", F.date_from_unix_date(day).alias("event_day"))
        .agg(
            *(
                to_seconds(sum_duration(name)).alias(f"{name}_seconds")
                for name in (*STATUSES, "other")
            ),
            (sum_duration(OPERATIONAL) / F.sum("held")).alias("availability"),
        )
    )


def fault_reliability(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Compute outage counts, recovery time (MTTR) and uptime between outages (MTBF) per device.

    An outage lasts until the next operational reading, regardless of gaps. Uptime excludes gaps
    longer than ``max_gap``. Statuses other than fault and operational are ignored.
    """
    down_col = F.col("down")
    is_down = F.when(has_status(FAULT), True).when(has_status(OPERATIONAL), False)
    series = device_series(readings, down=is_down).filter(F.isnotnull(down_col))
    runs = find_runs(series, "down", max_gap=F.when(~down_col, to_micros(max_gap)))

    recovery_micros = F.when(down_col, micros_between("start_time", "next_start"))
    is_contiguous = micros_between("end_time", "next_start") <= to_micros(max_gap)
    run_end = F.when(is_contiguous, F.col("next_start")).otherwise(F.col("end_time"))
    uptime_micros = F.when(down_col, 0).otherwise(micros_between("start_time", run_end))
    operating_seconds = to_seconds(F.sum(uptime_micros))
    return runs.groupBy("device_id").agg(
        F.count_if(down_col).alias("outage_count"),
        F.count(recovery_micros).alias("recovered_count"),
        to_seconds(F.avg(recovery_micros)).alias("mean_recovery_seconds"),
        to_seconds(F.max(recovery_micros)).alias("max_recovery_seconds"),
        operating_seconds.alias("operating_seconds"),
        F.try_divide(operating_seconds, F.count_if(down_col)).alias(
            "seconds_between_outages"
        ),
    )


def fault_onsets(readings: DataFrame) -> DataFrame:
    """Return the (device_id, event_time) at which each run of consecutive fault readings starts."""
    series = device_series(readings, is_fault=has_status(FAULT))
    faults = find_runs(series, "is_fault", only=F.col("is_fault"))
    return faults.select("device_id", F.col("start_time").alias("event_time"))


def summarize_pre_fault_windows(
    readings: DataFrame, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Summarize a device's measures and alerts in the ``lookback`` window before each fault onset.

    Onsets are detected from the status alone, so only readings near an onset are fully processed.
    """
    onsets = materialize(fault_onsets(readings), "fault_onsets")
    onset_slices = with_overlapping_slices(onsets, earlier=lookback, width=lookback)
    sliced = readings.withColumn("slice", period_number("event_time", lookback))
    candidates = sliced.join(onset_slices, ["slice", "device_id"], "left_semi")

    extrema = {
        "max_temperature": highest("temperature"),
        "min_voltage": min_fold("voltage"),
        "max_current": highest("current_amps"),
    }
    series = device_series(
        candidates,
        **{fold.value: finite_or_null(fold.value) for fold in extrema.values()},
    )
    stats = with_trailing_aggregates(
        series, lookback, {"count": total(F.lit(1)), **extrema}, include_own=False
    )
    join_keys = ["event_time", "device_id"]
    return (
        stats.join(onsets, join_keys, "left_semi")
        .join(
            _get_pre_fault_alerts(candidates, onset_slices, lookback), join_keys, "left"
        )
        .select(
            "device_id",
            F.col("event_time").alias("onset_time"),
            F.zeroifnull("count").alias("reading_count"),
            *extrema,
            alert_set("alert_names").alias("alert_names"),
        )
    )


def _get_pre_fault_alerts(
    readings: DataFrame, onset_slices: DataFrame, lookback: timedelta
) -> DataFrame:
    # A lookback window spans the end of one slice and the start of the next, so an alert is in the
    # window if and only if its first or last occurrence in one of those slices is.
    alert_ranges = (
        device_series(readings, alerts=alert_set())
        .select("device_id", "event_time", F.explode("alerts").alias("name"))
        .groupBy(
            "device_id", period_number("event_time", lookback).alias("slice"), "name"
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    onset_time = F.col("event_time")
    return (
        alert_ranges.join(onset_slices, ["slice", "device_id"])
        .filter(
            (F.col("first") < onset_time)
            & (F.col("last") >= shift_timestamp(onset_time, -lookback))
        )
        .groupBy("device_id", "event_time")
        .agg(F.collect_set("name").alias("alert_names"))
    )
