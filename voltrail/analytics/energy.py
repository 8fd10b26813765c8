"""Delivered energy, integrated from irregularly sampled power readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.functions.times import micros_between, to_seconds, utc_date
from voltrail.operators.series import measure_series, with_next
from voltrail.schema import MAX_GAP

JOULES_PER_KWH = 3.6e6


def daily_energy(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Compute energy per device and day using the trapezoidal rule.

    Gaps longer than ``max_gap`` are excluded. Each interval between two readings is attributed
    entirely to the day on which it starts.
    """
    duration = micros_between("event_time", "next_event_time")
    mean_power = (F.col("power_output") + F.col("next_power_output")) / 2
    joules = F.sum(mean_power * to_seconds(duration))
    seconds = to_seconds(F.sum(duration))
    return (
        with_next(measure_series(readings, "power_output"), max_gap)
        .filter(F.isnotnull("next_event_time"))
        .groupBy("device_id", utc_date("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("interval_count"),
            seconds.alias("covered_seconds"),
            (joules / JOULES_PER_KWH).alias("energy_kwh"),
            (joules / seconds).alias("mean_power"),
        )
    )
