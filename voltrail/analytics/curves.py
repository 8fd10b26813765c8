"""Resampling and downsampling of irregular time series for dashboards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.measures import finite_or_null, has_status, has_device_and_time
from voltrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    ceil_period_number,
    numbered_period_start,
    period_number,
)
from voltrail.operators.series import device_series, measure_series, with_next
from voltrail.schema import FAULT, MAX_GAP

_RESAMPLED_MEASURES = ("temperature", "state_of_charge", "power_output")


def resample(
    readings: DataFrame, step: timedelta = MINUTE, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Resample each device's readings to a regular time grid, filling gaps up to ``max_gap``.

    Measures are linearly interpolated and the status is forward-filled.
    """
    series = device_series(
        readings,
        **{name: finite_or_null(name) for name in _RESAMPLED_MEASURES},
        status="status",
    )
    last_tick = F.coalesce(
        ceil_period_number("next_event_time", step) - 1,
        period_number("event_time", step),
    )
    grid = _explode_to_time_grid(
        with_next(series, max_gap),
        ceil_period_number("event_time", step),
        last_tick,
        step,
    )

    is_interpolated = F.col("grid_time") > F.col("event_time")
    weight = F.try_divide(
        micros_between("event_time", "grid_time"),
        micros_between("event_time", "next_event_time"),
    )

    def interpolate(name: str) -> Column:
        value = F.col(name)
        interpolated_value = value + (F.col(f"next_{name}") - value) * weight
        return F.when(is_interpolated, interpolated_value).otherwise(value).alias(name)

    return grid.select(
        "device_id",
        "grid_time",
        *map(interpolate, _RESAMPLED_MEASURES),
        "status",
        is_interpolated.alias("interpolated"),
    )


def downsample(
    readings: DataFrame, measure: str = "temperature", width: timedelta = HOUR
) -> DataFrame:
    """Keep the first, last, minimum and maximum reading per device and time bucket (M4).

    The result plots like the full series as long as a bucket is no wider than a pixel.
    """
    point = F.struct("event_time", measure)
    point_aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "min": F.min_by(point, F.struct(measure, "event_time")),
        "max": F.min_by(point, F.struct(F.negative(measure), "event_time")),
    }
    flags = [
        (F.col("event_time") == F.col(f"{name}.event_time")).alias(f"is_{name}")
        for name in point_aggs
    ]
    return (
        measure_series(readings, measure)
        .groupBy(period_number("event_time", width), "device_id")
        .agg(*(expr.alias(name) for name, expr in point_aggs.items()))
        .select(
            "device_id", *point_aggs, F.inline(F.array_distinct(F.array(*point_aggs)))
        )
        .select("device_id", "event_time", measure, *flags)
    )


def fleet_power_curve(
    readings: DataFrame, step: timedelta = MINUTE, online_steps: int = 5
) -> DataFrame:
    """Aggregate fleet power, charge and faults on a regular time grid.

    Each device counts once per grid time, using its latest reading if that is less than
    ``online_steps`` steps old.
    """
    state = F.struct(
        "event_time",
        "reading_id",
        has_status(FAULT).alias("is_fault"),
        finite_or_null("power_output").alias("power"),
        finite_or_null("state_of_charge").alias("charge"),
    )
    # Only a device's latest reading per grid time is needed, so avoid shuffling the rest.
    effective_time = numbered_period_start(ceil_period_number("event_time", step), step)
    latest_states = (
        readings.filter(has_device_and_time())
        .select("device_id", effective_time.alias("event_time"), state.alias("state"))
        .groupBy("event_time", "device_id")
        .agg(F.max("state").dropFields("event_time", "reading_id").alias("state"))
    )
    first_tick = period_number("event_time", step)
    last_tick = (
        F.least(first_tick + online_steps, period_number("next_event_time", step)) - 1
    )
    return (
        _explode_to_time_grid(
            with_next(latest_states, step * online_steps, DAY),
            first_tick,
            last_tick,
            step,
        )
        .groupBy("grid_time")
        .agg(
            F.count("*").alias("online_count"),
            F.count_if("state.is_fault").alias("fault_count"),
            F.sum("state.power").alias("total_power"),
            F.avg("state.charge").alias("mean_charge"),
        )
    )


def _explode_to_time_grid(
    df: DataFrame, first_tick: Column, last_tick: Column, step: timedelta
) -> DataFrame:
    ticks = F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
    exploded = df.withColumn("tick", F.explode(ticks))
    return exploded.withColumn("grid_time", numbered_period_start(F.col("tick"), step))
