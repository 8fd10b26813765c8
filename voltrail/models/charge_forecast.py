"""Forecast each device's state of charge five minutes ahead to warn of depletion.

Charge varies smoothly, so the model is a damped trend: it adds a fitted share of the last change.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.measures import is_nominal, has_device_and_time
from voltrail.functions.times import (
    MINUTE,
    timestamp_literal,
    period_start,
    shift_timestamp,
)

BUCKET = 5 * MINUTE
DAMPING_CANDIDATES = [step / 20 for step in range(-20, 21)]


def fit_damping(readings: DataFrame, before: datetime) -> float:
    """Fit the trend damping factor on the buckets that end at or before ``before``.

    Uses a single-pass grid search on mean absolute error, which is robust to occasional jumps.
    """
    history = readings.filter(
        F.col("event_time") < period_start(timestamp_literal(before), BUCKET)
    )
    error = F.abs(F.col("actual_charge") - _forecast(F.col("damping")))
    best = (
        _build_examples(history)
        .withColumn("damping", F.explode(F.lit(DAMPING_CANDIDATES)))
        .groupBy("damping")
        .agg(F.avg(error).alias("error"))
        .orderBy("error", F.abs("damping"), "damping")
        .first()
    )
    return best.damping if best else 0.0


def forecast_charge(readings: DataFrame, damping: float, since: datetime) -> DataFrame:
    """Return actual and forecast charge per bucket from ``since``, using the two prior buckets."""
    recent = readings.filter(
        F.col("event_time") >= shift_timestamp(timestamp_literal(since), -2 * BUCKET)
    )
    return (
        _build_examples(recent)
        .filter(F.col("bucket_start") >= timestamp_literal(since))
        .withColumn("forecast_charge", _forecast(F.lit(damping)))
        .drop("last_change")
    )


def _forecast(damping: Column) -> Column:
    extrapolated = F.col("previous_charge") + F.col("last_change") * damping
    return F.least(F.greatest(extrapolated, F.lit(0.0)), F.lit(100.0))


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build lag features for buckets whose two preceding buckets also have data.

    Each device has at most 288 buckets per day.
    """
    buckets = (
        readings.filter(has_device_and_time() & is_nominal("state_of_charge"))
        .groupBy("device_id", period_start("event_time", BUCKET).alias("bucket_start"))
        .agg(F.avg("state_of_charge").alias("actual_charge"))
    )
    window = Window.partitionBy("device_id").orderBy("bucket_start")
    lag_1, lag_2 = (F.lag("actual_charge", offset).over(window) for offset in (1, 2))
    is_contiguous = F.lag("bucket_start", 2).over(window) == shift_timestamp(
        "bucket_start", -2 * BUCKET
    )
    return buckets.withColumns(
        {"previous_charge": lag_1, "last_change": F.when(is_contiguous, lag_1 - lag_2)}
    ).filter(F.isnotnull("last_change"))
