"""Predict the probability of an imminent fault in an operational device.

Many faults follow several minutes of rising temperature. Baselines vary by device, so the rise is
more predictive than the absolute temperature. A logistic regression combines both signals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.measures import has_status
from voltrail.functions.times import (
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
    numbered_period_start,
    shift_timestamp,
)
from voltrail.operators.series import (
    PRECEDING_ROWS,
    CUMULATIVE_ROWS,
    SLICE,
    device_series,
    with_overlapping_slices,
    slice_window,
    drop_slice_overlap,
)
from voltrail.schema import FAULT, HIGH_TEMPERATURE_CELSIUS, OPERATIONAL
from voltrail.storage.files import materialize

HORIZON = 5 * MINUTE
LOOK_BACK = 15 * MINUTE
FEATURES = ("above_limit", "above_fast_mean", "above_slow_mean")

# Temperatures outside this range are error codes or spikes.
_PLAUSIBLE_CELSIUS = (10.0, 60.0)
_FAST_DECAY, _SLOW_DECAY = MINUTE, 4 * MINUTE
_STEPS_PER_DEGREE = 5


@dataclass(frozen=True)
class FaultRiskModel:
    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_fault_risk(readings: DataFrame, before: datetime) -> FaultRiskModel:
    """Fit on readings earlier than ``before``, with no label leakage from after the cutoff.

    Features are quantised to 0.2 degrees, so identical examples are aggregated into weighted rows.
    The optimiser then iterates over a table whose size is independent of the fleet size.
    """
    history = readings.filter(F.col("event_time") < timestamp_literal(before))
    complete_examples = _build_examples(history).filter(
        shift_timestamp("event_time", HORIZON) < timestamp_literal(before)
    )
    weighted_examples = materialize(
        complete_examples.groupBy("faulted", *FEATURES).count(), "fault_examples"
    )
    class_counts = dict(weighted_examples.groupBy("faulted").sum("count").collect())
    if len(class_counts) < 2:
        odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
        return FaultRiskModel(math.log(odds), {})
    training = weighted_examples.select(
        F.col("faulted").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        training
    )
    return FaultRiskModel(
        model.intercept, dict(zip(FEATURES, map(float, model.coefficients)))
    )


def score_fault_risk(
    readings: DataFrame, model: FaultRiskModel, since: datetime
) -> DataFrame:
    """Return the predicted risk and fault label for each operational reading from ``since``."""
    recent = readings.filter(
        F.col("event_time") >= timestamp_literal(since - LOOK_BACK)
    )
    examples = _build_examples(recent).filter(
        F.col("event_time") >= timestamp_literal(since)
    )
    return examples.select(
        "device_id", "event_time", "faulted", model.risk().alias("risk")
    )


def _build_examples(readings: DataFrame) -> DataFrame:
    """Build look-back features and a look-ahead fault label for each operational reading."""
    temperature = F.col("temperature")
    series = device_series(
        readings,
        temperature=F.when(temperature.between(*_PLAUSIBLE_CELSIUS), temperature),
        is_operational=has_status(OPERATIONAL),
        is_fault=has_status(FAULT),
    )
    past_window = slice_window().orderBy("event_time").rowsBetween(*CUMULATIVE_ROWS)
    future_window = (
        slice_window().orderBy(F.desc("event_time")).rowsBetween(*PRECEDING_ROWS)
    )
    time_in_slice = micros_between(
        numbered_period_start(F.col("slice"), SLICE), "event_time"
    )

    def compute_ewma(decay: timedelta) -> Column:
        weight = F.when(
            F.isnotnull(temperature), F.exp(time_in_slice / to_micros(decay))
        )
        return F.sum(temperature * weight).over(past_window) / F.sum(weight).over(
            past_window
        )

    next_fault_time = F.min(F.when(F.col("is_fault"), F.col("event_time"))).over(
        future_window
    )
    window_columns = {
        "faulted": (
            next_fault_time <= shift_timestamp("event_time", HORIZON)
        ).eqNullSafe(True),
        "level": F.last(temperature, ignorenulls=True).over(past_window),
        "fast_mean": compute_ewma(_FAST_DECAY),
        "slow_mean": compute_ewma(_SLOW_DECAY),
    }
    baselines = (
        F.lit(HIGH_TEMPERATURE_CELSIUS),
        F.col("fast_mean"),
        F.col("slow_mean"),
    )
    features = {
        name: _quantise(F.col("level") - base)
        for name, base in zip(FEATURES, baselines)
    }
    sliced = with_overlapping_slices(
        series, earlier=HORIZON, later=LOOK_BACK
    ).withColumns(window_columns)
    return drop_slice_overlap(sliced).filter("is_operational").withColumns(features)


def _quantise(degrees: Column) -> Column:
    return F.zeroifnull(F.rint(degrees * _STEPS_PER_DEGREE)) / _STEPS_PER_DEGREE
