"""Predicates and small aggregates over measures, statuses and alerts."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.schema import HIGH_TEMPERATURE_CELSIUS, MEASURES

DEDUP_KEY_COLUMNS = ("event_time", "device_id", "unplaced_id")


def is_finite(value: Column | str) -> Column:
    """Returns false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replaces NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def exceeds_temperature(limit: float = HIGH_TEMPERATURE_CELSIUS) -> Column:
    """Checks that ``temperature`` is finite and exceeds the limit. Supports Parquet pushdown."""
    temperature = F.col("temperature")
    return (temperature > limit) & (temperature < math.inf)


def is_nominal(*measures: str) -> Column:
    """Checks that all the given measures are within their nominal ranges, inclusive."""
    checks = (
        F.col(name).between(MEASURES[name].low, MEASURES[name].high)
        for name in measures
    )
    return reduce(operator.and_, checks)


def has_status(status: str) -> Column:
    """Compares ``status`` to the given value using null-safe equality."""
    return F.col("status").eqNullSafe(status)


def has_device_and_time() -> Column:
    """Checks that ``device_id`` and ``event_time`` are both non-null."""
    return F.isnotnull("device_id") & F.isnotnull("event_time")


def alert_set(alerts: Column | str = "alerts") -> Column:
    """Returns the sorted, distinct, non-null alert names, or an empty array for null input."""
    names = F.array_except(alerts, F.array(F.lit(None).cast("string")))
    return F.coalesce(F.sort_array(names), F.array())


def reading_dedup_key() -> list[Column]:
    """Returns the dedup key: event time and device, plus ``reading_id`` if either is null."""
    return [
        F.col("event_time"),
        F.col("device_id"),
        F.when(~has_device_and_time(), F.col("reading_id")),
    ]


def with_dedup_key(readings: DataFrame) -> DataFrame:
    """Adds ``unplaced_id`` so that ``DEDUP_KEY_COLUMNS`` matches :func:`reading_dedup_key`."""
    return readings.withColumns(dict(zip(DEDUP_KEY_COLUMNS, reading_dedup_key())))


def partial_mean_aggregates(*measures: str) -> list[Column]:
    """Returns ``<measure>_sum`` and ``<measure>_count``, which are additive, unlike a mean."""
    return [
        aggregate(finite_or_null(name)).alias(f"{name}_{suffix}")
        for name in measures
        for suffix, aggregate in (("sum", F.sum), ("count", F.count))
    ]
