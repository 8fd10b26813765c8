"""Approximate fleet-wide metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.measures import (
    alert_set,
    finite_or_null,
    has_status,
    has_device_and_time,
)
from voltrail.functions.times import DAY, HOUR, period_start, utc_date
from voltrail.operators.relational import alias_columns, stack
from voltrail.schema import FAULT, MEASURES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**15 HyperLogLog registers: at most 32 KiB per sketch, for a standard error of 0.6 percent.
SKETCH_BITS = 15


def measure_percentiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily percentiles of each measure, with relative rank error up to ``rank_error``."""
    probabilities = F.lit(list(QUANTILES.values()))

    def summarize_measure(name: str) -> Column:
        value = finite_or_null(name)
        estimates = F.percentile_approx(value, probabilities, int(1 / rank_error))
        percentiles = {
            label: F.get(estimates, index) for index, label in enumerate(QUANTILES)
        }
        return F.struct(
            F.count(value).alias("value_count"), *alias_columns(percentiles)
        ).alias(name)

    return (
        readings.filter(F.isnotnull("event_time"))
        .groupBy(utc_date("event_time").alias("event_day"))
        .agg(*map(summarize_measure, MEASURES))
        .unpivot("event_day", list(MEASURES), "measure_name", "summary")
        .select("event_day", "measure_name", "summary.*")
        .filter("value_count > 0")
    )


def hourly_activity_sketches(readings: DataFrame) -> DataFrame:
    """Build hourly reading counts and mergeable HLL sketches of active and faulty devices."""
    # Hash first so that an empty device ID is counted; the sketch ignores empty strings.
    device_hash = F.xxhash64("device_id")
    return (
        readings.filter(has_device_and_time())
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "device_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.bool_or(has_status(FAULT)).alias("faulted"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_agg(device_hash, SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(F.when(F.col("faulted"), device_hash), SKETCH_BITS).alias(
                "faulty"
            ),
        )
    )


def active_devices(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate active and faulty device counts per hour, per day and overall."""
    grains = {
        "hour": {"period_start": F.col("hour_start")},
        "day": {"period_start": period_start("hour_start", DAY)},
        "all": {"period_start": F.lit(None).cast("timestamp_ltz")},
    }
    return (
        stack(sketches, ["*"], "grain", grains)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_devices"),
            F.hll_sketch_estimate(F.hll_union_agg("faulty")).alias("faulty_devices"),
        )
    )


def find_alert_heavy_hitters(
    readings: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find (device, alert) pairs that make up at least ``min_share`` of a day's reported alerts.

    Map-side aggregation already reduces each task's data to one row per pair, so the counts are
    exact rather than estimated. The default threshold also includes pairs approaching one percent.
    """
    pair_counts = (
        readings.filter(has_device_and_time() & (F.size("alerts") > 0))
        .select(
            utc_date("event_time").alias("event_day"),
            "device_id",
            F.explode(alert_set()).alias("alert_name"),
        )
        .groupBy("event_day", "device_id", "alert_name")
        .agg(F.count("*").alias("estimated_reports"))
    )
    daily_totals = pair_counts.groupBy("event_day").agg(
        F.sum("estimated_reports").alias("day_reports")
    )
    is_heavy_hitter = F.col("estimated_reports") / F.col("day_reports") >= min_share
    return pair_counts.join(daily_totals, "event_day").filter(is_heavy_hitter)
