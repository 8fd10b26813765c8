"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support.builders import reading, readings
from tests.support.compare import collect_records
from voltrail.analytics import sketches
from voltrail.plans.models import queries
from voltrail.schema import MEASURES
from voltrail.sources.tables import load_readings


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_records(
        load_readings(spark, data_dir).filter("event_time IS NOT NULL")
    ):
        for name in MEASURES:
            if row[name] is not None and math.isfinite(row[name]):
                groups[row["event_time"].date(), name].append(row[name])

    estimates = collect_records(queries.approx_measure_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["event_day"], row["measure_name"]])
        tolerance = 0.001 * len(values) + 1
        assert row["value_count"] == len(values)
        assert row["p05"] <= row["p50"] <= row["p95"] <= row["p99"]
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_active_devices_are_estimated_for_every_period(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in collect_records(
        load_readings(spark, data_dir).dropna(subset=["device_id", "event_time"])
    ):
        hour = row["event_time"].replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            rows_by_period[period].append(row)

    estimates = collect_records(queries.approx_active_devices(spark, data_dir))
    assert len(estimates) == len(rows_by_period)
    for estimate in estimates:
        period_rows = rows_by_period[estimate["grain"], estimate["period_start"]]
        fault_rows = [row for row in period_rows if row["status"] == "fault"]
        assert estimate["reading_count"] == len(period_rows)
        assert estimate["active_devices"] == len(
            {row["device_id"] for row in period_rows}
        )
        assert estimate["faulty_devices"] == len(
            {row["device_id"] for row in fault_rows}
        )


def test_sketch_size_and_error_stay_bounded_for_large_fleet(spark):
    fleet_size = 100_000
    device_ids = F.explode(
        F.sequence(F.lit(1), F.lit(fleet_size)).cast("array<string>")
    )
    fleet_df = readings(spark, reading(0), reading(60, status="fault")).withColumn(
        "device_id", device_ids
    )
    hourly_df = sketches.hourly_activity_sketches(fleet_df)
    assert all(len(row["active"]) < 33 * 1024 for row in collect_records(hourly_df))
    (overall,) = collect_records(
        sketches.active_devices(hourly_df).filter("grain = 'all'")
    )
    assert abs(overall["active_devices"] - fleet_size) < 0.03 * fleet_size
    assert abs(overall["faulty_devices"] - fleet_size) < 0.03 * fleet_size
