"""Report tests on small datasets with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from tests.support.builders import at, messages, payload, reading, readings, table
from tests.support.compare import assert_rows, rows
from voltrail.analytics import (
    alerts,
    audits,
    curves,
    energy,
    metrics,
    quality,
    reliability,
    thermal,
)
from voltrail.functions.times import HOUR

EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)


def create_series_df(spark, column: str, by_minute: dict):
    return readings(
        spark, *(reading(minute, **{column: v}) for minute, v in by_minute.items())
    )


def test_invalid_input_nulls_only_dependent_metrics(spark):
    history_df = readings(
        spark, reading(0, voltage=0.0), reading(1, voltage=1e308, frequency=math.nan)
    )
    derived_df = metrics.derive_metrics(
        history_df, {"kilowatts": F.col("power_output") / 1000}
    )
    assert_rows(
        derived_df.drop("device_id", "event_time"),
        [(1, 0.0, None, 0.0, 5.0, 5.0), (2, None, None, None, 5.0, 5.0)],
    )


def test_time_buckets_support_custom_width_keys_and_measures(spark):
    history_df = create_series_df(
        spark, "voltage", {0: 370.0, 59.9: 390.0, 60: math.inf, None: 1.0}
    )
    assert_rows(
        metrics.time_bucket_metrics(history_df, HOUR, keys=[], measures=["voltage"]),
        [
            (at(0), "voltage", 2, 370.0, 390.0, 380.0),
            (at(60), "voltage", 0, None, None, None),
        ],
    )


def test_correlation_requires_three_valid_pairs_with_nonzero_variance(spark):
    history_df = readings(
        spark,
        reading(0, voltage=370.0, current_amps=16.0, temperature=30.0),
        reading(1, voltage=380.0, current_amps=14.0, temperature=31.0),
        reading(2, voltage=390.0, current_amps=12.0, temperature=-999.0),
    )
    correlations_df = metrics.measure_correlations(history_df).filter(
        "measure_b = 'voltage'"
    )
    assert_rows(
        correlations_df.select("measure_a", "pair_count", "correlation"),
        [("current_amps", 3, -1.0), ("temperature", 2, None)]
        + [
            (measure, 3, None)
            for measure in ("frequency", "power_output", "state_of_charge")
        ],
    )


def test_overheat_episodes_span_days_and_skip_missing_temperatures(spark):
    two_days = dict.fromkeys(range(-1440, 1441, 5), 36.0) | {
        0: 38.0,
        5: 38.0,
        7: math.nan,
    }
    history_df = create_series_df(
        spark, "temperature", two_days | {1441: 35.0, 1442: 37.0, 1447.1: 37.0}
    )
    assert_rows(
        thermal.overheat_episodes(history_df).drop("device_id"),
        [
            (at(-1440), at(1440), 577, 38.0, at(0), 36 + 4 / 577),
            (at(1442), at(1442), 1, 37.0, at(1442), 37.0),
            (at(1447.1), at(1447.1), 1, 37.0, at(1447.1), 37.0),
        ],
    )


def test_availability_caps_status_at_five_minutes_and_splits_at_midnight(spark):
    history_df = create_series_df(
        spark, "status", {-1: "operational", 2: "fault", 30: None}
    )
    assert_rows(
        reliability.device_availability(history_df).drop("device_id"),
        [(EVE, 60.0, 0.0, 0.0, 0.0, 1.0), (NEW_YEAR, 120.0, 0.0, 300.0, 300.0, 1 / 6)],
    )


def test_outage_ends_at_next_operational_reading(spark):
    statuses = {
        0: "operational",
        4: "fault",
        5: "maintenance",
        90: "fault",
        604: "operational",
    }
    history_df = create_series_df(
        spark, "status", statuses | {610: "operational", 611: "fault"}
    )
    assert_rows(
        reliability.fault_reliability(history_df),
        [("a", 2, 1, 36e3, 36e3, 300.0, 150.0)],
    )


def test_pre_fault_window_includes_start_and_excludes_onset(spark):
    history_df = readings(
        spark,
        reading(2.9, temperature=44.0, alerts=["too early"]),
        reading(3, temperature=40.0, alerts=["b", None]),
        reading(12, voltage=361.0, alerts=["a", "b"]),
        reading(13, temperature=45.0, alerts=["at the onset"], status="fault"),
        reading(500, status="fault"),
    )
    pre_fault_df = reliability.summarize_pre_fault_windows(history_df)
    assert_rows(pre_fault_df, [("a", at(13), 2, 40.0, 361.0, 15.0, ["a", "b"])])


def test_energy_is_attributed_to_interval_start_day(spark):
    history_df = create_series_df(
        spark, "power_output", {-1: 4000.0, 1: None, 2: 6000.0, 8: 6000.0}
    )
    assert_rows(energy.daily_energy(history_df), [("a", EVE, 1, 180.0, 0.25, 5000.0)])


def test_resample_interpolates_only_short_gaps(spark):
    history_df = create_series_df(spark, "temperature", {0.5: 30.0, 2.5: 34.0, 9: 20.0})
    assert_rows(
        curves.resample(history_df).select("grid_time", "temperature", "interpolated"),
        [(at(1), 31.0, True), (at(2), 33.0, True), (at(9), 20.0, False)],
    )


def test_downsample_is_idempotent(spark):
    history_df = create_series_df(
        spark, "temperature", {m: 30.0 + m * 7 % 5 for m in range(0, 130, 3)}
    )
    downsampled_df = curves.downsample(history_df)
    assert_rows(
        curves.downsample(downsampled_df.withColumn("reading_id", F.lit(1))),
        rows(downsampled_df),
    )


def test_fleet_power_counts_each_device_once_regardless_of_reporting_rate(spark):
    frequent_readings = (
        reading(-second / 60, power_output=100.0 + second) for second in range(50)
    )
    history_df = readings(
        spark, *frequent_readings, reading(-4, device_id="b", power_output=1.0)
    )
    curve_df = curves.fleet_power_curve(history_df).select(
        "grid_time", "online_count", "total_power"
    )
    assert_rows(
        curve_df,
        [
            (at(minute), 1, 1.0 if minute < 0 else 100.0)
            for minute in (-4, -3, -2, -1, 1, 2, 3, 4)
        ]
        + [(at(0), 2, 101.0)],
    )


def test_alert_reactivates_after_clearing_or_reporting_gap(spark):
    history_df = create_series_df(
        spark, "alerts", {0: ["x"], 1: ["x", "x"], 2: [], 3: ["x"], 20: ["x"]}
    )
    assert_rows(
        alerts.compute_alert_flapping(history_df), [("a", "x", 3, 2, 720.0, 300.0)]
    )


def test_duplicate_readings_do_not_extend_stuck_sensor_run(spark):
    nine_readings = [reading(minute, reading_id=minute) for minute in range(55, 64)]
    assert quality.detect_stuck_sensors(
        readings(spark, *nine_readings, *nine_readings), ["voltage"]
    ).isEmpty()
    stuck_df = quality.detect_stuck_sensors(
        readings(spark, *nine_readings, reading(68)), ["voltage"]
    )
    assert_rows(stuck_df, [("a", "voltage", at(55), at(68), 380.0, 10)])


def test_completeness_infers_missing_readings_from_cadence_and_excludes_long_gaps(
    spark,
):
    history_df = readings(spark, *map(reading, [0, 1, 2, 5, 6, 60]))
    assert_rows(
        quality.compute_reporting_completeness(history_df),
        [("a", NEW_YEAR, 60, 4, 2, 2 / 3)],
    )


def test_preferred_device_id_is_most_frequent_variant_with_lexicographic_tiebreak(
    spark,
):
    history_df = create_series_df(
        spark, "device_id", {0: "unit-1", 1: "UNIT-1", 2: "u 2", 3: "- ", 4: None}
    )
    messages_df = messages(
        spark, payload(device_id="u2"), payload(device_id="u2"), payload(device_id=2)
    )
    id_mapping_df = quality.reconcile_device_ids(
        history_df, messages_df, table(spark, "quoted_lines", [])
    )
    assert_rows(
        id_mapping_df.select("device_id", "preferred_id"),
        [("unit-1", "UNIT-1"), ("UNIT-1", "UNIT-1"), ("u 2", "u2"), ("u2", "u2")],
    )


def test_clock_skew_report_detects_fast_clock_despite_single_reset(spark):
    history_df = readings(
        spark, *(reading(minute, received_at=at(0)) for minute in (2, 3, -20_000))
    )
    assert_rows(audits.clock_skew_report(history_df), [("a", 3, 2, 1, 120.0, True)])
