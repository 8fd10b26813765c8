"""Hand-computed edge cases for reports: thresholds, ties, nulls, duplicates and day boundaries."""

from __future__ import annotations

from datetime import date
from math import inf, nan

import pyarrow.parquet as pq
import pytest

from tests.support.builders import create_arrow_table, at, payload, reading
from tests.support.compare import assert_rows
from voltrail.functions.times import utc
from voltrail.plans.registry import all_queries
from voltrail.sources.tables import TABLE_SCHEMAS, table_path

DAY_MINUTES = 24 * 60
EVE = date(2024, 12, 31)
FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 2)
RULE_COLUMNS = ("rule_id", "alert_name", "measure_name", "direction", "threshold")
RULES = [
    (1, "hot", "temperature", "above", 35.0),
    (2, "hot", "temperature", "above", 40.0),
    (3, "low", "voltage", "below", 365.0),
    (4, "unfinished", "voltage", None, 1.0),
    (5, "unknown", "humidity", "above", 1.0),
]


def message(
    value: str | None, offset: int = 0, partition: int = 0, minute: int = 0
) -> dict:
    metadata = {
        "partition_id": partition,
        "msg_offset": offset,
        "broker_time": at(minute),
    }
    return {**metadata, "msg_value": None if value is None else value.encode()}


@pytest.fixture
def query(spark, tmp_path):
    """Run a registered query on the given readings and messages, with sequential reading IDs."""

    def run_query(name: str, *history: dict, topic=()):
        tables = {
            "readings": [{"reading_id": i, **row} for i, row in enumerate(history, 1)],
            "telemetry_messages": list(topic),
            "alert_rules": [dict(zip(RULE_COLUMNS, rule)) for rule in RULES],
        }
        for table, records in tables.items():
            pq.write_table(
                create_arrow_table(TABLE_SCHEMAS[table], records),
                table_path(tmp_path, table),
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def heat(minute: float | None, degrees: float | None, **overrides) -> dict:
    return reading(minute, temperature=degrees, **overrides)


def test_alerts_require_strict_finite_breach_and_deduplicate_by_reading_and_rule(query):
    duplicate = heat(None, 41.0, reading_id=7, device_id=None)
    history = (
        heat(0, 35.0),
        heat(1, inf),
        heat(2, nan, voltage=364.0),
        duplicate,
        duplicate,
    )
    assert_rows(
        query("detect_alerts", *history),
        [
            (3, 3, "low", 365.0, "a", at(2), 364.0),
            (7, 1, "hot", 35.0, None, None, 41.0),
            (7, 2, "hot", 40.0, None, None, 41.0),
        ],
    )


def test_device_metrics_count_all_rows_but_aggregate_only_finite_values(query):
    history = (
        heat(0, -999.0),
        heat(None, 1.0),
        heat(1, nan),
        heat(2, None, device_id="A"),
    )
    assert_rows(
        query("device_metrics", *history).filter("measure_name = 'temperature'"),
        [
            ("a", "temperature", 3, 2, -999.0, 1.0, -499.0),
            ("A", "temperature", 1, 0, *[None] * 3),
        ],
    )


def test_alert_summary_counts_once_per_row_and_computes_share_over_all_rows(query):
    alert_lists = {0: ["x", "x", None], 1: None, 2: [], 3: ["x"], None: ["X"]}
    assert_rows(
        query(
            "alert_summary",
            *(reading(minute, alerts=alerts) for minute, alerts in alert_lists.items()),
        ),
        [("a", "x", 2, 0.4, at(0), at(3)), ("a", "X", 1, 0.2, None, None)],
    )


def test_hot_device_counts_parse_quoted_temperatures_and_exclude_threshold(query):
    payloads = [payload(temperature=value) for value in ("41.2", 35, "NaN", 36)]
    payloads += [
        '{"temperature": 50}',
        payload(device_id="cool"),
        payload(temperature=99)[:-1],
    ]
    assert_rows(
        query("hot_device_counts", topic=map(message, payloads)),
        [("a", 2, 4, 41.2), (None, 1, 1, 50.0)],
    )


def test_rules_with_same_alert_name_count_as_one_detection(query):
    matched = heat(0, 41.0, reading_id=9, alerts=["hot", "hot"])
    mismatched = heat(1, 36.0, alerts=None), heat(
        None, 35.0, alerts=["hot", "odd", None]
    )
    assert_rows(
        query("reported_vs_detected_alerts", *mismatched, matched, matched),
        [("a", "hot", 1, 1, 1), ("a", "odd", 0, 1, 0)],
    )


def test_calendar_rollup_splits_at_utc_midnight_and_counts_distinct_devices(query):
    history = (
        heat(-1, 36.0, status="fault"),
        heat(0, 30.0),
        heat(1, inf, device_id=None),
    )
    metrics_2024 = (1, 1, 1, 1, 36.0, 5000.0)
    metrics_2025 = (2, 1, 0, 0, 30.0, 5000.0)
    starts = {
        "hour": at(-60),
        "day": at(-1440),
        "month": utc(2024, 12, 1),
        "year": utc(2024, 1, 1),
    }
    assert_rows(
        query("calendar_rollup", *history, heat(None, 99.0)),
        [
            *((grain, start, *metrics_2024) for grain, start in starts.items()),
            *((grain, at(0), *metrics_2025) for grain in starts),
            ("all", None, 3, 1, 1, 1, 33.0, 5000.0),
        ],
    )


def test_trends_use_calendar_days_and_weight_days_equally(query):
    samples = [(0, 20.0), (0, 24.0), (0, 45.1), (1, 30.0), (7, 40.0), (8, 45.0)]
    history = [heat(day * DAY_MINUTES, degrees) for day, degrees in samples]
    assert_rows(
        query("day_over_day_trend", *history, heat(0, 32.0, device_id="b")),
        [
            ("a", FIRST, 22.0, None, None, 27.0),
            ("b", FIRST, 32.0, None, None, 27.0),
            ("a", SECOND, 30.0, 22.0, 22.0, 30.0),
            ("a", date(2025, 1, 8), 40.0, None, 26.0, 40.0),
            ("a", date(2025, 1, 9), 45.0, 40.0, 35.0, 45.0),
        ],
    )


def test_histogram_bins_round_down_including_negative_values(query):
    history = [
        reading(0, voltage=value, status=None) for value in (-0.1, -0.0, 1.99, 2.0, nan)
    ]
    voltage_df = query("measure_histograms", *history).filter(
        "measure_name = 'voltage'"
    )
    assert_rows(
        voltage_df.drop("measure_name"),
        [(None, -2.0, 1, 0.25), (None, 0.0, 2, 0.5), (None, 2.0, 1, 0.25)],
    )


def test_top_ten_hottest_devices_rank_by_minutes_then_peak_then_id(query):
    history = [heat(0, 36.0, device_id=device) for device in "abcdefghiZ"]
    history += [heat(minute, 35.5, device_id="long") for minute in (0.9, 1)]
    history += [heat(minute, 44.0, device_id="peak") for minute in (0, 0.5, 0.5)]
    ranked = [
        ("long", 2, 35.5),
        ("peak", 1, 44.0),
        *((device, 1, 36.0) for device in "Zabcdefg"),
    ]
    assert_rows(
        query("hottest_devices_daily", *history),
        [(FIRST, rank, *row) for rank, row in enumerate(ranked, 1)],
    )


def test_temperature_jumps_exceed_three_degrees_within_two_minutes_after_revisions(
    query,
):
    points = [
        (-3, 30.1),
        (-1, 33.1),
        (0, None),
        (1, 33.0),
        (1, 37.1),
        (3.01, 45.0),
        (4, 20.0),
    ]
    assert_rows(
        query("temperature_jumps", *(heat(*point) for point in points)),
        [("a", at(1), at(-1), 37.1, 4.0)],
    )


def test_status_periods_span_gaps_and_nulls_and_last_period_is_open_ended(query):
    statuses = [(0, "fault"), (1, None), (500, "x"), (500, "fault"), (501, "FAULT")]
    assert_rows(
        query(
            "status_periods",
            *(reading(minute, status=status) for minute, status in statuses),
        ),
        [
            ("a", at(0), at(501), at(500), "fault", None, 2),
            ("a", at(501), None, at(501), "FAULT", "fault", 1),
        ],
    )


def test_rolling_window_has_inclusive_bounds_and_crosses_midnight(query):
    points = [(-5, 20.0), (5, 40.0), (5.01, nan), (16, None)]
    assert_rows(
        query("rolling_temperature", *(heat(*point) for point in points)).drop(
            "device_id"
        ),
        [
            (at(-5), 1, 20.0, 20.0, 20.0),
            (at(5), 2, 30.0, 20.0, 40.0),
            (at(5.01), 1, 40.0, 40.0, 40.0),
            (at(16), 0, None, None, None),
        ],
    )


def test_reporting_gaps_exceed_five_minutes_and_are_ongoing_for_offline_devices(query):
    others = (
        reading(100, device_id="b"),
        reading(95, device_id="c"),
        reading(900, device_id=None),
    )
    assert_rows(
        query("reporting_gaps", reading(0), reading(5), reading(10.5), *others),
        [("a", at(5), at(10.5), 330.0, False), ("a", at(10.5), at(100), 5370.0, True)],
    )


def test_data_quality_profile_distinguishes_null_from_invalid(query):
    week_minutes = 7 * DAY_MINUTES
    history = (
        reading(
            -week_minutes, received_at=at(0), voltage=400.0, device_id="", alerts=[None]
        ),
        reading(
            -week_minutes - 1,
            received_at=at(0),
            voltage=nan,
            status="Fault",
            alerts=None,
        ),
        reading(1, received_at=at(0), voltage=None, device_id=None),
    )
    profile_df = query("data_quality_profile", *history)
    assert profile_df.count() == 10
    defect_counts = {
        "device_id": (1, 1),
        "event_time": (0, 2),
        "voltage": (1, 1),
        "status": (0, 1),
        "alerts": (1, 1),
    }
    assert_rows(
        profile_df.filter("null_count + invalid_count > 0"),
        [(FIRST, column, 3, *counts) for column, counts in defect_counts.items()],
    )


def test_lag_percentiles_are_observed_values(query):
    history = [
        reading(minute, received_at=at(30)) for minute in (31, 30, 20, 19.5, None)
    ]
    assert_rows(
        query("ingest_lag_report", *history, reading(None, received_at=at(60))),
        [
            (at(0), 5, 4, 1, 1, 0.0, 630.0, 630.0),
            (at(60), 1, 0, 0, 0, None, None, None),
        ],
    )


def test_resend_audit_requires_new_id_and_compares_first_and_last_values(query):
    duplicate = heat(9, 30.0, reading_id=99)
    points = [
        (0, 30.0),
        (0, 90.0),
        (0, 32.5),
        (1, 30.0),
        (1, 30.0),
        (2, 30.0),
        (2, None),
    ]
    audit_df = query(
        "resend_revision_audit",
        *(heat(*point) for point in points),
        duplicate,
        duplicate,
    )
    assert_rows(
        audit_df.filter("revised_count > 0"), [(FIRST, "temperature", 3, 2, 2.5)]
    )


def test_offset_audit_counts_gap_ranges_and_excludes_earliest_copy_from_duplicates(
    query,
):
    topic = [
        message("é", 10, minute=5),
        message("", 11),
        message("", 14),
        message(None, 200),
    ]
    assert_rows(
        query("topic_offset_audit", topic=[*topic, message("é", 7, partition=1)]),
        [(0, 4, 2, 10, 200, 187, 2, 1), (1, 1, 2, 7, 7, 0, 0, 0)],
    )


def test_reconciliation_matches_topic_and_history_by_event_time_and_max_temperature(
    query,
):
    payloads = [
        payload(timestamp="2025-01-01T05:30:00+05:30", temperature="30"),
        payload(0, temperature=20),
        payload(1, temperature=None),
        payload(2, temperature=None),
        payload(3),
    ]
    history = heat(0, 30.0), heat(1, nan), heat(2, 30.0), heat(60, 30.0)
    assert_rows(
        query("landing_reconciliation", *history, topic=map(message, payloads)),
        [(at(0), 1, 0, 3, 1), (at(60), 0, 1, 0, 0)],
    )


def test_noisy_devices_include_one_percent_share_and_exclude_much_smaller_shares(query):
    history = [reading(0, alerts=["x", "x"])] * 296 + [
        reading(0, alerts=["y", None])
    ] * 3
    history += [reading(0, alerts=["z"]), reading(None, alerts=["x"])]
    assert_rows(
        query("approx_noisy_devices", *history),
        [(FIRST, "a", "x", 296, 300), (FIRST, "a", "y", 3, 300)],
    )


def test_catalog_report_returns_strings_and_empty_day_for_null_timestamps(query):
    payloads = [
        payload(-1, temperature="35.5", status="fault"),
        payload(-1, temperature=35, alerts=[None]),
        payload(timestamp=None, alert="x"),
        payload(device_id=None),
    ]
    assert_rows(
        query("ingest_catalog_report", topic=map(message, payloads)),
        [("a", str(EVE), "2", "1", "1", "1"), ("a", "", "1", "0", "0", "1")],
    )


def test_backtest_matches_warnings_to_fault_onsets_in_next_ten_minutes(query):
    history = [
        heat(54, 36.0),
        heat(55, 36.0),
        heat(62, 41.0),
        heat(63, 44.0, status="maintenance"),
        heat(65, 44.0, status="fault"),
        heat(66, 44.0, status="fault"),
        heat(67, 30.0, status=None),
        heat(68, 30.0, status="fault"),
        heat(69, 41.0),
        heat(70, 30.0, status="fault", device_id="b"),
    ]
    assert_rows(
        query("alert_rule_backtest", *history),
        [
            (1, "hot", 4, 2, 3, 2, 480.0),
            (2, "hot", 2, 1, 3, 2, 270.0),
            *((rule[0], rule[1], 0, 0, 3, 0, None) for rule in RULES[2:]),
        ],
    )
