"""Scalability checks on physical plans: pushdown, pruning, scan counts and shuffles."""

from __future__ import annotations

import re

import pytest

from tests.support.compare import physical_plan
from voltrail.plans.registry import all_queries
from voltrail.session import scoped_settings

QUERIES = all_queries()
REPORTS = [
    name
    for name, query in QUERIES.items()
    if re.search("reports|quality", query.__module__)
]


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns the physical plan of a named query.

    Auto-broadcast is disabled to mimic large tables, and AQE so that reused exchanges are visible.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with scoped_settings(spark, settings):
        yield lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert plan.count("Exchange SinglePartition") <= plan.count("Subquery")


@pytest.mark.parametrize(
    "name", ["hot_device_counts", "normalize_readings", "landing_reconciliation"]
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(StructField(items") == 1


def test_only_required_fields_are_parsed(plan_of):
    plan = plan_of("hot_device_counts")
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "voltage" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("hottest_devices_daily")
    assert "GreaterThan(temperature,35.0)" in plan
    assert (
        "ReadSchema: struct<device_id:string,event_time:timestamp,temperature:double>"
        in plan
    )


def test_offset_audit_scans_payloads_once_without_sort_aggregate(plan_of):
    plan = plan_of("topic_offset_audit")
    assert plan.count("msg_value:binary") == 1
    assert "SortAggregate" not in plan


def test_range_scan_prunes_partitions_and_row_groups(plan_of):
    plan = plan_of("history_range_scan")
    assert re.search(r"PartitionFilters: \[[^\]]*2024-12-31[^\]]*2025-01-02", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(event_time", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("day_over_day_trend", 1),
        ("alert_summary", 1),
        ("approx_noisy_devices", 1),
        ("ingest_lag_report", 2),
    ],
)
def test_reused_aggregate_is_computed_once(plan_of, name, scans):
    assert plan_of(name).count("FileScan") == scans


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("derive_metrics", 0),
        ("device_metrics", 1),
        ("detect_alerts", 1),
        ("rolling_temperature", 2),
        ("status_periods", 3),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "temperature_jumps",
        "rolling_temperature",
        "overheat_episodes",
        "minute_grid_resample",
    ],
)
def test_shuffles_never_partition_by_device_alone(plan_of, name):
    for partition_keys in re.findall(r"Exchange hashpartitioning\((.*)", plan_of(name)):
        assert re.match("event_time|slice|lane", partition_keys)


@pytest.mark.parametrize("name", ["payload_schema_discovery", "measure_histograms"])
def test_proportions_over_unbounded_groups_avoid_window_functions(plan_of, name):
    assert "Window" not in plan_of(name)
