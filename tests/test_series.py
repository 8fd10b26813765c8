"""Tests that time-sliced operators match a full-series reference at any slice width."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, create_df, reading, readings
from tests.support.compare import assert_rows
from voltrail.functions.times import DAY, MINUTE
from voltrail.operators import series as operators
from voltrail.operators.folds import highest, min_fold, total
from voltrail.operators.ranks import exact_median, percentile_rank, values_at_ranks
from voltrail.operators.runs import find_runs

WIDTHS = pytest.mark.parametrize("width", [MINUTE, 17 * MINUTE, DAY], ids=str)
GAP = 5 * MINUTE


def random_points(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    minute = 0.0
    value = 1
    points = []
    for _ in range(count):
        minute += rng.choice([0.25, 0.5, 1, 1, 2, 5, 5.25, 10, 90])
        value = rng.choice([1, 2, 3, None]) if rng.random() < 0.3 else value
        points.append((at(minute), value))
    return points


POINTS = {
    "a": random_points(1, 400),
    "b": random_points(2, 150),
    "single": random_points(3, 1),
}


@pytest.fixture
def series(spark):
    records = [
        (device, *point) for device, points in POINTS.items() for point in points
    ]
    return create_df(
        spark, "device_id string, event_time timestamp, value int", records
    )


def test_device_series_keeps_max_reading_id_per_timestamp_even_with_null_value(spark):
    history_df = readings(
        spark,
        reading(0, temperature=40.0),
        reading(0, temperature=None),
        reading(1, reading_id=9),
        reading(1, reading_id=9),
        reading(None),
        reading(2, device_id=None),
    )
    series_df = operators.device_series(history_df, temperature="temperature")
    assert_rows(series_df, [(at(0), "a", None), (at(1), "a", 30.0)])


@WIDTHS
@pytest.mark.parametrize("max_gap", [None, GAP], ids=str)
def test_find_runs_matches_reference(series, width, max_gap):
    expected = []
    for device, points in POINTS.items():
        runs = []
        for time, value in points:
            within_gap = runs and (max_gap is None or time - runs[-1][1][-1] <= max_gap)
            if not (within_gap and runs[-1][0] == value):
                runs.append((value, []))
            runs[-1][1].append(time)
        padded = [(None, [None]), *runs, (None, [None])]
        for (previous, _), (value, times), (_, following) in zip(
            padded, padded[1:], padded[2:]
        ):
            run_stats = (times[0], times[-1], len(times), value and value * len(times))
            expected.append((device, value, *run_stats, previous, following[0]))
    options = {"max_gap": max_gap, "folds": {"sum": total("value")}, "width": width}
    assert_rows(find_runs(series, "value", **options), expected)
    filtered_df = find_runs(series, "value", only=F.col("value") == 2, **options)
    assert_rows(filtered_df, [run for run in expected if run[1] == 2])


@WIDTHS
@pytest.mark.parametrize(
    ("operator", "step"), [(operators.with_previous, -1), (operators.with_next, 1)]
)
def test_lag_and_lead_match_reference(series, width, operator, step):
    expected = []
    for device, points in POINTS.items():
        for i, point in enumerate(points):
            in_bounds = 0 <= i + step < len(points)
            within_gap = in_bounds and abs(points[i + step][0] - point[0]) <= GAP
            expected.append(
                (device, *point, *(points[i + step] if within_gap else (None, None)))
            )
    assert_rows(operator(series, GAP, width), expected)


@pytest.mark.parametrize("include_own", [True, False])
def test_trailing_aggregates_match_reference(series, include_own):
    expected = []
    for device, points in POINTS.items():
        for i, (time, value) in enumerate(points):
            window = [v for t, v in points[: i + include_own] if time - t <= GAP and v]
            expected.append(
                (device, time, value, sum(window) or None, min(window, default=None))
            )
    aggregates = {"sum": total("value"), "low": min_fold("value")}
    assert_rows(
        operators.with_trailing_aggregates(series, GAP, aggregates, include_own),
        expected,
    )


@WIDTHS
@pytest.mark.parametrize(("fold", "plain"), [(total, sum), (highest, max)])
def test_following_aggregate_matches_reference(series, width, fold, plain):
    expected = []
    for device, points in POINTS.items():
        for i, point in enumerate(points):
            following_values = [value for _, value in points[i + 1 :] if value]
            expected.append(
                (device, *point, plain(following_values) if following_values else None)
            )
    actual_df = operators.with_following_aggregate(
        series, "later", fold("value"), width
    )
    assert_rows(actual_df.drop("slice"), expected)


@pytest.mark.parametrize("bin_width", [0.01, 7, 1e9])
def test_exact_percentiles_at_any_bin_width(spark, bin_width):
    rng = random.Random(4)
    groups = {
        n: sorted(rng.randint(-40, 40) / 2 for _ in range(n))
        for n in (1, 2, 19, 20, 501)
    }
    records = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ]
    values_df = create_df(spark, "key int, value double", [*records, (0, None)])
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (1, 95, 100)}
    assert_rows(
        values_at_ranks(values_df, ["key"], "value", bin_width, ranks),
        [
            (n, *(v[math.ceil(p * n / 100) - 1] for p in (1, 95, 100)))
            for n, v in groups.items()
        ],
    )
    assert_rows(
        exact_median(values_df, ["key"], "value", bin_width, "median"),
        [(key, statistics.median(group)) for key, group in groups.items()],
    )
