"""Tests for models: parity with reference implementations, invariants and holdout accuracy."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, reading, readings
from tests.support.compare import assert_rows, collect_records, rows
from voltrail.functions.times import MINUTE, timestamp_literal, utc
from voltrail.models import anomaly, bands, charge_forecast, fault_risk, peers, wear
from voltrail.models.thermal_response import fit_thermal_response
from voltrail.plans.models import queries
from voltrail.schema import MEASURES
from voltrail.sources.tables import load_readings


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def reference_series(history_df) -> pd.DataFrame:
    keys = ["device_id", "event_time"]
    keyed_pdf = to_pandas_df(history_df).dropna(subset=keys)
    return keyed_pdf.sort_values([*keys, "reading_id"]).drop_duplicates(
        keys, keep="last"
    )


def nominal_range_mask(table: pd.DataFrame, measures) -> pd.Series:
    masks = [
        table[name].between(MEASURES[name].low, MEASURES[name].high)
        for name in measures
    ]
    return pd.concat(masks, axis=1).all(axis=1)


def reference_rainflow(history_df) -> list[tuple]:
    counts = defaultdict(lambda: [0, 0, 0.0])
    for device, charges in reference_series(history_df).groupby("device_id")[
        "state_of_charge"
    ]:
        scaled = (
            Decimal(repr(charge)) * 10 for charge in charges if 0 <= charge <= 100
        )
        levels = [
            int(level)
            for level, _ in groupby(x.quantize(1, ROUND_HALF_UP) for x in scaled)
        ]
        reversals = [
            b
            for a, b, c in zip(levels, levels[1:], levels[2:])
            if (b - a) * (c - b) < 0
        ]
        points = [levels[0], *reversals, levels[-1]] if len(levels) > 1 else []
        i = 0
        while i + 4 <= len(points):
            a, b, c, d = points[i : i + 4]
            if abs(b - c) <= min(abs(a - b), abs(c - d)):
                counts[device, abs(b - c) // 100 * 10][0] += 1
                counts[device, abs(b - c) // 100 * 10][2] += abs(b - c) / 1000
                del points[i + 1 : i + 3]
                i = -1
            i += 1
        for a, b in pairwise(points):
            counts[device, abs(a - b) // 100 * 10][1] += 1
            counts[device, abs(a - b) // 100 * 10][2] += abs(a - b) / 2000
    return [(*key, *totals) for key, totals in counts.items()]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cycle_counts_match_reference_rainflow(spark, data_dir):
    expected = reference_rainflow(load_readings(spark, data_dir))
    assert_rows(queries.charge_cycle_counts(spark, data_dir), expected)


def test_cycle_counts_with_ties_match_reference_across_hours_and_months(spark):
    rng, records = random.Random(5), []
    for device in range(30):
        minute = 0
        for _ in range(rng.choice([1, 2, 3, 40, 150])):
            minute += rng.choice([5, 5, 5, 10, 60, 20_000])
            charge = rng.choice(
                [0.0, 20.05, 20.1, 40.0, 60.0, 80.0, 100.0, 100.01, None]
            )
            records.append(
                reading(minute, device_id=str(device), state_of_charge=charge)
            )
    history_df = readings(spark, *records)
    assert_rows(wear.charge_cycle_counts(history_df), reference_rainflow(history_df))


def test_cycle_counts_match_reference_when_dense_hour_is_chunked(spark, monkeypatch):
    monkeypatch.setattr(wear, "STRETCH_POINTS", 7)
    monkeypatch.setattr(wear, "STRETCHES_PER_JOIN", 3)
    charges = random.Random(7).choices([0.0, 10.0, 10.0, 35.5, 60.0, 99.9], k=600)
    records = (
        reading(step / 100, state_of_charge=charge)
        for step, charge in enumerate(charges)
    )
    history_df = readings(spark, *records)
    assert_rows(wear.charge_cycle_counts(history_df), reference_rainflow(history_df))


@pytest.mark.parametrize("max_size", [1000, 2])
def test_extreme_values_are_clipped_as_outliers(spark, max_size):
    voltages = [379.0, 381.0] * 50 + [500.0, 1e200, 1.7e308, 1.7e308]
    history_df = readings(
        spark, *(reading(n, voltage=value) for n, value in enumerate(voltages))
    )
    bands_df = bands.normal_operating_bands(
        history_df, ["voltage"], max_histogram_size=max_size
    )
    assert_rows(bands_df, [("a", "voltage", 104, 100, 3, 379.0, 380.0, 381.0)])


def test_multi_pass_clipping_of_oversized_histograms_matches_in_row_clipping(spark):
    rng = random.Random(6)
    heavy_tailed = [reading(n, voltage=380 + rng.gauss(0, 1) ** 5) for n in range(300)]
    slow_converging = [
        reading(n, device_id="b", voltage=10.0**n if n < 15 else 0.0) for n in range(60)
    ]
    history_df = readings(spark, *heavy_tailed, *slow_converging)
    clipper = bands.SigmaClipper(max_passes=4)
    in_row_df = bands.normal_operating_bands(history_df, clipping=clipper)
    multi_pass_df = bands.normal_operating_bands(
        history_df, clipping=clipper, max_histogram_size=5
    )
    assert_rows(multi_pass_df, rows(in_row_df))
    (unconverged,) = collect_records(
        in_row_df.where("device_id = 'b' AND measure_name = 'voltage'")
    )
    assert (unconverged["rounds"], unconverged["kept_count"]) == (4, 56)


def test_thermal_fit_recovers_known_slopes_from_short_series(spark):
    def make_reading(step: int, device: str, amps: float) -> dict:
        temperature = 20 + 0.5 * amps + 40 * step / 86_400
        return reading(
            step / 60, device_id=device, current_amps=amps, temperature=temperature
        )

    history_df = readings(
        spark,
        *(make_reading(step, "fits", 10 + step * 7 % 10) for step in range(-15, 15)),
        *(make_reading(step, "constant load", 12.3) for step in range(30)),
        *(make_reading(step, "load follows time", 10 + step / 4) for step in range(30)),
        *(make_reading(step, "too few", 10 + step % 3) for step in range(29)),
    )
    assert_rows(
        fit_thermal_response(history_df).drop("example_count", "mean_temperature"),
        [
            ("fits", 0.5, 40.0, 0.0),
            ("constant load", None, None, None),
            ("load follows time", None, None, None),
        ],
        tolerance=1e-7,
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    history_pdf = to_pandas_df(load_readings(spark, data_dir)).drop_duplicates(
        "reading_id"
    )
    history_pdf = history_pdf.sort_values("reading_id")
    train_mask = (
        nominal_range_mask(history_pdf, MEASURES)
        & (history_pdf.status == "operational")
    ).to_numpy()
    values = history_pdf[list(MEASURES)].replace([np.inf, -np.inf], np.nan).to_numpy()
    centred = values - values[train_mask].mean(axis=0)
    expected = (
        centred @ np.linalg.inv(np.cov(values[train_mask].T, bias=True)) * centred
    ).sum(axis=1)

    scored_pdf = to_pandas_df(
        queries.multivariate_anomaly_scores(spark, data_dir).orderBy("reading_id")
    )
    np.testing.assert_allclose(scored_pdf.score, expected, rtol=1e-9)
    assert scored_pdf.score[train_mask].mean() == pytest.approx(6)
    assert list(scored_pdf.anomalous) == [
        None if np.isnan(x) else x > 22.46 for x in expected
    ]


@pytest.mark.parametrize("flaw", ["constant", "dependent", "no healthy readings"])
def test_degenerate_anomaly_model_returns_null_scores(spark, flaw):
    rng, records = random.Random(7), []
    for minute in range(50):
        values = {name: rng.uniform(m.low, m.high) for name, m in MEASURES.items()}
        overrides = {
            "constant": {"frequency": 60.1},
            "dependent": {"temperature": values["current_amps"] * 2 + 0.1},
            "no healthy readings": {"status": "fault"},
        }
        records.append(reading(minute, **values | overrides[flaw]))
    history_df = readings(spark, *records)
    scored_df = anomaly.score_anomalies(
        history_df, anomaly.fit_normal_behaviour(history_df)
    )
    assert rows(scored_df.select("score", "anomalous")) == [(None, None)] * 50


def test_clusters_are_converged_deterministic_and_numbered_by_first_device(
    spark, data_dir
):
    history_df = load_readings(spark, data_dir)
    clusters_df = queries.device_profile_clusters(spark, data_dir)
    devices_pdf = to_pandas_df(clusters_df).set_index("device_id").sort_index()
    history_pdf = to_pandas_df(history_df)
    measures = list(peers.PROFILE_FEATURES.values())
    profiles = (
        history_pdf[nominal_range_mask(history_pdf, measures)]
        .groupby("device_id")[measures]
        .mean()
    )
    np.testing.assert_allclose(
        devices_pdf[list(peers.PROFILE_FEATURES)], profiles, rtol=1e-10
    )

    z_scores = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = z_scores.groupby(devices_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(z_scores.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(devices_pdf)), devices_pdf.cluster_id]
    np.testing.assert_allclose(devices_pdf.distance, assigned_distances, atol=1e-8)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert list(devices_pdf.cluster_id.unique()) == [0, 1, 2, 3]
    assert_rows(peers.cluster_devices(history_df.repartition(5)), rows(clusters_df))


@pytest.mark.parametrize(
    "charges", [[50.1], [50.1, 50.1], [70.3, 50.1, 70.3, 50.1, 50.1]]
)
def test_one_cluster_per_distinct_profile_when_fewer_than_four(spark, charges):
    records = [
        reading(
            minute, device_id=f"u{device}", temperature=30.1, state_of_charge=charge
        )
        for device, charge in enumerate(charges)
        for minute in range(3 + 4 * device)
    ]
    clusters_df = peers.cluster_devices(readings(spark, *records)).drop(
        *peers.PROFILE_FEATURES
    )
    assert_rows(
        clusters_df,
        [(f"u{device}", int(c != charges[0]), 0.0) for device, c in enumerate(charges)],
    )


def test_fault_labels_match_reference_and_risks_are_valid_probabilities(
    spark, data_dir
):
    expected = []
    for device, series in reference_series(load_readings(spark, data_dir)).groupby(
        "device_id"
    ):
        fault_times = series.event_time[series.status == "fault"]
        is_example = (series.status == "operational") & (
            series.event_time >= queries.TRAINING_CUTOFF
        )
        for time in series.event_time[is_example]:
            faulted = fault_times.between(
                time, time + 5 * MINUTE, inclusive="right"
            ).any()
            expected.append((device, time.value // 1000, bool(faulted)))
    scored_df = queries.fault_risk_model(spark, data_dir)
    assert_rows(
        scored_df.select("device_id", F.unix_micros("event_time"), "faulted"), expected
    )
    assert all(0 <= row["risk"] <= 1 for row in collect_records(scored_df))


def test_fault_risk_auc_beats_temperature_baseline_on_holdout(spark, sample_dir):
    scored_pdf = to_pandas_df(queries.fault_risk_model(spark, sample_dir))
    scored_pdf = scored_pdf.merge(reference_series(load_readings(spark, sample_dir)))
    scored_pdf = scored_pdf[nominal_range_mask(scored_pdf, ["temperature"])]
    baseline_auc = area_under_roc(scored_pdf.temperature, scored_pdf.faulted)
    assert area_under_roc(scored_pdf.risk, scored_pdf.faulted) > baseline_auc


def test_training_and_scoring_do_not_leak_future_data(spark, sample_dir):
    history_df = load_readings(spark, sample_dir)
    cutoff = queries.TRAINING_CUTOFF
    train_df = history_df.where(F.col("event_time") < timestamp_literal(cutoff))
    model, train_only_model = (
        fault_risk.fit_fault_risk(df, cutoff) for df in (history_df, train_df)
    )
    assert train_only_model.weights == pytest.approx(model.weights)
    assert charge_forecast.fit_damping(train_df, cutoff) == charge_forecast.fit_damping(
        history_df, cutoff
    )

    as_of_filter = F.col("event_time") < timestamp_literal(utc(2025, 1, 3, 14, 37))
    with_future_df = fault_risk.score_fault_risk(history_df, model, cutoff).where(
        as_of_filter
    )
    without_future_df = fault_risk.score_fault_risk(
        history_df.where(as_of_filter), model, cutoff
    )
    assert_rows(with_future_df.drop("faulted"), rows(without_future_df.drop("faulted")))


def test_risk_is_small_constant_when_training_data_has_no_faults(spark):
    history_df = readings(
        spark, *map(reading, range(30)), reading(40, temperature=None)
    )
    model = fault_risk.fit_fault_risk(history_df, before=at(35))
    assert_rows(
        fault_risk.score_fault_risk(history_df, model, at(35)),
        [("a", at(40), False, 1 / 32)],
    )


def test_forecasts_cover_exactly_the_buckets_with_two_predecessors(spark, data_dir):
    history_pdf = to_pandas_df(load_readings(spark, data_dir))
    history_pdf = history_pdf[nominal_range_mask(history_pdf, ["state_of_charge"])]
    buckets = history_pdf.groupby(
        ["device_id", history_pdf.event_time.dt.floor("5min")]
    )
    levels = buckets.state_of_charge.mean().to_dict()
    step = 5 * MINUTE
    expected = [
        (device, start.value // 1000, level, levels[device, start - step])
        for (device, start), level in levels.items()
        if start >= queries.TRAINING_CUTOFF
        and {(device, start - step), (device, start - 2 * step)} <= levels.keys()
    ]
    forecasts_df = queries.state_of_charge_forecast(spark, data_dir)
    actual_df = forecasts_df.withColumn("bucket_start", F.unix_micros("bucket_start"))
    assert_rows(actual_df.drop("forecast_charge"), expected)
    assert all(
        0 <= row["forecast_charge"] <= 100 for row in collect_records(forecasts_df)
    )


def test_forecast_beats_naive_baseline_on_holdout(spark, sample_dir):
    holdout_pdf = to_pandas_df(queries.state_of_charge_forecast(spark, sample_dir))
    forecast_mae, baseline_mae = (
        (holdout_pdf[name] - holdout_pdf.actual_charge).abs().mean()
        for name in ("forecast_charge", "previous_charge")
    )
    assert forecast_mae <= 0.8 * baseline_mae
