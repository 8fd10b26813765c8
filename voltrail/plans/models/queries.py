"""Queries for approximate aggregation, model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import sketches
from voltrail.functions.times import utc
from voltrail.models import (
    anomaly,
    bands,
    charge_forecast,
    fault_risk,
    peers,
    thermal_response,
    wear,
)
from voltrail.sources.tables import load_readings
from voltrail.storage.files import materialize

TRAINING_CUTOFF = utc(2025, 1, 3)


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's daily fleet median and tail percentiles within 0.1% rank error."""
    return sketches.measure_percentiles(load_readings(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and faulty device counts by hour, day and overall from stored hourly sketches."""
    hourly_sketches = sketches.hourly_activity_sketches(load_readings(spark, data_dir))
    return sketches.active_devices(materialize(hourly_sketches, "activity_sketches"))


def approx_noisy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices and alerts that are heavy hitters among each day's reported alerts."""
    return sketches.find_alert_heavy_hitters(load_readings(spark, data_dir))


def normal_operating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate normal voltage, current and temperature ranges for setting per-device thresholds."""
    return bands.normal_operating_bands(load_readings(spark, data_dir))


def charge_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each battery's charge cycles by depth."""
    return wear.charge_cycle_counts(load_readings(spark, data_dir))


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by load, temperature and state of charge."""
    return peers.cluster_devices(load_readings(spark, data_dir))


def thermal_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's temperature rise per ampere and per day."""
    return thermal_response.fit_thermal_response(load_readings(spark, data_dir))


def fault_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on readings before the cutoff and score later ones for fault risk within five minutes."""
    readings = load_readings(spark, data_dir)
    model = fault_risk.fit_fault_risk(readings, before=TRAINING_CUTOFF)
    return fault_risk.score_fault_risk(readings, model, since=TRAINING_CUTOFF)


def state_of_charge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on buckets before the cutoff and forecast charge five minutes ahead for later ones."""
    readings = load_readings(spark, data_dir)
    damping = charge_forecast.fit_damping(readings, before=TRAINING_CUTOFF)
    return charge_forecast.forecast_charge(readings, damping, since=TRAINING_CUTOFF)


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by its distance from the baseline joint distribution of the six measures."""
    readings = load_readings(spark, data_dir)
    return anomaly.score_anomalies(readings, anomaly.fit_normal_behaviour(readings))
