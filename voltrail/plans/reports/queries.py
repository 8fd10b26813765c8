"""Fleet reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltrail.analytics import (
    alerts,
    backtest,
    curves,
    energy,
    metrics,
    reliability,
    thermal,
)
from voltrail.sources.tables import load_readings, load_repartitioned_table, load_table


def hot_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings above 35 degrees Celsius per device from raw messages."""
    return thermal.hot_device_counts(
        load_repartitioned_table(spark, data_dir, "telemetry_messages")
    )


def derive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive power, power ratio, frequency deviation and thermal headroom for each reading."""
    return metrics.derive_metrics(load_readings(spark, data_dir))


def device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of each measure per device."""
    return metrics.device_metrics(load_readings(spark, data_dir))


def time_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of each measure per device and 15-minute bucket."""
    return metrics.time_bucket_metrics(load_readings(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet metrics by hour, day, month, year and overall for drill-down analysis."""
    return metrics.calendar_rollup(load_readings(spark, data_dir))


def day_over_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's daily temperature with its history and the fleet median to detect drift."""
    return metrics.day_over_day_trend(load_readings(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each measure by status to show how faulty devices differ."""
    return metrics.measure_histograms(load_readings(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between measures per device to find physically inconsistent sensors."""
    return metrics.measure_correlations(load_readings(spark, data_dir))


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all violations of the configured alert thresholds in the history table."""
    rules = load_table(spark, data_dir, "alert_rules")
    return alerts.detect_alerts(load_readings(spark, data_dir), rules)


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each alert rule, reporting false positives, predicted faults and lead time."""
    rules = load_table(spark, data_dir, "alert_rules")
    return backtest.backtest_rules(load_readings(spark, data_dir), rules)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per device and reported alert."""
    return alerts.alert_summary(load_readings(spark, data_dir))


def alert_chatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert activation counts and durations per device to find flapping alerts."""
    return alerts.compute_alert_flapping(load_readings(spark, data_dir))


def reported_vs_detected_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported alerts with rule-detected alerts to find missed and false alarms."""
    rules = load_table(spark, data_dir, "alert_rules")
    return alerts.compare_reported_and_detected_alerts(
        load_readings(spark, data_dir), rules
    )


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overheating readings into episodes with a start, end and peak temperature."""
    return thermal.overheat_episodes(load_readings(spark, data_dir))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature rises of over three degrees between readings at most two minutes apart."""
    return thermal.temperature_jumps(load_readings(spark, data_dir))


def hottest_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices per day by minutes above 35 degrees Celsius."""
    return thermal.hottest_devices_daily(load_readings(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each device's temperature over a trailing ten-minute window."""
    return thermal.rolling_temperature(load_readings(spark, data_dir))


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's status history with validity intervals and the previous status."""
    return reliability.status_periods(load_readings(spark, data_dir))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability and time in each status per device and day."""
    return reliability.device_availability(load_readings(spark, data_dir))


def fault_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage counts, time to recovery and uptime between outages per device."""
    return reliability.fault_reliability(load_readings(spark, data_dir))


def alerts_before_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's measures and alerts in the ten minutes before each fault began."""
    return reliability.summarize_pre_fault_windows(load_readings(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy delivered per device and day."""
    return energy.daily_energy(load_readings(spark, data_dir))


def minute_grid_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to one-minute intervals, filling only short gaps."""
    return curves.resample(load_readings(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's temperature to the first, last, min and max points per hour."""
    return curves.downsample(load_readings(spark, data_dir))


def fleet_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's total power, mean state of charge and faulty device count per minute."""
    return curves.fleet_power_curve(load_readings(spark, data_dir))
