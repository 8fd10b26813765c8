"""Maintain an hourly rollup per device, updated incrementally as new and late readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.measures import finite_or_null, partial_mean_aggregates
from voltrail.functions.times import HOUR, period_start, utc_date
from voltrail.storage.versioned import VersionedTable

# Maps each stored metric to its data type and the function that merges its partial aggregates.
_METRIC_AGGREGATIONS = {
    "reading_count": ("bigint", F.sum),
    "min_temperature": ("double", F.min),
    "max_temperature": ("double", F.max),
    "temperature_sum": ("double", F.sum),
    "temperature_count": ("bigint", F.sum),
    "power_output_sum": ("double", F.sum),
    "power_output_count": ("bigint", F.sum),
    "first_delivery": ("int", F.min),
    "last_delivery": ("int", F.max),
}


def rollup_table(spark: SparkSession, path: str) -> VersionedTable:
    metrics_ddl = ", ".join(
        f"{name} {data_type}" for name, (data_type, _) in _METRIC_AGGREGATIONS.items()
    )
    return VersionedTable(
        spark, path, f"device_id string, hour_start timestamp, {metrics_ddl}", "day"
    )


def merge_delivery(
    readings: DataFrame, delivery_no: int, table: VersionedTable
) -> None:
    """Merge a delivery into the rollup's affected day partitions without rereading raw history.

    The delivery number is recorded in the same commit, which makes the merge idempotent.
    """
    base_version = table.current()
    applied_deliveries = base_version.notes.get("deliveries", [])
    if delivery_no in applied_deliveries:
        return
    hourly_metrics = (
        readings.filter(F.isnotnull("event_time"))
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reading_count"),
            F.min(finite_or_null("temperature")).alias("min_temperature"),
            F.max(finite_or_null("temperature")).alias("max_temperature"),
            *partial_mean_aggregates("temperature", "power_output"),
            F.lit(delivery_no).alias("first_delivery"),
            F.lit(delivery_no).alias("last_delivery"),
        )
        .withColumn("day", utc_date("hour_start"))
    )
    table.upsert(
        base_version,
        hourly_metrics,
        _merge,
        {"deliveries": [*applied_deliveries, delivery_no]},
    )


def read_rollup(table: VersionedTable) -> DataFrame:
    """Read the rollup, computing means from the stored sums and counts."""
    return table.read().select(
        "device_id",
        "hour_start",
        "reading_count",
        "min_temperature",
        "max_temperature",
        F.try_divide("temperature_sum", "temperature_count").alias("mean_temperature"),
        F.try_divide("power_output_sum", "power_output_count").alias("mean_power"),
        "first_delivery",
        "last_delivery",
    )


def _merge(stored: DataFrame, new: DataFrame) -> DataFrame:
    aggregations = (
        agg_func(name).alias(name)
        for name, (_, agg_func) in _METRIC_AGGREGATIONS.items()
    )
    return (
        stored.unionByName(new)
        .groupBy("device_id", "hour_start", "day")
        .agg(*aggregations)
    )
