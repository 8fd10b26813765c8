"""Normal operating bands per device and measure, computed by iterative sigma clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from voltrail.functions.measures import is_finite
from voltrail.storage.files import materialize
from voltrail.workers.clipping import BAND_SCHEMA, HUGE, SCALE_OF_HUGE, SigmaClipper

BANDED_MEASURES = ("voltage", "current_amps", "temperature")
THREE_SIGMA = SigmaClipper()

_KEYS = ["device_id", "measure_name"]


def normal_operating_bands(
    readings: DataFrame,
    measures: Sequence[str] = BANDED_MEASURES,
    clipping: SigmaClipper = THREE_SIGMA,
    max_histogram_size: int = 100_000,
) -> DataFrame:
    """Return the minimum, mean and maximum after sigma clipping for each device and measure.

    Sensor resolution keeps cardinality low regardless of reporting rate, so nearly every histogram
    is collected and clipped in a single row. Histograms larger than ``max_histogram_size`` are
    never collected; they use one distributed aggregation per pass, which gives the same result.
    """
    values = (
        readings.where(F.isnotnull("device_id"))
        .unpivot("device_id", list(measures), "measure_name", "value")
        .where(is_finite("value"))
    )
    histograms = materialize(values.groupBy(*_KEYS, "value").count(), "band_histograms")
    oversized_keys = (
        histograms.groupBy(*_KEYS).count().where(F.col("count") > max_histogram_size)
    )
    if oversized_keys.isEmpty():
        return _clip_collected_histograms(histograms, clipping)

    oversized_keys = materialize(oversized_keys, "large_histograms")
    small_histograms = histograms.join(oversized_keys, _KEYS, "left_anti")
    remaining_values = materialize(
        values.join(oversized_keys, _KEYS, "left_semi"), "band_values"
    )
    return _clip_collected_histograms(small_histograms, clipping).union(
        _clip_iteratively(remaining_values, clipping)
    )


def _clip_collected_histograms(
    histograms: DataFrame, clipping: SigmaClipper
) -> DataFrame:
    band_udf = F.pandas_udf(clipping.bands, BAND_SCHEMA)
    return (
        histograms.groupBy(*_KEYS)
        .agg(F.collect_list(F.struct("value", "count")).alias("histogram"))
        .withColumn("band", band_udf("histogram.value", "histogram.count"))
        .select(*_KEYS, "band.*")
    )


def _clip_iteratively(values: DataFrame, clipping: SigmaClipper) -> DataFrame:
    """Run distributed clipping. Inliers form an interval, so each pass only updates its bounds."""
    value = F.col("value")
    min_value = F.min("value")
    max_value = F.max("value")
    needs_scaling = F.max(F.abs(value)) > HUGE
    scale = F.when(needs_scaling, SCALE_OF_HUGE).otherwise(1.0)
    mean, stddev = (
        F.when(needs_scaling, agg_func(value * SCALE_OF_HUGE)).otherwise(
            agg_func(value)
        )
        for agg_func in (F.avg, F.stddev_pop)
    )
    threshold = stddev * clipping.deviations + clipping.slack * scale
    has_low_outliers = mean - min_value * scale > threshold
    has_high_outliers = max_value * scale - mean > threshold

    def group_inliers(bounds: DataFrame) -> GroupedData:
        inliers = values.join(bounds, _KEYS).where("value BETWEEN low AND high")
        return inliers.groupBy(*_KEYS, "value_count")

    initial_bounds = values.groupBy(*_KEYS).agg(
        F.count("*").alias("value_count"),
        F.lit(0).alias("removals"),
        min_value.alias("low"),
        max_value.alias("high"),
    )
    bounds = materialize(initial_bounds, "band_limits")
    for iteration in range(1, clipping.max_passes + 1):
        new_bounds = group_inliers(bounds).agg(
            (
                F.max("removals") + (has_low_outliers | has_high_outliers).cast("int")
            ).alias("removals"),
            F.when(has_low_outliers, (mean - threshold) / scale)
            .otherwise(min_value)
            .alias("low"),
            F.when(has_high_outliers, (mean + threshold) / scale)
            .otherwise(max_value)
            .alias("high"),
        )
        bounds = materialize(new_bounds, "band_limits")
        if bounds.where(F.col("removals") == iteration).isEmpty():
            break
    return group_inliers(bounds).agg(
        F.count("*").alias("kept_count"),
        F.max("removals").alias("rounds"),
        min_value.alias("band_low"),
        (mean / scale).alias("band_mean"),
        max_value.alias("band_high"),
    )
