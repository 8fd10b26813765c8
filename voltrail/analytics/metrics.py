"""Measure statistics by device, time and status. NaN and infinite values are treated as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.measures import (
    finite_or_null,
    has_status,
    exceeds_temperature,
    is_nominal,
    has_device_and_time,
    partial_mean_aggregates,
)
from voltrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    numbered_period_start,
    period_start,
    utc_date,
)
from voltrail.operators.joins import join_summary
from voltrail.operators.ranks import exact_median
from voltrail.operators.relational import alias_columns, stack
from voltrail.schema import FAULT, HIGH_TEMPERATURE_CELSIUS, MEASURES, NOMINAL_HERTZ
from voltrail.storage.files import materialize

BIN_WIDTHS = {
    "voltage": 2.0,
    "current_amps": 0.5,
    "temperature": 1.0,
    "state_of_charge": 5.0,
    "power_output": 50.0,
}
MIN_CORRELATION_PAIRS = 3


def derive_metrics(
    readings: DataFrame, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute electrical and thermal metrics for each reading, plus any ``extra`` columns."""
    power = finite_or_null(F.col("voltage") * F.col("current_amps"))
    derived = {
        "computed_power": power,
        "power_ratio": finite_or_null(F.try_divide("power_output", power)),
        "frequency_deviation": finite_or_null("frequency") - NOMINAL_HERTZ,
        "temperature_headroom": HIGH_TEMPERATURE_CELSIUS
        - finite_or_null("temperature"),
        **(extra or {}),
    }
    return readings.select(
        "reading_id", "device_id", "event_time", *alias_columns(derived)
    )


def device_metrics(
    readings: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Compute the count, minimum, maximum and mean per device and measure."""
    return _measure_statistics(readings, ["device_id"], measures)


def time_bucket_metrics(
    readings: DataFrame,
    width: timedelta = 15 * MINUTE,
    keys: Sequence[str] = ("device_id",),
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Compute the count, minimum, maximum and mean per key, event-time bucket and measure."""
    timestamped = readings.filter(F.isnotnull("event_time"))
    bucketed = timestamped.withColumn("bucket_start", period_start("event_time", width))
    return _measure_statistics(bucketed, [*keys, "bucket_start"], measures).drop(
        "reading_count"
    )


def calendar_rollup(readings: DataFrame) -> DataFrame:
    """Roll up fleet metrics by hour, day, month and year, with a grand total.

    Readings are pre-aggregated by device and hour, so only those rows expand to the five grains.
    """
    hourly = (
        readings.filter(F.isnotnull("event_time"))
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(has_status(FAULT)).alias("fault_count"),
            F.count_if(exceeds_temperature()).alias("hot_count"),
            *partial_mean_aggregates("temperature", "power_output"),
        )
    )
    day = utc_date("hour")
    period_starts = {
        "hour": F.col("hour"),
        "day": period_start("hour", DAY),
        "month": numbered_period_start(F.unix_date(F.trunc(day, "month")), DAY),
        "year": numbered_period_start(F.unix_date(F.trunc(day, "year")), DAY),
        "all": F.lit(None).cast("timestamp_ltz"),
    }
    grains = {grain: {"period_start": start} for grain, start in period_starts.items()}
    return (
        stack(hourly, ["*"], "grain", grains)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.sum("fault_count").alias("fault_count"),
            F.sum("hot_count").alias("hot_count"),
            _pooled_mean("temperature").alias("mean_temperature"),
            _pooled_mean("power_output").alias("mean_power"),
        )
    )


def day_over_day_trend(readings: DataFrame) -> DataFrame:
    """Compare each device's daily mean temperature with its prior day, prior week and the fleet."""
    daily = (
        readings.withColumn("event_day", utc_date("event_time"))
        .filter(
            has_device_and_time() & F.isnotnull("event_day") & is_nominal("temperature")
        )
        .groupBy("device_id", "event_day")
        .agg(F.avg("temperature").alias("mean_temperature"))
    )
    day_window = Window.partitionBy("device_id").orderBy(F.unix_date("event_day"))
    trend = daily.withColumns(
        {
            "previous_day_mean": F.avg("mean_temperature").over(
                day_window.rangeBetween(-1, -1)
            ),
            "previous_week_mean": F.avg("mean_temperature").over(
                day_window.rangeBetween(-7, -1)
            ),
        }
    )
    medians = exact_median(
        daily, ["event_day"], "mean_temperature", 0.01, "fleet_median"
    )
    return trend.join(medians, "event_day").select(*trend.columns, "fleet_median")


def measure_histograms(
    readings: DataFrame, widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Compute a fixed-width histogram of each measure per status."""
    bin_starts = {
        name: _bin_start(finite_or_null(name), width) for name, width in widths.items()
    }
    bins = (
        readings.select("status", *alias_columns(bin_starts))
        .unpivot("status", list(widths), "measure_name", "bin_start")
        .filter(F.isnotnull("bin_start"))
        .groupBy("status", "measure_name", "bin_start")
        .agg(F.count("*").alias("value_count"))
    )
    keyed = materialize(bins, "bins").withColumn(
        "histogram", F.struct("status", "measure_name")
    )
    totals = keyed.groupBy("histogram").agg(F.sum("value_count").alias("total"))
    share = (F.col("value_count") / F.col("total")).alias("value_share")
    return join_summary(keyed, totals, "histogram").select(*bins.columns, share)


def measure_correlations(readings: DataFrame) -> DataFrame:
    """Compute Pearson correlation per device and measure pair, using only nominal-range values."""
    pairs = list(combinations(sorted(MEASURES), 2))
    valid_readings = readings.filter(F.isnotnull("device_id")).select(
        "device_id",
        *(F.when(is_nominal(name), F.col(name)).alias(name) for name in MEASURES),
    )
    null = F.lit(None)
    pair_columns = {
        index: {"a": F.nvl2(b, a, null), "b": F.nvl2(a, b, null)}
        for index, (a, b) in enumerate(pairs)
    }
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    is_defined = (F.count("a") >= MIN_CORRELATION_PAIRS) & has_variance
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    a_names, b_names = (F.lit(list(names)) for names in zip(*pairs))
    return (
        stack(valid_readings, ["device_id"], "pair", pair_columns)
        .groupBy("device_id", "pair")
        .agg(
            F.count("a").alias("pair_count"),
            F.when(is_defined, correlation).alias("correlation"),
        )
        .select(
            "device_id",
            F.get(a_names, "pair").alias("measure_a"),
            F.get(b_names, "pair").alias("measure_b"),
            "pair_count",
            "correlation",
        )
    )


def _pooled_mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def _measure_statistics(
    readings: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    def build_stats_struct(value: Column) -> Column:
        return F.struct(
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
        )

    return (
        readings.groupBy(*keys)
        .agg(
            F.count("*").alias("reading_count"),
            *(
                build_stats_struct(finite_or_null(name)).alias(name)
                for name in measures
            ),
        )
        .unpivot([*keys, "reading_count"], list(measures), "measure_name", "statistics")
        .select(*keys, "measure_name", "reading_count", "statistics.*")
    )


def _bin_start(value: Column, width: float) -> Column:
    # Modulo is exact, whereas floor(value / width) can round across a bin edge or overflow a long.
    remainder = value % width
    return value - remainder - F.when(remainder < 0, width).otherwise(0.0)
