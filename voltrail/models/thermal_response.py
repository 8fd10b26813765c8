"""Model each device's temperature response to load and drift over time to detect cooling faults."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.measures import has_status, is_nominal
from voltrail.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_number,
    period_offset,
)
from voltrail.operators.series import device_series
from voltrail.schema import MAX_PLAUSIBLE_DELAY, OPERATIONAL

MAX_SQUARED_CORRELATION = 0.999

_VARIABLES = ("amps", "days", "degrees")
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))


def fit_thermal_response(readings: DataFrame, min_examples: int = 30) -> DataFrame:
    """Regress temperature on current and time per device, using least squares on valid readings.

    The normal equations are solved in closed form from covariances, so a device's readings are
    never collected. The fit is null when load is constant or nearly collinear with time.
    """
    is_example = (
        has_status(OPERATIONAL)
        & is_nominal("temperature", "current_amps")
        & (
            F.abs(micros_between("event_time", "received_at"))
            <= to_micros(MAX_PLAUSIBLE_DELAY)
        )
    )
    series = device_series(
        readings, is_example=is_example, amps="current_amps", degrees="temperature"
    )
    moments = _pooled_covariances(series.filter("is_example")).filter(
        F.col("example_count") >= min_examples
    )

    # Pairwise covariances of amps (a), days (d) and the target temperature (y).
    aa, ad, ay, dd, dy, yy = (F.col(f"{a}_{b}") for a, b in _PAIRS)
    is_solvable = F.col("load_varies") & (ad * ad <= aa * dd * MAX_SQUARED_CORRELATION)
    determinant = F.when(is_solvable, aa * dd - ad * ad)
    load_slope = F.try_divide(ay * dd - dy * ad, determinant)
    time_slope = F.try_divide(dy * aa - ay * ad, determinant)
    return moments.select(
        "device_id",
        "example_count",
        "mean_temperature",
        load_slope.alias("degrees_per_amp"),
        time_slope.alias("degrees_per_day"),
        F.sqrt(F.abs(yy - load_slope * ay - time_slope * dy)).alias("rmse"),
    )


def _pooled_covariances(examples: DataFrame) -> DataFrame:
    """Compute per-device covariances by combining hourly aggregates.

    Days since the epoch are too large to resolve a short series in double precision. Hourly
    aggregation keeps time values small: first relative to the hour, then to the device's first hour.
    """
    hourly_stats = (
        examples.withColumn("days", period_offset("event_time", HOUR) / to_micros(DAY))
        .groupBy("device_id", period_number("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.min("amps").alias("least_amps"),
            F.max("amps").alias("most_amps"),
            *(F.avg(name).alias(name) for name in _VARIABLES),
            *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in _PAIRS),
        )
    )
    window = Window.partitionBy("device_id")
    n = F.col("n")
    days = F.col("days") + (F.col("hour") - F.min("hour").over(window)) / (DAY / HOUR)
    means = {
        name: F.sum(F.col(name) * n).over(window) / F.sum(n).over(window)
        for name in _VARIABLES
    }
    centred = hourly_stats.withColumn("days", days).withColumns(
        {"mean_temperature": means["degrees"]}
        | {name: F.col(name) - means[name] for name in means}
    )
    return centred.groupBy("device_id").agg(
        F.sum(n).alias("example_count"),
        F.max("mean_temperature").alias("mean_temperature"),
        (F.min("least_amps") < F.max("most_amps")).alias("load_varies"),
        *(
            (F.sum((F.col(f"{a}_{b}") + F.col(a) * F.col(b)) * n) / F.sum(n)).alias(
                f"{a}_{b}"
            )
            for a, b in _PAIRS
        ),
    )
