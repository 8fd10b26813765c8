"""Count charge cycles by depth, the standard measure of battery wear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.times import period_number
from voltrail.operators.series import SLICE, device_series, slice_window
from voltrail.workers.rainflow import BAND_WIDTH_TENTHS, NUM_BANDS, reduce_stretches

STRETCH_POINTS = 4096
STRETCHES_PER_JOIN = 256

_FULL_CHARGE_TENTHS = 1000


def charge_cycle_counts(readings: DataFrame) -> DataFrame:
    """Return rainflow cycle counts and equivalent full cycles per device and depth band.

    A cycle that closes within a segment is also a cycle of the whole series, so short segments are
    counted independently and their residuals are merged a few hundred at a time. The ranges in a
    residual first increase and then decrease, which bounds it at 2,000 points.
    """
    charge = F.col("charge")
    series = device_series(readings, charge="state_of_charge").where(
        charge.between(0, 100)
    )
    series_in_tenths = series.withColumn(
        "charge", (charge.cast("decimal(4, 1)") * 10).cast("int")
    )
    segments = _turning_points(series_in_tenths).withColumns(
        {"points": F.array(charge), "tally": F.lit(None).cast("array<bigint>")}
    )
    segments = _merge_segments_in_groups(
        segments, ["slice", "device_id"], STRETCH_POINTS
    )
    for _ in range(2):
        segments = _merge_segments_in_groups(
            segments, ["device_id"], STRETCHES_PER_JOIN
        )
    return (
        _merge_segments(segments, ["device_id"])
        .select("device_id", F.inline(F.concat(_full_cycles(), _half_cycles())))
        .where("full + half > 0")
        .groupBy("device_id", (F.col("band") * 10).alias("depth_band"))
        .agg(
            F.sum("full").alias("full_cycles"),
            F.sum("half").alias("half_cycles"),
            (F.sum("swing") / (2 * _FULL_CHARGE_TENTHS)).alias("equivalent_cycles"),
        )
    )


def _turning_points(series: DataFrame) -> DataFrame:
    """Drop points in each slice where charge is unchanged or continues in the same direction."""
    window = slice_window().orderBy("event_time")
    delta = F.col("charge") - F.lag("charge").over(window)
    next_delta = F.lead("charge").over(window) - F.col("charge")
    sliced = series.withColumn("slice", period_number("event_time", SLICE))
    flagged = sliced.withColumn("passing", (delta == 0) | (delta * next_delta > 0))
    return flagged.where("passing IS NOT TRUE")


def _merge_segments_in_groups(
    segments: DataFrame, keys: list[str], size: int
) -> DataFrame:
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy("event_time")) - 1
    return _merge_segments(
        segments.withColumn("group", F.floor(row_index / size)), [*keys, "group"]
    )


def _merge_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    reduce_udf = F.pandas_udf(
        reduce_stretches, "points array<int>, tally array<bigint>"
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("event_time", "points")))
    return (
        segments.groupBy(*keys)
        .agg(
            F.min("event_time").alias("event_time"),
            F.flatten(sorted_segments["points"]).alias("points"),
            F.flatten(F.collect_list("tally")).alias("tallies"),
        )
        .withColumn("reduced", reduce_udf("points", "tallies"))
        .select("device_id", "event_time", "reduced.*")
    )


def _full_cycles() -> Column:
    def to_full_cycles(band: Column) -> Column:
        return _cycle_struct(
            band, F.get("tally", band), F.lit(0), F.get("tally", band + NUM_BANDS) * 2
        )

    return F.transform(F.lit(list(range(NUM_BANDS))), to_full_cycles)


def _half_cycles() -> Column:
    def to_half_cycle(point: Column, index: Column) -> Column:
        depth = F.abs(point - F.get("points", index))
        return _cycle_struct(
            (depth / BAND_WIDTH_TENTHS).cast("int"), F.lit(0), F.lit(1), depth
        )

    return F.transform(F.slice("points", 2, F.size("points")), to_half_cycle)


def _cycle_struct(
    band: Column, full_count: Column, half_count: Column, swing: Column
) -> Column:
    return F.struct(
        band.alias("band"),
        full_count.alias("full"),
        half_count.alias("half"),
        swing.alias("swing"),
    )
