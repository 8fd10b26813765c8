"""Order-dependent work on a unit's readings, without ever giving a whole unit to one task.

One unit may send a third of all readings, so no window over readings is partitioned by unit alone.
A series is cut into slices of time, and what a slice needs from others is copied or carried into
it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.functions.measures import is_finite, has_device_and_time
from voltrail.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_number,
    period_offset,
    shift_timestamp,
)
from voltrail.operators.folds import Fold

SLICE = HOUR

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)

_SERIES_KEYS = ("event_time", "device_id")


def device_series(
    readings: DataFrame, *, compacted: bool = False, **values: Column | str
) -> DataFrame:
    """One row per unit and event time, with the ``values`` of its greatest ``reading_id``.

    This removes replays and lets a resent reading revise the original. It is an aggregation, so
    copies collapse before the shuffle. Numbers and flags keep it hash-based; prefer them to text.
    Readings from a ``compacted`` table are such rows already, and need no shuffle.
    """
    placed = readings.filter(has_device_and_time())
    if compacted:
        return placed.select(*_SERIES_KEYS, *values.values()).toDF(
            *_SERIES_KEYS, *values
        )
    newest = [
        F.max_by(value, "reading_id").alias(name) for name, value in values.items()
    ]
    return placed.groupBy(*_SERIES_KEYS).agg(*newest)


def measure_series(
    readings: DataFrame, measure: str, *, compacted: bool = False
) -> DataFrame:
    """The part of each unit's series in which one measure is finite."""
    series = device_series(readings, compacted=compacted, **{measure: measure})
    return series.filter(is_finite(measure))


def slice_window(keys: Sequence[str] = ("device_id",)) -> WindowSpec:
    """The window of one unit's slice. The slice leads because numbers sort faster than ids."""
    return Window.partitionBy("slice", *keys)


def with_overlapping_slices(
    rows: DataFrame,
    *,
    earlier: timedelta = timedelta(0),
    later: timedelta = timedelta(0),
    width: timedelta = SLICE,
) -> DataFrame:
    """Adds ``slice``, copying each row into the slices that much ``earlier`` and ``later``."""
    first, last = (
        period_number(shift_timestamp("event_time", by), width)
        for by in (-earlier, later)
    )
    return rows.withColumn("slice", F.explode(F.sequence(first, last)))


def drop_slice_overlap(sliced: DataFrame, width: timedelta = SLICE) -> DataFrame:
    """Removes the copies that :func:`overlapping_slices` made."""
    return sliced.filter(F.col("slice") == period_number("event_time", width)).drop(
        "slice"
    )


def with_previous(
    series: DataFrame, within: timedelta, width: timedelta = SLICE
) -> DataFrame:
    """Adds ``previous_<column>`` from the unit's preceding row, if at most ``within`` away."""
    sliced = with_overlapping_slices(series, later=within, width=width)
    return drop_slice_overlap(_with_neighbour(sliced, "previous", -1, within), width)


def with_next(
    series: DataFrame, within: timedelta, width: timedelta = SLICE
) -> DataFrame:
    """Adds ``next_<column>`` from the unit's following row, if at most ``within`` away."""
    sliced = with_overlapping_slices(series, earlier=within, width=width)
    return drop_slice_overlap(_with_neighbour(sliced, "next", 1, within), width)


def with_trailing_aggregates(
    series: DataFrame,
    span: timedelta,
    folds: Mapping[str, Fold],
    include_own: bool = True,
) -> DataFrame:
    """Adds folds over the unit's rows from ``span`` before each row, included, up to the row.

    A sliding range frame would aggregate the whole span again for every row, which is quadratic in
    a unit's reporting rate. Here a slice is one span wide. A trailing span is then the head of the
    row's own slice and the tail of the slice before, and both are running aggregates.
    """
    carried = F.col("carried") == 1
    doubled = series.withColumn("carried", F.explode(F.lit([0, 1]))).withColumns(
        {
            "slice": period_number("event_time", span) + F.col("carried"),
            "place": period_offset("event_time", span) * 2 + F.col("carried"),
        }
    )
    head = (
        slice_window()
        .orderBy("place")
        .rowsBetween(*(CUMULATIVE_ROWS if include_own else PRECEDING_ROWS))
    )
    tail = slice_window().orderBy(F.desc("place")).rowsBetween(*CUMULATIVE_ROWS)
    heads = {
        f"head_{name}": fold.of_values(~carried).over(head)
        for name, fold in folds.items()
    }
    tails = {
        f"tail_{name}": fold.of_values(carried).over(tail)
        for name, fold in folds.items()
    }
    figures = (
        fold.combine(F.col(f"head_{name}"), F.col(f"tail_{name}")).alias(name)
        for name, fold in folds.items()
    )
    return (
        doubled.withColumns(heads | tails)
        .filter(~carried)
        .select(*series.columns, *figures)
    )


def with_following_aggregate(
    series: DataFrame, name: str, fold: Fold, width: timedelta = SLICE
) -> DataFrame:
    """Adds ``slice``, and a fold over all of the unit's later rows, which is null for its last.

    Each slice is folded on its own and receives the result of all later slices, which a window over
    one row per slice provides.
    """
    sliced = series.withColumn("slice", period_number("event_time", width))
    # The join implies this filter. Stating it keeps both sides alike, so they share their input.
    sliced = sliced.filter(F.isnotnull("slice"))
    same_unit = Window.partitionBy("device_id")
    later_slices = same_unit.orderBy(F.desc("slice")).rowsBetween(*PRECEDING_ROWS)
    later_rows = (
        slice_window().orderBy(F.desc("event_time")).rowsBetween(*PRECEDING_ROWS)
    )
    carried = (
        sliced.groupBy("slice", "device_id")
        .agg(fold.of_values().alias(name))
        .withColumn(name, fold.aggregate(name).over(later_slices))
    )
    joined = sliced.join(carried, ["slice", "device_id"])
    return joined.withColumn(
        name, fold.combine(F.col(name), fold.of_values().over(later_rows))
    )


def _with_neighbour(
    sliced: DataFrame, prefix: str, step: int, within: timedelta
) -> DataFrame:
    in_order = slice_window().orderBy("event_time")
    neighbour = {
        f"{prefix}_{name}": F.lead(name, step).over(in_order)
        for name in sliced.columns
        if name not in ("slice", "device_id")
    }
    is_near = F.abs(micros_between("event_time", f"{prefix}_event_time")) <= to_micros(
        within
    )
    if_near = {name: F.when(is_near, F.col(name)) for name in neighbour}
    return sliced.withColumns(neighbour).withColumns(if_near)
