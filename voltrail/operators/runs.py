"""Find arbitrarily long runs of equal values in a series (gaps and islands) using time slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from voltrail.functions.times import to_micros, micros_between, period_number
from voltrail.operators.folds import Fold, highest, min_fold, total
from voltrail.operators.series import CUMULATIVE_ROWS, SLICE, slice_window


def find_runs(
    series: DataFrame,
    value_col: str,
    *,
    keys: Sequence[str] = ("device_id",),
    since: str = "event_time",
    max_gap: timedelta | Column | None = None,
    folds: Mapping[str, Fold] | None = None,
    width: timedelta = SLICE,
    only: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``value_col`` (null-safe).

    Each input row covers the interval from ``since`` to ``event_time`` (an instant by default), and
    rows with the same key must not overlap. A gap longer than ``max_gap`` also ends a run. The limit
    may be a column of microseconds derived from ``value_col``, where null means no limit.

    The output contains the keys, ``value_col``, ``start_time``, ``end_time``, ``reading_count``, the
    ``folds``, and ``previous_value`` and ``next_start`` from the adjacent runs. ``only`` is an
    optional predicate on ``value_col`` that selects which runs to return. Non-matching runs are
    pruned to their first row in each slice before aggregation.

    Runs are first detected within each time slice, and interior runs are already final. Only the
    first and last run of each slice are merged in a per-key window, so the size of that window
    depends on the time range covered rather than on a device's data volume.
    """
    aggregates = {
        "start_time": min_fold(since),
        "end_time": highest("event_time"),
        "reading_count": total(F.lit(1)),
        **(folds or {}),
    }
    max_gap_micros = F.lit(
        to_micros(max_gap) if isinstance(max_gap, timedelta) else max_gap
    )
    rule = _RunRule(
        keys,
        value_col,
        max_gap_micros,
        aggregates,
        F.lit(True) if only is None else only,
    )
    sliced = series.withColumn("slice", period_number("event_time", width))
    return _merge_runs_across_slices(
        _runs_within_slices(sliced, since, rule), rule
    ).filter(rule.is_wanted)


@dataclass(frozen=True)
class _RunRule:
    keys: Sequence[str]
    value: str
    max_pause: Column
    figures: Mapping[str, Fold]
    is_wanted: Column

    def continues(self, window: WindowSpec, start_col: str, end_col: str) -> Column:
        """Return whether a row continues the previous row's run. The result is never null."""
        gap_micros = micros_between(F.lag(end_col).over(window), start_col)
        within_max_gap = F.coalesce(
            gap_micros <= self.max_pause, F.isnotnull(gap_micros)
        )
        return within_max_gap & F.equal_null(self.value, F.lag(self.value).over(window))


def _runs_within_slices(sliced: DataFrame, since: str, rule: _RunRule) -> DataFrame:
    row_window, run_window = (
        slice_window(rule.keys).orderBy(name) for name in ("event_time", "start_time")
    )
    return (
        sliced.withColumn("continues", rule.continues(row_window, since, "event_time"))
        .filter(rule.is_wanted | ~F.col("continues"))
        .withColumn("run", _run_number(row_window))
        .groupBy("slice", *rule.keys, "run", rule.value)
        .agg(*(fold.of_values().alias(name) for name, fold in rule.figures.items()))
        .withColumns(
            {
                "opens_slice": F.col("run") == 1,
                "previous_value": F.lag(rule.value).over(run_window),
                "next_start": F.lead("start_time").over(run_window),
            }
        )
    )


def _merge_runs_across_slices(partial_runs: DataFrame, rule: _RunRule) -> DataFrame:
    # Interior runs are final and stay partitioned by slice. Boundary runs get a null ``lane``,
    # which puts them in one window partition per key for merging.
    is_first_in_slice = F.col("opens_slice")
    is_final = ~is_first_in_slice & F.isnotnull("next_start")
    merge_window = Window.partitionBy("lane", *rule.keys).orderBy("start_time")
    value_before_slice = F.when(is_first_in_slice, F.lag(rule.value).over(merge_window))
    return (
        partial_runs.withColumn("lane", F.when(is_final, F.col("slice")))
        .withColumns(
            {
                "continues": is_first_in_slice
                & rule.continues(merge_window, "start_time", "end_time"),
                "previous_value": F.coalesce("previous_value", value_before_slice),
                "next_start": F.coalesce(
                    "next_start", F.lead("start_time").over(merge_window)
                ),
            }
        )
        .withColumn("run", _run_number(merge_window))
        .groupBy("lane", *rule.keys, "run", rule.value)
        .agg(
            *(fold.aggregate(name).alias(name) for name, fold in rule.figures.items()),
            F.min_by("previous_value", "start_time").alias("previous_value"),
            F.max_by("next_start", "start_time").alias("next_start"),
        )
        .drop("lane", "run")
    )


def _run_number(window: WindowSpec) -> Column:
    return F.count_if(~F.col("continues")).over(window.rowsBetween(*CUMULATIVE_ROWS))
