"""Backtesting of operator-defined threshold rules against historical faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.analytics.alerts import detect_rule_breaches
from voltrail.functions.measures import has_status
from voltrail.functions.times import (
    MINUTE,
    micros_between,
    period_number,
    shift_timestamp,
    to_seconds,
)
from voltrail.operators.folds import min_fold
from voltrail.operators.runs import find_runs
from voltrail.operators.series import (
    CUMULATIVE_ROWS,
    SLICE,
    device_series,
    with_overlapping_slices,
    slice_window,
    with_trailing_aggregates,
    drop_slice_overlap,
)
from voltrail.schema import FAULT, MEASURES, OPERATIONAL
from voltrail.storage.files import materialize

_READING_KEY = ["device_id", "event_time"]


def backtest_rules(
    readings: DataFrame, rules: DataFrame, horizon: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report warnings, confirmed warnings, predicted faults and mean lead time for each rule.

    A warning is a rule breach by an operational device. It predicts every fault on that device that
    starts within ``horizon``. Warnings are matched to fault onsets with window functions over time
    slices, which avoids a pairwise join.
    """
    flags = {"is_fault": has_status(FAULT), "is_operational": has_status(OPERATIONAL)}
    measures = {name: name for name in MEASURES}
    series = materialize(
        device_series(readings, **flags, **measures), "backtest_series"
    )
    faults = find_runs(
        series.select(*_READING_KEY, "is_fault"), "is_fault", only=F.col("is_fault")
    )
    onsets = materialize(
        faults.select("device_id", "start_time").toDF(*_READING_KEY), "onsets"
    )
    warnings = detect_rule_breaches(series.filter("is_operational"), rules).select(
        *_READING_KEY, "rule_id"
    )
    return (
        rules.join(
            _count_confirmed_warnings(warnings, onsets, horizon), "rule_id", "left"
        )
        .join(_compute_lead_times(warnings, onsets, horizon), "rule_id", "left")
        .select(
            "rule_id",
            "alert_name",
            F.zeroifnull("warning_count").alias("warning_count"),
            F.zeroifnull("confirmed_count").alias("confirmed_count"),
            onsets.select(F.count("*")).scalar().alias("onset_count"),
            F.zeroifnull("foretold_count").alias("foretold_count"),
            "mean_lead_seconds",
        )
    )


def _count_confirmed_warnings(
    warnings: DataFrame, onsets: DataFrame, horizon: timedelta
) -> DataFrame:
    events = warnings.unionByName(onsets, allowMissingColumns=True)
    lookahead_window = (
        slice_window().orderBy(F.desc("event_time")).rowsBetween(*CUMULATIVE_ROWS)
    )
    next_onset = F.min(F.when(F.isnull("rule_id"), F.col("event_time"))).over(
        lookahead_window
    )
    sliced = with_overlapping_slices(events, earlier=horizon).withColumn(
        "next_onset", next_onset
    )
    is_confirmed = F.col("next_onset") <= shift_timestamp("event_time", horizon)
    return (
        drop_slice_overlap(sliced)
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("warning_count"),
            F.count_if(is_confirmed).alias("confirmed_count"),
        )
    )


def _compute_lead_times(
    warnings: DataFrame, onsets: DataFrame, horizon: timedelta
) -> DataFrame:
    """Compute the number of predicted faults and the mean lead time per rule.

    Each onset is evaluated once per rule with a warning in or just before the onset's time slice.
    """
    active_rules = (
        with_overlapping_slices(warnings, later=horizon).drop("event_time").distinct()
    )
    sliced_onsets = onsets.withColumn("slice", period_number("event_time", SLICE))
    candidates = sliced_onsets.join(active_rules, ["slice", "device_id"]).drop("slice")
    events = candidates.unionByName(
        warnings.withColumn("warned_at", F.col("event_time")), allowMissingColumns=True
    )
    keyed_events = events.withColumn("device_id", F.struct("device_id", "rule_id"))
    lead_seconds = to_seconds(micros_between("first_warning", "event_time"))
    return (
        with_trailing_aggregates(
            keyed_events, horizon, {"first_warning": min_fold("warned_at")}
        )
        .filter(F.isnull("warned_at"))
        .groupBy("rule_id")
        .agg(
            F.count(lead_seconds).alias("foretold_count"),
            F.avg(lead_seconds).alias("mean_lead_seconds"),
        )
    )
