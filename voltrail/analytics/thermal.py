"""Temperature analytics: overheating devices, episode durations and sudden rises."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltrail.functions.measures import (
    finite_or_null,
    exceeds_temperature,
    has_device_and_time,
)
from voltrail.functions.times import HOUR, MINUTE, period_number, period_start, utc_date
from voltrail.operators.decode import decode_message_readings
from voltrail.operators.folds import highest, min_fold, total
from voltrail.operators.runs import find_runs
from voltrail.operators.series import (
    device_series,
    measure_series,
    with_previous,
    with_trailing_aggregates,
)
from voltrail.schema import HIGH_TEMPERATURE_CELSIUS, MAX_GAP


def hot_device_counts(
    messages: DataFrame, limit: float = HIGH_TEMPERATURE_CELSIUS
) -> DataFrame:
    """Counts raw messages above the temperature limit per device, omitting devices with none."""
    return (
        decode_message_readings(messages, ["device_id", "temperature"])
        .groupBy("device_id")
        .agg(
            F.count_if(exceeds_temperature(limit)).alias("hot_count"),
            F.count("*").alias("message_count"),
            F.max("temperature").alias("max_temperature"),
        )
        .filter("hot_count > 0")
    )


def overheat_episodes(
    readings: DataFrame,
    limit: float = HIGH_TEMPERATURE_CELSIUS,
    max_gap: timedelta = MAX_GAP,
    *,
    compacted: bool = False,
) -> DataFrame:
    """Finds consecutive readings above the limit, with peaks, to tell sustained heat from spikes.

    Deduplication is skipped for readings from a ``compacted`` table.
    """
    temperatures = measure_series(readings, "temperature", compacted=compacted)
    series = temperatures.withColumn("hot", exceeds_temperature(limit))
    earliest_peak = min_fold(
        F.struct(F.negative("temperature").alias("negated"), "event_time")
    )
    aggregates = {"peak": earliest_peak, "sum": total("temperature")}
    return find_runs(
        series, "hot", max_gap=max_gap, folds=aggregates, only=F.col("hot")
    ).select(
        "device_id",
        "start_time",
        "end_time",
        "reading_count",
        F.negative("peak.negated").alias("peak_temperature"),
        F.col("peak.event_time").alias("peak_time"),
        (F.col("sum") / F.col("reading_count")).alias("mean_temperature"),
    )


def daily_overheating(
    compacted: DataFrame, limit: float = HIGH_TEMPERATURE_CELSIUS
) -> DataFrame:
    """Summarizes messages, readings and overheat episodes per device and day of compacted data."""
    episode_counts = (
        overheat_episodes(compacted, limit, compacted=True)
        .groupBy("device_id", utc_date("start_time").alias("event_day"))
        .agg(F.count("*").alias("episode_count"))
    )
    daily = (
        compacted.filter(has_device_and_time())
        .groupBy("device_id", "event_day")
        .agg(
            F.sum("source_rows").alias("message_count"),
            F.count("*").alias("reading_count"),
            F.max("received_at").alias("last_received"),
            F.avg(finite_or_null("temperature")).alias("mean_temperature"),
        )
    )
    return daily.join(episode_counts, ["device_id", "event_day"], "left").fillna(
        {"episode_count": 0}
    )


def temperature_jumps(
    readings: DataFrame, min_rise: float = 3.0, max_gap: timedelta = 2 * MINUTE
) -> DataFrame:
    """Detects sudden rises between consecutive readings, which a fixed limit can miss."""
    rise = F.col("temperature") - F.col("previous_temperature")
    # Round so float error cannot push 33.1 - 30.1 above 3. The prefilter limits the rounding cost.
    return (
        with_previous(measure_series(readings, "temperature"), max_gap)
        .filter((rise > min_rise - 1) & (F.round(rise, 6) > min_rise))
        .select(
            "device_id",
            "event_time",
            F.col("previous_event_time").alias("previous_time"),
            "temperature",
            F.round(rise, 6).alias("rise"),
        )
    )


def hottest_devices_daily(
    readings: DataFrame, top_n: int = 10, limit: float = HIGH_TEMPERATURE_CELSIUS
) -> DataFrame:
    """Ranks each day's top devices by clock minutes above the limit, to prioritize maintenance."""
    # Encode each hour's hot minutes as a bitmask to shuffle one row per hour, not per minute.
    minute = F.pmod(period_number("event_time", MINUTE), F.lit(60)).cast("int")
    minute_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), minute)
    daily = (
        readings.filter(has_device_and_time() & exceeds_temperature(limit))
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour"))
        .agg(F.bit_or(minute_bit).alias("minutes"), F.max("temperature").alias("peak"))
        .groupBy(utc_date("hour").alias("event_day"), "device_id")
        .agg(
            F.sum(F.bit_count("minutes")).alias("hot_minutes"),
            F.max("peak").alias("peak_temperature"),
        )
    )
    rank_window = Window.partitionBy("event_day").orderBy(
        F.desc("hot_minutes"), F.desc("peak_temperature"), "device_id"
    )
    rank = F.row_number().over(rank_window).alias("day_rank")
    return daily.select("event_day", rank, *daily.columns[1:]).filter(
        F.col("day_rank") <= top_n
    )


def rolling_temperature(
    readings: DataFrame, duration: timedelta = 10 * MINUTE
) -> DataFrame:
    """Computes the temperature count, mean, min and max over a trailing window at each reading."""
    aggregates = {
        "value_count": total(F.isnotnull("temperature").cast("bigint")),
        "sum": total("temperature"),
        "min_temperature": min_fold("temperature"),
        "max_temperature": highest("temperature"),
    }
    series = device_series(readings, temperature=finite_or_null("temperature"))
    return with_trailing_aggregates(series, duration, aggregates).select(
        "device_id",
        "event_time",
        "value_count",
        F.try_divide("sum", "value_count").alias("mean_temperature"),
        "min_temperature",
        "max_temperature",
    )
