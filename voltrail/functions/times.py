"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

TIME_PARTS = ("year", "month", "day", "hour", "minute", "second")

_CLOCK_PARTS = {"hour": (HOUR, 24), "minute": (MINUTE, 60), "second": (SECOND, 60)}


def utc(*components: int) -> datetime:
    """Builds a UTC datetime from a year, month, day and optional time of day."""
    return datetime(*components, tzinfo=timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Converts a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Converts a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - utc(1970, 1, 1))))


def shift_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Adds exactly ``duration`` to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def to_seconds(microseconds: Column) -> Column:
    return microseconds / float(to_micros(SECOND))


def period_offset(time: Column | str, width: timedelta) -> Column:
    """Returns the microseconds since the start of the period containing ``time``."""
    return F.pmod(F.unix_micros(time), F.lit(to_micros(width)))


def period_start(time: Column | str, width: timedelta) -> Column:
    """Truncates ``time`` to the start of its period. Periods are aligned to the Unix epoch."""
    return F.timestamp_micros(F.unix_micros(time) - period_offset(time, width))


def period_number(time: Column | str, width: timedelta) -> Column:
    """Returns the index of the period containing ``time``, negative before the Unix epoch."""
    return F.call_function(
        "div", F.unix_micros(period_start(time, width)), F.lit(to_micros(width))
    )


def numbered_period_start(index: Column, width: timedelta) -> Column:
    """Returns the start timestamp of the period with the given index."""
    return F.timestamp_micros(index * to_micros(width))


def ceil_period_number(time: Column | str, step: timedelta) -> Column:
    """Returns the index of the first period that starts at or after ``time``."""
    return period_number(shift_timestamp(time, step - timedelta(microseconds=1)), step)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY))


def time_part(time: Column | str, part: str) -> Column:
    """Extracts one of ``TIME_PARTS`` in UTC as a zero-padded string, or null for null input."""
    if part == "year":
        year = F.year(utc_date(time))
        year_text = year.cast("string")
        return F.when(year.between(0, 999), F.lpad(year_text, 4, "0")).otherwise(
            year_text
        )
    if part in _CLOCK_PARTS:
        unit, modulus = _CLOCK_PARTS[part]
        part_value = F.pmod(period_number(time, unit), F.lit(modulus))
    else:
        part_value = F.date_part(F.lit(part), utc_date(time))
    return F.lpad(part_value.cast("string"), 2, "0")


def partition_columns_for_grain(grain: str) -> tuple[str, ...]:
    """Returns the partition columns from year down to ``grain``."""
    if grain not in TIME_PARTS:
        raise ValueError(f"grain must be one of {', '.join(TIME_PARTS)}, not {grain!r}")
    return TIME_PARTS[: TIME_PARTS.index(grain) + 1]


def interval_number(time: Column | str, boundaries: Sequence[datetime]) -> Column:
    """Returns the 1-based bucket for ``time``, given ascending, start-inclusive ``boundaries``."""
    bucket = F.lit(1)
    for boundary in boundaries:
        bucket = bucket + (micros_between(timestamp_literal(boundary), time) >= 0).cast(
            "int"
        )
    return bucket
