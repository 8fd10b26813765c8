"""Serialization of readings to the compact JSON wire format that devices send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions.measures import is_finite
from voltrail.schema import MEASURES

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

# Doubles of this magnitude or more have no fractional part to round and may overflow a decimal.
_LARGE_NUMBER_THRESHOLD = 1e18


def json_number(value: Column, decimals: int) -> Column:
    """Formats a JSON number without an exponent or trailing zeros, or ``null`` if not finite.

    The cast to decimal rounds the shortest decimal representation, with ties away from zero.
    """
    fixed_point = value.cast(f"decimal(38, {decimals})").cast("string")
    trimmed = (
        F.rtrim(F.rtrim(fixed_point, F.lit("0")), F.lit("."))
        if decimals
        else fixed_point
    )
    return (
        F.when(F.abs(value) < _LARGE_NUMBER_THRESHOLD, trimmed)
        .when(is_finite(value), F.call_function("format_number", value, F.lit("0")))
        .otherwise("null")
    )


def wire_payload() -> Column:
    """Serializes the current row's reading columns as a JSON payload."""
    # to_json would write 60 as 60.0, so it only encodes the fields that need escaping.
    head = F.to_json(
        F.struct("device_id", F.col("event_time").alias("timestamp")), _JSON_OPTIONS
    )
    tail = F.to_json(F.struct("status", "alerts"), _JSON_OPTIONS)
    measure_fields = [
        F.concat(
            F.lit(f'"{measure.field}":'), json_number(F.col(name), measure.decimals)
        )
        for name, measure in MEASURES.items()
    ]
    return F.concat_ws(
        ",", F.rtrim(head, F.lit("}")), *measure_fields, F.ltrim(tail, F.lit("{"))
    )
