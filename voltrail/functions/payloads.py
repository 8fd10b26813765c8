"""Expressions that extract reading fields from the JSON tokens in the ``payload`` column.

Devices send two formats. The typed format has a timestamp, numbers and an ``alerts`` array. The
legacy quoted format has no timestamp, quoted numbers and a single ``alert``. Both decode to the
same typed fields.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.functions import json_tokens as tokens
from voltrail.functions.measures import finite_or_null
from voltrail.schema import MEASURES, PAYLOAD_FIELDS

_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"

_SOURCE_FIELDS = {
    "device_id": ("device_id",),
    "event_time": ("timestamp",),
    **{name: (measure.field,) for name, measure in MEASURES.items()},
    "status": ("status",),
    "alerts": ("alerts", "alert"),
}
_MEASURE_FIELDS = {measure.field for measure in MEASURES.values()}


def utf8_text(binary_column: str) -> Column:
    """Decodes a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(binary_column).cast("string"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parses a valid ISO-8601 timestamp with ``Z`` or an offset. Returns null otherwise."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp_ltz"))


def source_fields(columns: Iterable[str]) -> list[str]:
    """Returns the payload fields that must be parsed to populate the given reading columns."""
    return [field for column in columns for field in _SOURCE_FIELDS[column]]


def text_fields(fields: Iterable[str]) -> set[str]:
    """Selects the declared non-measure payload fields, which may be stored verbatim."""
    return set(fields).intersection(PAYLOAD_FIELDS) - _MEASURE_FIELDS


@dataclass(frozen=True)
class AddedField:
    """A field outside the declared schema, located by a ``path`` of keys from the payload root.

    It is parsed as a measure if ``is_measure`` is set, and otherwise read verbatim if it is a
    string. Any other value becomes null.
    """

    column: str
    path: tuple[str, ...]
    is_measure: bool = False

    def value(self) -> Column:
        token = reduce(
            tokens.member, self.path[1:], tokens.token(F.col("payload"), self.path[0])
        )
        if self.is_measure:
            return finite_or_null(tokens.as_lenient_number(token))
        return tokens.as_string(token)


@cache
def reading_field(column: str) -> Column:
    """Extracts a typed reading column. Invalid values become null without affecting other fields."""
    payload = F.col("payload")
    value, *other_values = (
        tokens.token(payload, field) for field in _SOURCE_FIELDS[column]
    )
    if column in MEASURES:
        return finite_or_null(tokens.as_lenient_number(value))
    if column == "event_time":
        return parse_iso_timestamp(tokens.as_string(value))
    if column == "alerts":
        return F.when(F.isnotnull(payload), _merge_alerts(value, *other_values))
    return tokens.as_text(value)


@cache
def declared_field(field: str) -> Column:
    """Extracts a field as declared: unquoted measures as 32-bit floats, other fields as text."""
    value = tokens.token(F.col("payload"), field)
    return (
        tokens.as_number(value, "float")
        if field in _MEASURE_FIELDS
        else tokens.as_text(value)
    )


def _merge_alerts(alerts: Column, alert: Column) -> Column:
    alert_array = F.coalesce(tokens.as_text_array(alerts), F.array())
    legacy_alert = F.when(
        tokens.is_string(alert), F.array(tokens.as_string(alert))
    ).otherwise(F.array())
    return F.concat(alert_array, legacy_alert)
