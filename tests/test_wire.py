"""Tests for encoding and publishing readings."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from tests.support.builders import create_df, reading, readings
from tests.support.compare import assert_rows, collect_records, rows
from voltrail.functions.wire import json_number
from voltrail.operators.decode import encode_messages, decode_message_readings
from voltrail.plans.ingest.queries import publish_readings
from voltrail.schema import MEASURES, READING_COLUMNS
from voltrail.sources.tables import load_readings


def expected_number(value: float | None, decimals: int) -> str:
    if value is None or not math.isfinite(value):
        return "null"
    step = Decimal(10) ** -decimals
    rounded = Decimal(repr(value)).quantize(step, ROUND_HALF_UP, Context(prec=400))
    return f"{rounded:f}".rstrip("0").rstrip(".") if rounded else "0"


def expected_payload(row: dict) -> str:
    def to_json(value) -> str:
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    ts = row["event_time"]
    fields = {
        "device_id": to_json(row["device_id"]),
        "timestamp": to_json(
            ts and ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        ),
        **{
            m.field: expected_number(row[name], m.decimals)
            for name, m in MEASURES.items()
        },
        "status": to_json(row["status"]),
        "alerts": to_json(row["alerts"]),
    }
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


def test_every_reading_is_published_with_expected_payload(spark, data_dir):
    expected = Counter(
        (None, expected_payload(row))
        for row in collect_records(load_readings(spark, data_dir))
    )
    assert Counter(rows(publish_readings(spark, data_dir))) == expected


def test_json_number_has_no_exponent_trailing_zeros_or_signed_zero(spark):
    values = [
        60.0,
        100.0,
        0.0,
        -0.0,
        -0.004,
        1.005,
        -1.005,
        2.675,
        0.1,
        99.995,
        1e-9,
        5e-324,
    ]
    values += [
        1e7,
        123456789012.345,
        1e17,
        1e18,
        -1.5e40,
        1.7e308,
        math.nan,
        -math.inf,
        None,
    ]
    numbers_df = create_df(spark, "no int, value double", list(enumerate(values)))
    assert_rows(
        numbers_df.select("no", json_number(F.col("value"), 2)),
        [(i, expected_number(value, 2)) for i, value in enumerate(values)],
    )


def test_encode_decode_round_trip_preserves_readings(spark):
    edge_case = reading(
        None, device_id='}"\\\n{', status="{{", voltage=None, alerts=["é", None, "é"]
    )
    history_df = readings(spark, reading(0.5, temperature=-0.1), edge_case)
    assert_rows(
        decode_message_readings(encode_messages(history_df)),
        rows(history_df.select(*READING_COLUMNS)),
    )
