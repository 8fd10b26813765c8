"""Builders for small tables of synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltrail.functions.times import utc
from voltrail.sources.tables import TABLE_SCHEMAS

START = utc(2025, 1, 1)

HEALTHY_VALUES = {
    "voltage": 380.0,
    "current_amps": 15.0,
    "temperature": 30.0,
    "state_of_charge": 50.0,
    "power_output": 5000.0,
    "frequency": 60.0,
    "status": "operational",
    "alerts": [],
}


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(create_arrow_table(schema, records))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(TABLE_SCHEMAS[name], rows))


def reading(minute: float | None, **changes) -> dict:
    """Build a healthy reading for device 'a' with no ingestion delay, then apply ``changes``."""
    event_time = None if minute is None else at(minute)
    return {
        "device_id": "a",
        "event_time": event_time,
        "received_at": event_time or START,
        **HEALTHY_VALUES,
        **changes,
    }


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a readings DataFrame. ``reading_id`` defaults to the row's 1-based position."""
    return table(
        spark, "readings", [{"reading_id": i, **row} for i, row in enumerate(rows, 1)]
    )


def payload(minute: float = 0, **changes) -> str:
    fields = {
        name.removesuffix("_amps"): value for name, value in HEALTHY_VALUES.items()
    }
    return json.dumps(
        {"device_id": "a", "timestamp": at(minute).isoformat(), **fields, **changes}
    )


def messages(spark: SparkSession, *values: str | bytes | None) -> DataFrame:
    """Build keyless messages in one topic partition. The message at offset n arrives at minute n."""
    rows = [
        {
            "partition_id": 0,
            "msg_offset": offset,
            "broker_time": at(offset),
            "msg_value": value.encode() if isinstance(value, str) else value,
        }
        for offset, value in enumerate(values)
    ]
    return table(spark, "telemetry_messages", rows)
