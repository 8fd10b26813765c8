"""Serving table of each device's latest reading, seeded from history and updated by the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.measures import has_device_and_time
from voltrail.operators.decode import decode_message_readings
from voltrail.operators.relational import first_row_per_key
from voltrail.schema import MESSAGE_ID_COLUMNS, READING_COLUMNS, READING_SCHEMA
from voltrail.sources.topics import EARLIEST, Topic
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming import sinks
from voltrail.streaming.sinks import DEFAULT_INTERVAL

# Higher precedence breaks event-time ties. It is persisted, so upsert order does not matter.
_TABLE_SCHEMA = f"{READING_SCHEMA}, origin string, precedence array<bigint>"


def get_device_states_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _TABLE_SCHEMA)


def seed_device_states(history_df: DataFrame, table: VersionedTable) -> None:
    """Upsert each device's latest historical reading."""
    _upsert(
        table,
        _build_state_candidates(history_df, "history", F.array(F.lit(0), "reading_id")),
    )


def upsert_device_states(
    topic: Topic,
    output: str,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert each micro-batch of messages. An older reading never overwrites a newer one.

    On event-time ties, the stream takes precedence over history. Replaying a batch is idempotent.
    """
    readings = decode_message_readings(
        topic.subscribe(start, checkpoint), keep=MESSAGE_ID_COLUMNS
    )
    table = get_device_states_table(readings.sparkSession, output)
    updates_df = _build_state_candidates(
        readings, "stream", F.array(F.lit(1), *MESSAGE_ID_COLUMNS)
    )
    return sinks.for_each_batch(
        updates_df,
        lambda batch_df, _: _upsert(table, batch_df),
        [],
        checkpoint,
        interval,
    )


def read_device_states(spark: SparkSession, path: str) -> DataFrame:
    """Return each device's latest reading, with its ``origin``: 'history' or 'stream'."""
    return get_device_states_table(spark, path).read().drop("precedence")


def _build_state_candidates(
    readings: DataFrame, origin: str, precedence: Column
) -> DataFrame:
    return readings.filter(has_device_and_time()).select(
        *READING_COLUMNS, F.lit(origin).alias("origin"), precedence.alias("precedence")
    )


def _upsert(table: VersionedTable, updates_df: DataFrame) -> None:
    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sort_order = [F.desc("event_time"), F.desc("precedence")]
        return first_row_per_key(
            incoming_df.unionByName(existing_df), ["device_id"], sort_order
        )

    table.upsert(table.current(), updates_df, merge_latest)
