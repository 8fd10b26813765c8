"""Decode messages and JSON text into typed readings, and encode them back. No shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions import json_tokens as tokens
from voltrail.functions.payloads import (
    AddedField,
    declared_field,
    reading_field,
    source_fields,
    text_fields,
    utf8_text,
)
from voltrail.functions.times import timestamp_literal, shift_timestamp, utc
from voltrail.functions.wire import wire_payload
from voltrail.operators.relational import with_columns_evaluated_once
from voltrail.schema import (
    HISTORY_COLUMNS,
    MESSAGE_ID_COLUMNS,
    PAYLOAD_FIELDS,
    READING_COLUMNS,
    SOURCE_COLUMN,
)

MAX_TOPIC_PARTITIONS = 256

# Streaming reading IDs encode milliseconds since this epoch, with a range of +/- 69 years.
_ID_EPOCH = utc(2030, 1, 1)
_IDS_PER_MILLISECOND = 2**22


def message_id_columns(messages: DataFrame) -> list[str]:
    """Return the columns that identify a message, in tie-breaking order."""
    return (
        [SOURCE_COLUMN, *MESSAGE_ID_COLUMNS]
        if SOURCE_COLUMN in messages.columns
        else [*MESSAGE_ID_COLUMNS]
    )


def decode_envelope(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message's ``key`` and ``value`` as text, without parsing, trimming or filtering."""
    return messages.select(
        *keep, utf8_text("msg_key").alias("key"), utf8_text("msg_value").alias("value")
    )


def with_payload(df: DataFrame, json_text: Column, fields: Sequence[str]) -> DataFrame:
    """Add ``payload`` with the tokens of ``fields``; null unless ``json_text`` is one JSON object."""
    envelope = tokens.parse_object(json_text, fields, verbatim=text_fields(fields))
    parsed = with_columns_evaluated_once(df, {"payload": envelope})
    return parsed.withColumn("payload", tokens.extract_object(F.col("payload")))


def decode_readings(
    df: DataFrame,
    json_text: Column,
    columns: Sequence[str] = READING_COLUMNS,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Add ``decodable`` and the given reading columns, which are null for undecodable text.

    The parser skips payload fields that are not required by ``columns`` or ``added``.
    """
    fields = {name: reading_field(name) for name in columns}
    fields |= {field.column: field.value() for field in added}
    required_fields = dict.fromkeys(
        [*source_fields(columns), *(field.path[0] for field in added)]
    )
    parsed = with_payload(df, json_text, list(required_fields))
    return with_columns_evaluated_once(
        parsed, {"decodable": F.isnotnull("payload"), **fields}
    ).drop("payload")


def decode_message_readings(
    messages: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    keep: Sequence[str] = (),
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Return one typed reading per decodable message."""
    decoded = decode_readings(messages, utf8_text("msg_value"), columns, added)
    return decoded.filter("decodable").select(
        *keep, *columns, *(field.column for field in added)
    )


def decode_stream_readings(
    messages: DataFrame, partitions: int = MAX_TOPIC_PARTITIONS
) -> DataFrame:
    """Convert decodable messages to the history schema expected by the stateful streams.

    ``received_at`` is the broker timestamp. ``reading_id`` combines that timestamp in milliseconds
    with the offset and partition, so it increases with arrival time and is deterministic across
    replays. It is unique as long as no partition receives more than ``2**22 / partitions`` messages
    in one millisecond. For persisted IDs, ``land_history`` uses exact counts instead.
    """
    partition = F.col("partition_id")
    partition_error = F.raise_error(f"the topic has more than {partitions} partitions")
    position = F.col("msg_offset") * partitions + F.when(
        partition < partitions, partition
    )
    epoch_millis = F.unix_millis("broker_time") - F.unix_millis(
        timestamp_literal(_ID_EPOCH)
    )
    sequence_no = F.pmod(
        F.coalesce(position, partition_error), F.lit(_IDS_PER_MILLISECOND)
    )
    reading_id = epoch_millis * _IDS_PER_MILLISECOND + sequence_no
    messages_with_ids = messages.withColumns(
        {"reading_id": reading_id, "received_at": F.col("broker_time")}
    )
    return decode_message_readings(
        messages_with_ids, keep=["reading_id", "received_at"]
    ).select(*HISTORY_COLUMNS)


def nullify_future_event_times(
    readings: DataFrame, max_clock_skew: timedelta
) -> DataFrame:
    """Set ``event_time`` to null if it is more than ``max_clock_skew`` after ``received_at``.

    A single far-future timestamp would close the windows of every device, and make all subsequent
    readings from the same device look stale.
    """
    is_plausible = F.col("event_time") <= shift_timestamp("received_at", max_clock_skew)
    return readings.withColumn("event_time", F.when(is_plausible, F.col("event_time")))


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message: its typed reading, or ``raw_text`` if it cannot be decoded."""
    json_text = utf8_text("msg_value")
    return decode_readings(messages, json_text).select(
        *MESSAGE_ID_COLUMNS,
        "decodable",
        *READING_COLUMNS,
        F.when(~F.col("decodable"), json_text).alias("raw_text"),
    )


def parse_with_declared_schema(
    messages: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parse each message into a ``value`` struct with the declared schema; null if undecodable.

    The declared schema is stricter than :func:`decode_readings`: quoted numbers parse as null.
    """
    value = F.struct(*(declared_field(field).alias(field) for field in fields))
    parsed = with_payload(messages, utf8_text("msg_value"), fields)
    return parsed.select(F.when(F.isnotnull("payload"), value).alias("value"))


def decode_dumps(dumps: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each ``dump_text`` JSON array into one row per payload, numbered from 1.

    A malformed dump is rejected entirely, producing one row with ``record_no`` 0 and ``raw_text``.
    """
    fields = source_fields(READING_COLUMNS)
    envelope = tokens.parse_object_array(
        F.col("dump_text"), fields, text_fields(fields)
    )
    parsed = with_columns_evaluated_once(dumps, {"envelope": envelope})
    extracted = with_columns_evaluated_once(
        parsed, {"payloads": tokens.extract_object_array(F.col("envelope"))}
    )
    is_rejected = F.isnull("payloads")
    exploded = (
        extracted.filter(is_rejected | (F.size("payloads") > 0))
        .withColumns(
            {
                "rejected": is_rejected,
                "raw_text": F.when(is_rejected, F.col("dump_text")),
            }
        )
        .select(
            *keep,
            "rejected",
            "raw_text",
            F.posexplode_outer("payloads").alias("place", "payload"),
        )
    )
    return exploded.select(
        *keep,
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("record_no"),
        "rejected",
        *(reading_field(name).alias(name) for name in READING_COLUMNS),
        "raw_text",
    )


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode each reading as a message with a null key and a UTF-8 payload in the wire format."""
    return readings.select(
        F.lit(None).cast("binary").alias("msg_key"),
        wire_payload().cast("binary").alias("msg_value"),
    )
