"""Stateless streaming jobs that write messages from a topic to files or the console."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.payloads import AddedField
from voltrail.functions.times import partition_columns_for_grain, utc_date
from voltrail.operators.decode import (
    decode_envelope,
    decode_message_readings,
    parse_with_declared_schema,
)
from voltrail.operators.relational import (
    flatten_struct,
    threshold_filter,
    with_time_parts,
)
from voltrail.schema import (
    HIGH_TEMPERATURE_CELSIUS,
    MEASURES,
    PAYLOAD_FIELDS,
    READING_SCHEMA,
)
from voltrail.sources.files import read_json
from voltrail.sources.history import with_partition_columns
from voltrail.sources.topics import EARLIEST, LATEST, Topic
from voltrail.storage.batches import DailyBatchFolder
from voltrail.streaming import sinks
from voltrail.streaming.sinks import CONSOLE_ROWS, DEFAULT_INTERVAL

RAW_SCHEMA = "key string, value string"
_FLOAT_MEASURES = ", ".join(f"{measure.field} float" for measure in MEASURES.values())
_BACKLOG_FIELDS = (
    f"device_id string, timestamp string, {_FLOAT_MEASURES}, status string"
)
BACKLOG_SCHEMA = f"value struct<{_BACKLOG_FIELDS}>"
DECLARED_SCHEMA = f"{_BACKLOG_FIELDS}, alerts string"
LANDED_SCHEMA = with_partition_columns(READING_SCHEMA, "second")


def land_raw(
    topic: Topic,
    output: str,
    *,
    checkpoint: str,
    start: str = LATEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append every message to Parquet as ``key`` and ``value`` strings, to be decoded later."""
    messages = decode_envelope(topic.subscribe(start, checkpoint))
    return sinks.to_parquet(messages, output, checkpoint, interval)


def tail_messages(
    topic: Topic,
    output: str | None = None,
    *,
    checkpoint: str,
    start: str = LATEST,
    interval: str = DEFAULT_INTERVAL,
    max_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Print new messages as text. If ``output`` is set, also write all of them there."""
    messages = decode_envelope(topic.subscribe(start, checkpoint))
    return sinks.to_console(messages, checkpoint, interval, output, max_rows)


def watch_temperature(
    topic: Topic,
    output: str | None = None,
    *,
    checkpoint: str,
    above: float = HIGH_TEMPERATURE_CELSIUS,
    start: str = LATEST,
    interval: str = DEFAULT_INTERVAL,
    max_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Parse payloads with the declared schema and print those with temperature > ``above``."""
    payloads_df = flatten_struct(
        parse_with_declared_schema(topic.subscribe(start, checkpoint)), "value"
    )
    high_temperature_df = threshold_filter(payloads_df, "temperature", above)
    return sinks.to_console(high_temperature_df, checkpoint, interval, output, max_rows)


def land_backlog(
    topic: Topic, output: str, *, checkpoint: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Ingest the topic from the earliest offset as a struct of all declared fields but alerts."""
    fields = [field for field in PAYLOAD_FIELDS if field != "alerts"]
    payloads_df = parse_with_declared_schema(
        topic.subscribe(EARLIEST, checkpoint), fields
    )
    return sinks.to_parquet(payloads_df, output, checkpoint, interval)


def land_readings(
    topic: Topic,
    output: str,
    added: Sequence[AddedField] = (),
    keep: Sequence[str] = (),
    *,
    checkpoint: str,
    grain: str = "day",
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append typed readings to Parquet, partitioned by event time from year down to ``grain``.

    Finer time parts become regular columns. Null event times go to the null partition. Fine grains
    create many small files: 'second' can produce 86,400 partitions a day. The schema can evolve on
    any restart through ``added``: existing files are not rewritten and return null for the new
    columns. ``keep`` lists additional message columns to store.
    """
    partition_columns = partition_columns_for_grain(grain)
    readings = decode_message_readings(
        topic.subscribe(start, checkpoint), keep=keep, added=added
    )
    return sinks.to_parquet(
        with_time_parts(readings), output, checkpoint, interval, partition_columns
    )


def land_batches(
    topic: Topic,
    store: DailyBatchFolder,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append typed readings by event day, committing whole batches, even on object storage.

    Unlike Spark's file sink, it leaves no orphan files from failed tasks for other engines to read.
    """
    readings = decode_message_readings(topic.subscribe(start, checkpoint))
    dated_df = readings.withColumn("event_day", utc_date("event_time"))
    return sinks.for_each_batch(
        dated_df, store.append, [store.location.path], checkpoint, interval
    )


def archive_json(
    topic: Topic,
    output: str,
    *,
    checkpoint: str,
    grain: str = "day",
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Archive typed readings as JSON Lines, partitioned by event time down to ``grain``."""
    partition_columns = partition_columns_for_grain(grain)
    readings = with_time_parts(
        decode_message_readings(topic.subscribe(start, checkpoint)), grain=grain
    )
    return sinks.to_json(readings, output, checkpoint, interval, partition_columns)


def read_json_archive(spark: SparkSession, path: str, grain: str = "day") -> DataFrame:
    """Load the readings written by :func:`archive_json`, including their partition columns."""
    return read_json(spark, path, with_partition_columns(READING_SCHEMA, grain))
