"""Run a user-defined callback on every message."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltrail.operators.decode import decode_envelope
from voltrail.schema import MESSAGE_ID_COLUMNS, MESSAGE_ID_SCHEMA
from voltrail.sources.topics import EARLIEST, Topic
from voltrail.storage.folders import Location
from voltrail.streaming import sinks
from voltrail.streaming.sinks import DEFAULT_INTERVAL
from voltrail.workers.message_log import MessageLog


class RowProcessor(Protocol):
    """A Spark ``foreach`` writer. May also define ``open`` and ``close`` to manage resources."""

    def process(self, message: Row) -> None: ...


def for_each_message(
    topic: Topic,
    callback: Callable[[Row], None] | RowProcessor,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Invoke ``callback`` on the executors, at least once per message.

    Each row has the message's ``key`` and ``value`` as strings, plus ``partition_id`` and
    ``msg_offset``, which can be used to detect duplicate deliveries.
    """
    messages = decode_envelope(
        topic.subscribe(start, checkpoint), keep=MESSAGE_ID_COLUMNS
    )
    return sinks.start(
        messages, messages.writeStream.foreach(callback), checkpoint, interval
    )


def message_log(spark: SparkSession, path: str) -> MessageLog:
    """Create a callback that logs every message to a directory writable by all executors."""
    log_dir = Location(spark, path)
    log_dir.make_folder()
    return MessageLog(log_dir.real_uri())


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the logged messages, dropping duplicates written by task retries."""
    schema = f"{MESSAGE_ID_SCHEMA}, key string, value string"
    return spark.read.schema(schema).parquet(path).distinct()
