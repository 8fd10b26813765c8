"""Ingest messages into the history table layout used by compaction and all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.times import utc_date
from voltrail.operators.decode import message_id_columns, decode_message_readings
from voltrail.schema import READING_COLUMNS
from voltrail.sources.topics import EARLIEST, Topic, require_arrival_order
from voltrail.storage.batches import DailyBatchFolder
from voltrail.storage.files import cached
from voltrail.storage.folders import Location
from voltrail.storage.journal import Journal
from voltrail.streaming import sinks
from voltrail.streaming.sinks import DEFAULT_INTERVAL

_TASK_ROWS = 500_000

# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROW_BITS = 33


def land_history(
    topic: Topic,
    output: str,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each decodable message as a reading with a generated ID, partitioned by event day.

    IDs are ordered by broker time, then topic, partition and offset, so a revision gets a higher ID
    than its original regardless of topic partition. IDs are unique but not consecutive.
    """
    messages = topic.subscribe(start, checkpoint)
    require_arrival_order(messages)
    arrival_columns = ["broker_time", *message_id_columns(messages)]
    output_store = DailyBatchFolder(messages.sparkSession, output)
    id_journal = Journal(Location(messages.sparkSession, checkpoint) / "reading_ids")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, on_disk=True):
            row_count = batch_df.count()
            num_partitions = row_count // _TASK_ROWS + 1
            index_in_partition = F.monotonically_increasing_id() % 2**_ROW_BITS
            id_offset = (
                F.spark_partition_id().cast("bigint") * row_count + index_in_partition
            )
            sorted_df = batch_df.repartitionByRange(
                num_partitions, *arrival_columns
            ).sortWithinPartitions(*arrival_columns)
            history_df = sorted_df.select(
                (
                    id_offset
                    + _reserve_id_range(
                        id_journal, batch_id, num_partitions * row_count
                    )
                ).alias("reading_id"),
                *READING_COLUMNS,
                F.col("broker_time").alias("received_at"),
                utc_date("event_time").alias("event_day"),
            )
            output_store.append(history_df, batch_id)

    readings = decode_message_readings(messages, keep=arrival_columns)
    return sinks.for_each_batch(readings, process_batch, [output], checkpoint, interval)


def _reserve_id_range(id_journal: Journal, batch_id: int, count: int) -> int:
    """Reserve the next ``count`` IDs and return the first. A retried batch reuses its range."""
    last_entry = id_journal.latest()
    if last_entry.get("batch_id") == batch_id:
        return last_entry["first"]
    first_id = last_entry.get("first", 0) + last_entry.get("count", 0)
    id_journal.add(
        {
            "number": last_entry["number"] + 1,
            "batch_id": batch_id,
            "first": first_id,
            "count": count,
        }
    )
    return first_id
