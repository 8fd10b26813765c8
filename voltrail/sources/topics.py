"""Message topics backed by Kafka, or by Parquet files when no broker is available."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.operators.relational import union_labelled
from voltrail.schema import MESSAGE_SCHEMA, SOURCE_COLUMN
from voltrail.sources.tables import repartition_if_needed
from voltrail.storage.files import write_parquet
from voltrail.storage.folders import Location, unique_name

LATEST, EARLIEST = START_POSITIONS = ("latest", "earliest")

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_MAX_TASK_ROWS = 2**33

# Alias that marks a source with size-capped micro-batches in the query plan.
_SIZE_CAPPED_ALIAS = "size_capped_batches"


class Topic(Protocol):
    def subscribe(self, start: str, checkpoint: str) -> DataFrame:
        """Return the message stream. ``start`` applies only when ``checkpoint`` is new."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``client_options`` are Kafka client properties, such as ``security.protocol``.
    ``max_batch_messages`` caps the micro-batch size while catching up on a backlog. A busy topic
    partition is split into tasks of at most ``max_task_messages``, and ``min_partitions`` requests
    a minimum number of tasks.
    """

    spark: SparkSession
    brokers: str
    name: str
    client_options: Mapping[str, str] = field(default_factory=dict)
    min_partitions: int | None = None
    max_batch_messages: int | None = None
    max_task_messages: int = 250_000

    def subscribe(self, start: str, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(start)
        )
        records = (
            reader.load().alias(_SIZE_CAPPED_ALIAS)
            if self.max_batch_messages
            else reader.load()
        )
        return records.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish (msg_key, msg_value) rows with at-least-once delivery."""
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.writer_options()).mode(
            "append"
        ).save()

    def reader_options(self, start: str) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
            "minPartitions": self.min_partitions,
            "maxRecordsPerPartition": self.max_task_messages,
            "maxOffsetsPerTrigger": self.max_batch_messages,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def writer_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        options = {**self.client_options, "bootstrap.servers": self.brokers}
        return {
            f"kafka.{key.removeprefix('kafka.')}": value
            for key, value in options.items()
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet in ``segment=N`` directories, published atomically and in order.

    ``max_batch_bytes`` caps the micro-batch size. The cap may split a segment, whose files are
    unordered, so jobs that depend on arrival order reject it.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA
    max_batch_bytes: int | None = None

    def subscribe(self, start: str, checkpoint: str) -> DataFrame:
        """Return the topic's stream. Starting from ``latest`` skips the backlog without a scan."""
        position_file = Location(self.spark, checkpoint) / "skipped_segments"
        if not position_file.exists():
            position_file.create_text(
                str(
                    self._last_segment()
                    if _validate_start_position(start) == LATEST
                    else 0
                )
            )
        return self.stream(after_segment=int(position_file.read_text()))

    def stream(self, after_segment: int = 0) -> DataFrame:
        self._folder.make_folder()
        schema = f"{self.schema}, segment int"
        stream_df = _read_file_stream(
            self.spark, self.path, schema, self.max_batch_bytes
        )
        return stream_df.filter(F.col("segment") > after_segment).drop("segment")

    def publish(self, messages: DataFrame) -> None:
        """Publish messages atomically. Each Spark partition becomes one topic partition."""
        row_index = F.monotonically_increasing_id() % _MAX_TASK_ROWS
        broker_time = F.timestamp_micros(
            F.unix_micros(F.current_timestamp()) + row_index
        )
        records = messages.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (row_index + self._last_segment() * _MAX_TASK_ROWS).alias("msg_offset"),
            broker_time.alias("broker_time"),
            "msg_key",
            "msg_value",
        )
        staging_dir = self._folder / unique_name("_draft")
        write_parquet(records, staging_dir.path)
        self.add_segment(staging_dir)

    def add_segment(self, source_dir: Location) -> None:
        """Move a fully written Parquet directory into the topic as its next segment."""
        source_dir.publish_as(self._folder / f"segment={self._last_segment() + 1}")

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path).drop("segment")

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _last_segment(self) -> int:
        return max(
            (int(name.partition("=")[2]) for name in self._folder.names()), default=0
        )


@dataclass(frozen=True)
class StoredTopic:
    """A Parquet file or directory of messages, streamed in place from the earliest position."""

    spark: SparkSession
    path: str
    max_batch_bytes: int | None = None

    def subscribe(self, start: str, checkpoint: str) -> DataFrame:
        if _validate_start_position(start) != EARLIEST:
            raise ValueError(
                f"stored messages can only be read from the {EARLIEST!r} position"
            )
        # The file stream source requires a directory or a glob, so wrap the name in glob braces.
        parent_dir, _, name = Location(self.spark, self.path).uri().rpartition("/")
        pattern = f"{parent_dir}/{{{name}}}"
        stream_df = _read_file_stream(
            self.spark, pattern, MESSAGE_SCHEMA, self.max_batch_bytes
        )
        return repartition_if_needed(
            stream_df,
            judged_by=self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path),
        )


@dataclass(frozen=True)
class MergedTopics:
    """A union of several topics, with each message tagged with its topic's ``source_name``."""

    topics: Mapping[str, Topic]

    def subscribe(self, start: str, checkpoint: str) -> DataFrame:
        streams = {
            name: topic.subscribe(start, f"{checkpoint}/topics/{name}")
            for name, topic in sorted(self.topics.items())
        }
        return union_labelled(streams, SOURCE_COLUMN)


def require_arrival_order(stream_df: DataFrame) -> None:
    """Raise ``ValueError`` if the stream's micro-batches are capped by size.

    A capped batch takes a share of every partition or file regardless of its progress, so it may
    contain rows that arrived later than rows in the next batch. This breaks jobs that depend on
    arrival order.
    """
    if (
        f"SubqueryAlias {_SIZE_CAPPED_ALIAS}"
        in stream_df._jdf.queryExecution().analyzed().toString()
    ):
        raise ValueError(
            "this job follows the order of arrival, so its batches cannot be capped"
        )


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if not max_bytes:
        return reader.parquet(path)
    return (
        reader.option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
        .alias(_SIZE_CAPPED_ALIAS)
    )


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be {LATEST!r} or {EARLIEST!r}, not {start!r}")
    return start
