"""Triggers, checkpoints and exactly-once sinks for streaming queries.

Every job takes an ``interval``: a processing-time trigger such as ``"10 seconds"``, or
``AVAILABLE_NOW`` to process all available data and then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltrail.session import parquet_settings, small_split_settings
from voltrail.storage.batches import BatchFolder
from voltrail.storage.folders import Location

AVAILABLE_NOW = "available-now"
DEFAULT_INTERVAL = "10 seconds"
CONSOLE_ROWS = 20

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def start(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str, interval: str
) -> StreamingQuery:
    """Start the writer for ``stream``, resuming from its checkpoint if one exists."""
    trigger = (
        {"availableNow": True}
        if interval == AVAILABLE_NOW
        else {"processingTime": interval}
    )
    with parquet_settings(stream.sparkSession):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to a Parquet directory, exactly once for readers that use its commit log."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return start(stream, writer, checkpoint, interval)


def to_json(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    interval: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append JSON Lines, preserving null fields and microsecond timestamp precision."""
    writer = stream.writeStream.format("json").options(path=path, **JSON_OPTIONS)
    return start(stream, writer.partitionBy(*partition_by), checkpoint, interval)


def to_console(
    stream: DataFrame,
    checkpoint: str,
    interval: str,
    transcript: str | None = None,
    max_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Print up to ``max_rows`` untruncated rows per micro-batch and the number of rows omitted.

    If ``transcript`` is set, also write all rows to that directory.
    """
    transcript_sink = (
        BatchFolder(stream.sparkSession, transcript) if transcript else None
    )

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        if transcript_sink:
            transcript_sink.append(batch_df, batch_id)
            batch_df = transcript_sink.read_last(batch_df)
        row_count = batch_df.count()
        print(
            f"Batch {batch_id}: {row_count} rows, {max(row_count - max_rows, 0)} not shown"
        )
        batch_df.show(max_rows, truncate=False)

    return for_each_batch(
        stream,
        print_batch,
        [transcript] if transcript_sink else [],
        checkpoint,
        interval,
    )


def to_changelog(
    stream: DataFrame, path: str, checkpoint: str, interval: str
) -> StreamingQuery:
    """Append the aggregate rows updated by each micro-batch to a changelog."""
    changelog = BatchFolder(stream.sparkSession, path)

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        if not changelog.append(batch_df, batch_id):
            # The aggregation only commits its state once its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(
        stream, append_changes, [path], checkpoint, interval, "update"
    )


def read_changelog(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest changelog record for each key."""
    changelog_df = BatchFolder(spark, path).read(f"{schema}, batch_id bigint")
    value_struct = F.struct(*changelog_df.drop(*keys, "batch_id").columns)
    latest_df = changelog_df.groupBy(*keys).agg(
        F.max_by(value_struct, "batch_id").alias("figures")
    )
    return latest_df.select(*keys, "figures.*")


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_paths: Sequence[str],
    checkpoint: str,
    interval: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, which writes it to ``output_paths`` by batch ID.

    Raises ``ValueError`` if the checkpoint is new and any output is non-empty: batch IDs would
    restart at 0, so new batches would be skipped as duplicates.
    """
    if not (Location(stream.sparkSession, checkpoint) / "metadata").exists():
        for output_path in output_paths:
            if not Location(stream.sparkSession, output_path).is_empty():
                raise ValueError(f"{output_path} was written under another checkpoint")
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    with small_split_settings(stream.sparkSession):
        return start(stream, writer, checkpoint, interval)
