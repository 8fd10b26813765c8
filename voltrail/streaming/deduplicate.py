"""Streaming deduplication of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.measures import (
    DEDUP_KEY_COLUMNS,
    reading_dedup_key,
    with_dedup_key,
)
from voltrail.operators.relational import first_row_per_key
from voltrail.schema import HISTORY_COLUMNS
from voltrail.session import scoped_settings
from voltrail.sources.topics import require_arrival_order
from voltrail.storage.batches import HourlyBatchFolder
from voltrail.storage.files import cached
from voltrail.streaming import sinks

_SEEN_KEYS_SCHEMA = "reading_id bigint, device_id string, event_time timestamp"
_ARRIVAL_ORDER_COLUMNS = ("received_at", "reading_id")
_MIN_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


def pass_first_arrivals(
    readings: DataFrame, output: str, *, checkpoint: str, interval: str = "5 minutes"
) -> StreamingQuery:
    """Append the first occurrence of each reading, dropping replays and resends however late.

    ``dropDuplicates`` would keep an arbitrary row per key within a batch and retain every key in
    the executors' state store. Instead, keys are looked up in the time-partitioned output, and each
    batch reads only the key columns of the affected time ranges. Readings with a null event time
    are partitioned by arrival time, which is the same across replays.
    """
    require_arrival_order(readings)
    spark = readings.sparkSession
    output_store = HourlyBatchFolder(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_store.last_batch() < 0:
            output_store.append(
                _with_data_time(
                    first_row_per_key(
                        batch_df, reading_dedup_key(), _ARRIVAL_ORDER_COLUMNS
                    )
                ),
                batch_id,
            )
            return
        # Tasks sort the keys they read, so use the streaming session's small input splits.
        lookup_store = HourlyBatchFolder(batch_df.sparkSession, output)
        with cached(batch_df, on_disk=True):
            existing_df = lookup_store.read_around(
                _SEEN_KEYS_SCHEMA, _with_data_time(batch_df)
            )
            output_store.append(
                _with_data_time(_deduplicate_batch(batch_df, existing_df)), batch_id
            )

    # Prevent AQE from coalescing the ranking's partitions into tasks as large as the writer's.
    partition_settings = {
        _MIN_PARTITIONS_SETTING: spark.conf.get("spark.sql.shuffle.partitions")
    }
    stream_df = readings.select(*HISTORY_COLUMNS)
    with scoped_settings(spark, partition_settings):
        return sinks.for_each_batch(
            stream_df, process_batch, [output], checkpoint, interval
        )


def _deduplicate_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each reading in the batch that is not already stored.

    Existing keys sort first, so one shuffle removes duplicates both within and across batches.
    """
    keyed_batch_df = with_dedup_key(batch_df)
    batch_keys_df = keyed_batch_df.select(*DEDUP_KEY_COLUMNS)
    existing_keys_df = with_dedup_key(existing_df).select(*DEDUP_KEY_COLUMNS)
    if _estimate_size_bytes(batch_keys_df) < _estimate_size_bytes(existing_keys_df):
        # Most existing keys cannot match. A small batch is broadcast to drop them before shuffling.
        join_key = F.struct(*DEDUP_KEY_COLUMNS).alias("key")
        matched_keys_df = existing_keys_df.select(join_key).join(
            batch_keys_df.select(join_key).distinct(), "key", "left_semi"
        )
        existing_keys_df = matched_keys_df.select("key.*")
    combined_df = keyed_batch_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_keys_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    deduplicated_df = first_row_per_key(
        combined_df, DEDUP_KEY_COLUMNS, ["is_new", *_ARRIVAL_ORDER_COLUMNS]
    )
    return deduplicated_df.filter("is_new").select(*HISTORY_COLUMNS)


def _with_data_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("data_time", F.coalesce("event_time", "received_at"))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from file and cache sizes, without scanning rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
