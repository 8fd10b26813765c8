"""Deduplicate landed history and compact its small files into fewer, larger ones."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.measures import DEDUP_KEY_COLUMNS, with_dedup_key
from voltrail.functions.times import utc_date
from voltrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from voltrail.sources.history import validate_history
from voltrail.storage.batches import DailyBatchFolder
from voltrail.storage.merging import collect_day_sizes, merge_into_files
from voltrail.storage.versioned import Version, VersionedTable

_VALUE_COLUMNS = [
    name for name in HISTORY_COLUMNS if name not in ("reading_id", *DEDUP_KEY_COLUMNS)
]


def compacted_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, f"{HISTORY_SCHEMA}, source_rows bigint", "event_day"
    )


def compact_history(readings: DataFrame, table: VersionedTable) -> None:
    """Merge readings into the table, keeping the row with the highest ``reading_id`` per key.

    ``source_rows`` counts the input rows merged into each output row. Only the affected day
    partitions are rewritten, and readers see the previous version until the commit completes.
    Input without reading IDs is rejected.
    """
    _merge(table, table.current(), validate_history(readings))


def compact_landed(landed: DailyBatchFolder, table: VersionedTable) -> None:
    """Merge each batch that has landed since the previous run exactly once."""
    base_version = table.current()
    last_batch_id = landed.last_batch()
    checkpoint_key = f"last batch of {landed.location.uri()}"
    first_batch_id = base_version.notes.get(checkpoint_key, -1) + 1
    if first_batch_id <= last_batch_id:
        landed_readings = landed.read(f"{HISTORY_SCHEMA}, batch_id bigint")
        new_readings = landed_readings.filter(
            F.col("batch_id").between(first_batch_id, last_batch_id)
        )
        _merge(table, base_version, new_readings, {checkpoint_key: last_batch_id})


def _merge(
    table: VersionedTable,
    base_version: Version,
    readings: DataFrame,
    commit_metadata: Mapping[str, Any] | None = None,
) -> None:
    updates = _to_versioned_rows(
        readings.withColumn("source_rows", F.lit(None).cast("bigint"))
    )
    day_sizes = collect_day_sizes(updates, "event_day", DEDUP_KEY_COLUMNS)
    affected_folders = base_version.folders_of(day_sizes)
    stored = _to_versioned_rows(table.read(affected_folders))
    aggregations = {"version": F.max, "source_rows": F.sum}
    deduplicated = (
        merge_into_files(
            updates,
            "event_day",
            DEDUP_KEY_COLUMNS,
            aggregations,
            stored=stored,
            sizes=day_sizes,
        )
        .select("*", "version.*")
        .select(*HISTORY_COLUMNS, "source_rows", "event_day")
    )
    table.commit(
        base_version, deduplicated, affected_folders, commit_metadata, laid_out=True
    )


def _to_versioned_rows(readings: DataFrame) -> DataFrame:
    # Prefer the stored row over a replayed duplicate, since a backfill may have corrected it.
    version = F.struct(
        "reading_id", F.isnotnull("source_rows").alias("is_stored"), *_VALUE_COLUMNS
    )
    return with_dedup_key(readings).select(
        utc_date("event_time").alias("event_day"),
        *DEDUP_KEY_COLUMNS,
        version.alias("version"),
        F.coalesce("source_rows", F.lit(1)).alias("source_rows"),
    )
