"""Move old readings from the low-latency tier to the long-term archive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.times import to_utc, timestamp_literal, utc_date
from voltrail.operators.relational import union_labelled
from voltrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from voltrail.sources.catalog import literal, register_view
from voltrail.sources.versions import build_folder_predicate, build_folder_query
from voltrail.storage.versioned import VersionedTable


def tier_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, HISTORY_SCHEMA, "data_day")


def store_readings(readings: DataFrame, tier: VersionedTable) -> None:
    """Append readings to a tier, partitioned by the UTC date of their retention timestamp."""
    tier.append(
        readings.select(
            *HISTORY_COLUMNS, utc_date(_retention_timestamp()).alias("data_day")
        )
    )


def archive_before(
    cutoff: datetime, recent: VersionedTable, archive: VersionedTable
) -> None:
    """Archive readings older than ``cutoff`` without reading or rewriting later day partitions.

    The rows are committed to the archive together with metadata identifying their source, and only
    then deleted from the recent tier. An interrupted move from a previous run is completed first.
    """
    copy_to_archive(cutoff, recent, archive)
    _delete_archived_rows(recent, archive)


def copy_to_archive(
    cutoff: datetime, recent: VersionedTable, archive: VersionedTable
) -> None:
    """Run the copy phase of :func:`archive_before`, leaving the copied rows in both tiers."""
    _delete_archived_rows(recent, archive)
    folders = recent.current().folders_until(to_utc(cutoff).date())
    expired_readings = recent.read(folders).filter(
        _retention_timestamp() < timestamp_literal(cutoff)
    )
    if not expired_readings.isEmpty():
        move_metadata = {"folders": folders, "cutoff": to_utc(cutoff).isoformat()}
        archive.commit(
            archive.current(), expired_readings, notes={"last_move": move_metadata}
        )


def register_tiers(
    recent: VersionedTable, archive: VersionedTable, database: str, view_name: str
) -> None:
    """Register a view over both tiers and refresh it after every commit to either one.

    Rows that have been copied but not yet deleted appear only once: the archive's commit metadata
    is used to filter them out of the recent tier. The filter applies only to the copied folders, so
    late-arriving rows older than the cutoff remain visible.
    """

    def refresh_view() -> None:
        # Snapshot the recent tier first, so concurrently moved rows are deduplicated, never missed.
        recent_version = recent.current()
        archive_version = archive.current()
        recent_sql = build_folder_query(
            recent, database, f"{view_name}_recent", recent_version.folders
        )
        if last_move := archive_version.notes.get("last_move"):
            is_expired = f"coalesce(event_time, received_at) < TIMESTAMP {literal(last_move['cutoff'])}"
            recent_sql += f" AND NOT ({build_folder_predicate(recent, last_move['folders'])} AND {is_expired})"
        archive_sql = build_folder_query(
            archive, database, f"{view_name}_archive", archive_version.folders
        )
        register_view(
            recent.data.spark,
            database,
            view_name,
            f"{recent_sql} UNION ALL {archive_sql}",
        )

    recent.listeners[database, view_name] = archive.listeners[database, view_name] = (
        refresh_view
    )
    refresh_view()


def tier_report(tiers: Mapping[str, VersionedTable]) -> DataFrame:
    """Return the row count, device count and reading ID range per tier and day."""
    return (
        union_labelled({name: table.read() for name, table in tiers.items()}, "tier")
        .groupBy("tier", "data_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.min("reading_id").alias("min_reading_id"),
            F.max("reading_id").alias("max_reading_id"),
        )
    )


def _delete_archived_rows(recent: VersionedTable, archive: VersionedTable) -> None:
    last_move = archive.current().notes.get("last_move")
    base_version = recent.current()
    pending_folders = (
        sorted(set(base_version.folders) & set(last_move["folders"]))
        if last_move
        else []
    )
    if pending_folders:
        cutoff = timestamp_literal(datetime.fromisoformat(last_move["cutoff"]))
        is_recent = (F.col("data_day") >= utc_date(cutoff)) & (
            _retention_timestamp() >= cutoff
        )
        recent.commit(
            base_version,
            recent.read(pending_folders).filter(is_recent),
            replacing=pending_folders,
        )


def _retention_timestamp() -> Column:
    return F.coalesce("event_time", "received_at")
