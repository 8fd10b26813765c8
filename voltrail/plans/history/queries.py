"""Queries that maintain the stored history and serve requests against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltrail.functions.times import utc
from voltrail.jobs import backfill, compaction, rollup, tiering
from voltrail.jobs.sql_service import (
    DEFAULT_DATABASE,
    create_history_service,
    read_query_results,
)
from voltrail.operators.relational import group_count, split_at, union_labelled
from voltrail.schema import HISTORY_SCHEMA
from voltrail.sources.catalog import refresh_table, register_table
from voltrail.sources.history import (
    DAY_PARTITION_COLUMNS,
    DAY_PARTITION_TYPES,
    append_history,
    scan_history,
)
from voltrail.sources.tables import (
    load_readings,
    load_repartitioned_table,
    load_table,
    table_path,
)
from voltrail.storage.files import materialize
from voltrail.storage.folders import Location, scratch_folder

SCANNED_RANGE = (utc(2024, 12, 31, 15, 30), utc(2025, 1, 2, 6, 15))
SECOND_LOAD_FROM = utc(2025, 1, 1)
ROLLUP_DELIVERIES = (utc(2024, 12, 31), utc(2025, 1, 3))
ARCHIVE_BEFORE = utc(2025, 1, 2, 12)


def history_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a time range of the history across a year boundary, using partition pruning."""
    history_path = scratch_folder(spark, "history")
    append_history(load_readings(spark, data_dir), history_path)
    return scan_history(spark, history_path, *SCANNED_RANGE)


def catalog_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a catalog table's rows per partition after registration and after a second load."""
    first_load, second_load = split_at(
        load_readings(spark, data_dir), "received_at", [SECOND_LOAD_FROM]
    )
    history_path = scratch_folder(spark, "history")
    append_history(first_load, history_path)
    # Infer the schema from the files, unless the first load wrote none.
    schema = HISTORY_SCHEMA if Location(spark, history_path).is_empty() else None
    table_name = register_table(
        spark,
        DEFAULT_DATABASE,
        "history",
        history_path,
        schema=schema,
        partitions=DAY_PARTITION_TYPES,
    )

    def count_partition_rows() -> DataFrame:
        return materialize(
            group_count(spark.table(table_name), DAY_PARTITION_COLUMNS),
            "partition_sizes",
        )

    initial_counts = count_partition_rows()
    append_history(second_load, history_path)
    refresh_table(spark, table_name)
    stage_counts = union_labelled(
        {"registered": initial_counts, "refreshed": count_partition_rows()}, "stage"
    )
    return stage_counts.select("stage", *DAY_PARTITION_COLUMNS, "row_count")


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default query, which returns ten arbitrary rows of the history table as strings."""
    return create_history_service(spark, table_path(data_dir, "readings")).query()


def sql_request_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each SQL request and return its rows as strings, or a failure record if it fails."""
    output_path = scratch_folder(spark, "sql_answers")
    service = create_history_service(spark, table_path(data_dir, "readings"))
    service.answer_all(load_table(spark, data_dir, "sql_requests"), output_path)
    return read_query_results(spark, output_path)


def history_dedup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed or resent readings and compact the history into a few files per day."""
    table = compaction.compacted_table(spark, scratch_folder(spark, "compacted"))
    compaction.compact_history(load_readings(spark, data_dir), table)
    return table.read().drop("event_day")


def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from exported dumps and return the merged table."""
    table = backfill.merged_table(spark, scratch_folder(spark, "merged"))
    backfill.initialize_from_history(load_readings(spark, data_dir), table)
    backfill.merge_dumps(
        load_repartitioned_table(spark, data_dir, "history_dumps"), table
    )
    return table.read().drop("event_day")


def hourly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly per-device rollup from three batches, with late data updating earlier hours."""
    table = rollup.rollup_table(spark, scratch_folder(spark, "hourly_rollup"))
    batches = split_at(load_readings(spark, data_dir), "received_at", ROLLUP_DELIVERIES)
    for batch_no, batch in enumerate(batches, start=1):
        rollup.merge_delivery(batch, batch_no, table)
    return rollup.read_rollup(table)


def history_retention_tiering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old readings and return a daily summary of the recent and archive tiers."""
    recent = tiering.tier_table(spark, scratch_folder(spark, "recent"))
    archive = tiering.tier_table(spark, scratch_folder(spark, "archive"))
    tiering.store_readings(load_readings(spark, data_dir), recent)
    tiering.archive_before(ARCHIVE_BEFORE, recent, archive)
    return tiering.tier_report({"recent": recent, "archive": archive})
