"""Backfill stored readings from history exports, inserting missing rows and applying corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.measures import (
    DEDUP_KEY_COLUMNS,
    has_device_and_time,
    with_dedup_key,
)
from voltrail.functions.times import utc_date
from voltrail.operators.decode import decode_dumps
from voltrail.operators.relational import first_row_per_key
from voltrail.schema import READING_COLUMNS, READING_SCHEMA
from voltrail.storage.merging import merge_into_files
from voltrail.storage.versioned import VersionedTable

_MERGE_KEY = ["event_time", "device_id"]
_VALUE_COLUMNS = [name for name in READING_COLUMNS if name not in _MERGE_KEY]


def merged_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table with one reading per device and event time, plus its last merge action."""
    return VersionedTable(
        spark, path, f"{READING_SCHEMA}, merge_action string", "event_day"
    )


def initialize_from_history(readings: DataFrame, table: VersionedTable) -> None:
    """Overwrite the table with the latest version of each reading that has a device and time."""
    version = F.struct("reading_id", *_VALUE_COLUMNS).alias("version")
    versions = _with_event_day(
        readings.filter(has_device_and_time()).select(*_MERGE_KEY, version)
    )
    latest_readings = (
        merge_into_files(versions, "event_day", _MERGE_KEY, {"version": F.max})
        .select("*", "version.*")
        .select(*READING_COLUMNS, F.lit("kept").alias("merge_action"), "event_day")
    )
    table.overwrite(latest_readings, laid_out=True)


def merge_dumps(dumps: DataFrame, table: VersionedTable) -> None:
    """Upsert readings from all valid dumps, rewriting only the affected day partitions.

    The latest export of a reading replaces the entire row. The merge is atomic, and rerunning it
    leaves the reading values unchanged.
    """
    table.upsert(
        table.current(), _get_latest_exports(dumps), _upsert_readings, laid_out=True
    )


def backfill_compacted(dumps: DataFrame, compacted: VersionedTable) -> None:
    """Upsert like :func:`merge_dumps`, but into the compacted table used by later compactions.

    Updated readings keep their ID and ``received_at``. Inserted readings were never ingested, so
    they get the export timestamp and a negative ID, giving precedence to any later arrival.
    """
    compacted.upsert(
        compacted.current(),
        _get_latest_exports(dumps),
        _upsert_compacted_readings,
        laid_out=True,
    )


def _get_latest_exports(dumps: DataFrame) -> DataFrame:
    exported = decode_dumps(dumps, keep=["dump_id", "exported_at"]).filter(
        has_device_and_time()
    )
    latest_first = [F.desc(name) for name in ("exported_at", "dump_id", "record_no")]
    latest_exports = first_row_per_key(exported, _MERGE_KEY, latest_first)
    return _with_event_day(latest_exports.select(*READING_COLUMNS, "exported_at"))


def _upsert_compacted_readings(stored: DataFrame, winners: DataFrame) -> DataFrame:
    updates = winners.withColumn("unplaced_id", F.lit(None).cast("bigint"))
    return _join_stored_and_updates(with_dedup_key(stored), updates).select(
        F.coalesce(
            "old.reading_id", F.xxhash64(*_MERGE_KEY).bitwiseOR(-(2**63))
        ).alias("reading_id"),
        "device_id",
        "event_time",
        *_upsert_value_columns(),
        F.coalesce("old.received_at", "new.exported_at").alias("received_at"),
        F.zeroifnull("old.source_rows").alias("source_rows"),
        "event_day",
    )


def _upsert_readings(stored: DataFrame, winners: DataFrame) -> DataFrame:
    merge_action = (
        F.when(F.isnull("new"), F.col("old.merge_action"))
        .when(F.isnull("old"), "inserted")
        .otherwise("replaced")
        .alias("merge_action")
    )
    merged = _join_stored_and_updates(stored, winners)
    return merged.select(
        "device_id", "event_time", *_upsert_value_columns(), merge_action, "event_day"
    )


def _join_stored_and_updates(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Pair stored rows (``old``) with exported rows (``new``) by key, partitioned for writing."""
    old = _pack_into_struct(stored, "old")
    new = _pack_into_struct(winners, "new")
    join_keys = [name for name in DEDUP_KEY_COLUMNS if name in new.columns]
    return merge_into_files(
        new, "event_day", join_keys, {"old": F.max, "new": F.max}, stored=old
    )


def _pack_into_struct(readings: DataFrame, struct_name: str) -> DataFrame:
    value_columns = readings.drop("event_day", *DEDUP_KEY_COLUMNS).columns
    return readings.withColumn(struct_name, F.struct(*value_columns)).drop(
        *value_columns
    )


def _upsert_value_columns() -> list[Column]:
    old, new = F.col("old"), F.col("new")
    return [
        F.when(F.isnull(new), old[name]).otherwise(new[name]).alias(name)
        for name in _VALUE_COLUMNS
    ]


def _with_event_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_day", utc_date("event_time"))
