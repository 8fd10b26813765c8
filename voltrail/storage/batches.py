"""Append-only Parquet directories with idempotent batch writes.

A batch is written to a hidden staging directory. A journal entry lists its files, the files are
moved into place individually, and a second entry marks the batch as committed. No directory is
renamed, so this is safe on object storage. A writer that finds a partial commit completes it.

The result is plain partitioned Parquet without duplicate batches. ``read`` checks the journal, so
it never returns a partial batch. Each journal must have a single writer with increasing batch IDs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltrail.functions.times import HOUR, to_micros, period_number
from voltrail.session import small_split_settings
from voltrail.storage.files import read_folders, write_clustered, write_parquet
from voltrail.storage.folders import Location, TempFolderManager
from voltrail.storage.journal import Journal

_STREAM = "batches"
_PARALLEL_MOVES = 8

# Limit predicate pushdown, since Parquet checks every page's statistics against each range.
_MAX_PUSHED_RANGES = 32


class BatchFolder:
    """An idempotent Parquet sink with one ``batch_id=N`` partition per batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = Location(spark, path)
        self._journals: dict[str, Journal] = {}
        self._drafts = TempFolderManager(self.location, "_draft")

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write and commit a batch unless it already exists. Return whether ``df`` was evaluated."""
        is_new = self.stage(df, batch_id)
        self.complete()
        return is_new

    def stage(self, df: DataFrame, batch_id: int, journal: str = _STREAM) -> bool:
        """Stage a batch unless it was already written. Return whether ``df`` was evaluated.

        An additional writer must use its own ``journal`` and supply rows that already carry an
        earlier ``batch_id``.
        """
        last_entry = self.complete(journal)
        if batch_id <= last_entry.get("batch_id", -1):
            return False
        staging_name = self._drafts.new_name()
        staging_dir = self.location / staging_name
        batch_columns = (
            {"batch_id": F.lit(batch_id).cast("bigint")} if journal == _STREAM else {}
        )
        with small_split_settings(df.sparkSession):
            self._write(df.withColumns(batch_columns), staging_dir.path)
        files = [
            f"{partition}/{file}"
            for partition in staging_dir.names()
            for file in (staging_dir / partition).names()
        ]
        entry = {
            "number": last_entry["number"] + 1,
            "batch_id": batch_id,
            "files": files,
            "draft": staging_name,
        }
        self._journal(journal).add(entry)
        return True

    def waiting_files(self, journal: str = _STREAM) -> list[tuple[Location, Location]]:
        """Return (source, target) pairs for staged files that have not been moved yet."""
        return self._waiting(self._journal(journal).latest())

    def complete(self, journal: str = _STREAM) -> dict[str, Any]:
        """Commit the staged batch, if any, and return the latest journal entry."""
        last_entry = self._journal(journal).latest()
        if last_entry.get("draft"):
            _move_all(self._waiting(last_entry))
            last_entry = {
                **last_entry,
                "number": last_entry["number"] + 1,
                "draft": None,
            }
            self._journal(journal).add(last_entry)
            self._drafts.remove_except(set())
        return last_entry

    def last_batch(self) -> int:
        """Return the highest ID up to which all batches are committed, or -1."""
        last_entry = self._journal(_STREAM).latest()
        return last_entry.get("batch_id", -1) - bool(last_entry.get("draft"))

    def read(self, schema: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all committed batches with ``schema``, which may include ``batch_id bigint``.

        If ``partitions`` is given, only those directories are listed.
        """
        is_committed = F.col("batch_id") <= self.last_batch()
        candidates = (
            [self.location]
            if partitions is None
            else [self.location / p for p in partitions]
        )
        folders = [folder for folder in candidates if folder.exists()]
        if "batch_id" in StructType.fromDDL(schema).names:
            return read_folders(self.location, folders, schema).filter(is_committed)
        df = read_folders(self.location, folders, f"{schema}, batch_id bigint")
        return df.filter(is_committed).drop("batch_id")

    def last_partitions(self) -> set[str]:
        """Return the partition directories written by the latest batch."""
        return {
            file.partition("/")[0] for file in self._journal(_STREAM).latest()["files"]
        }

    def read_last(self, template_df: DataFrame) -> DataFrame:
        """Read the last appended batch using the schema and session of ``template_df``."""
        root = Location(template_df.sparkSession, self.location.path)
        files = [root / file for file in self._journal(_STREAM).latest()["files"]]
        return read_folders(root, files, template_df.schema.toNullable().toDDL())

    def _write(self, df: DataFrame, path: str) -> None:
        write_parquet(df, path, partition_by=["batch_id"])

    def _waiting(self, entry: dict[str, Any]) -> list[tuple[Location, Location]]:
        files = entry["files"] if entry.get("draft") else []
        moves = (
            (self.location / entry["draft"] / file, self.location / file)
            for file in files
        )
        return [(source, target) for source, target in moves if not target.exists()]

    def _journal(self, name: str) -> Journal:
        return self._journals.setdefault(name, Journal(self.location / f"_{name}"))


class DailyBatchFolder(BatchFolder):
    """A batch sink partitioned by ``event_day``, so reading a day scans only that partition."""

    def _write(self, df: DataFrame, path: str) -> None:
        write_clustered(df, path, "event_day")


class HourlyBatchFolder(BatchFolder):
    """A batch sink for stream history, partitioned by hour and sorted by ``data_time``."""

    def read_around(
        self, schema: str, batch_df: DataFrame, tolerance: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read a superset of the stored rows within ``tolerance`` of any ``data_time`` in the batch.

        Only the relevant hourly partitions are listed, and Parquet statistics are used to skip data
        outside the time ranges, so the cost scales with the batch rather than the table.
        """
        time_us = F.unix_micros("data_time")
        tolerance_us = to_micros(tolerance)
        hour_us = to_micros(HOUR)
        bounds_df = batch_df.groupBy(period_number("data_time", HOUR)).agg(
            F.min(time_us), F.max(time_us)
        )
        ranges = sorted(
            (start - tolerance_us, end + tolerance_us)
            for _, start, end in bounds_df.collect()
        )
        hours = {
            n
            for start, end in ranges
            for n in range(start // hour_us, end // hour_us + 1)
        }
        stored_df = self.read(
            f"{schema}, data_time timestamp", [f"data_hour={n}" for n in hours]
        )
        return stored_df.filter(_build_time_range_filter(ranges))

    def _write(self, df: DataFrame, path: str) -> None:
        hourly_df = df.withColumn("data_hour", period_number("data_time", HOUR))
        write_clustered(hourly_df, path, "data_hour", order=["data_time"])


def _move_all(moves: Sequence[tuple[Location, Location]]) -> None:
    """Move files to their targets. Moves are I/O-bound, so larger sets use a thread pool."""
    if len(moves) <= _PARALLEL_MOVES:
        for source, target in moves:
            source.publish_as(target)
        return
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(Location.publish_as, *zip(*moves)))


def _build_time_range_filter(ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a ``data_time`` predicate covering ``ranges``, which must be in ascending order.

    Ranges are merged across the smallest gaps until at most ``_MAX_PUSHED_RANGES`` remain.
    """
    if not ranges:
        return F.lit(False)
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(gap_indices[: _MAX_PUSHED_RANGES - 1]), len(ranges)]
    merged_ranges = (
        (ranges[start][0], ranges[end - 1][1]) for start, end in zip(splits, splits[1:])
    )
    template = "data_time BETWEEN timestamp_micros({}) AND timestamp_micros({})"
    return F.expr(" OR ".join(template.format(*bounds) for bounds in merged_ranges))
