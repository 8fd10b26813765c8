"""Versioned Parquet tables whose rewrites are safe under concurrent reads and interruptions."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Hashable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.session import small_split_settings
from voltrail.storage.files import (
    cached,
    collect_day_partitions,
    read_folders,
    write_clustered,
    write_parquet,
)
from voltrail.storage.folders import Location, TempFolderManager
from voltrail.storage.journal import Journal

KEPT_VERSIONS = 30


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data directories and the writer's commit metadata (``notes``)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders_of(self, days: Collection[str]) -> list[str]:
        return [
            folder for folder in self.folders if _parse_partition_day(folder) in days
        ]

    def folders_until(self, last_day: date) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_partition_day(folder) <= last_day.isoformat()
        ]


class VersionedTable:
    """A copy-on-write table of immutable files, with a small manifest for each version.

    A commit writes new directories and then the next manifest, so it is atomic. With a
    ``day_column``, the table is partitioned and only the affected days are rewritten. A long-running
    writer deletes its own directories once none of the last ``KEPT_VERSIONS`` versions references
    them. Directories from earlier runs are not deleted; :meth:`unused_folders` lists the
    unreferenced ones. The ``listeners`` are called after each commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str | None = None
    ) -> None:
        self._schema = f"{schema}, {day_column} date" if day_column else schema
        self.row_schema = schema
        self.day_column = day_column
        self.listeners: dict[Hashable, Callable[[], None]] = {}
        self.data = Location(spark, path) / "data"
        self._log = Journal(Location(spark, path) / "versions")
        self._writes = TempFolderManager(self.data, "write=w")
        self._recent: deque[Version] = deque(maxlen=KEPT_VERSIONS)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Load the table at ``path`` with its recorded schema and partitioning, or return None."""
        folder = Location(spark, path)
        entry = (
            Journal(folder / "versions").latest()
            if "versions" in folder.names()
            else {}
        )
        return cls(spark, path, *entry["layout"]) if "layout" in entry else None

    def current(self) -> Version:
        """Return the latest version.

        Raise ``ValueError`` on a schema or partitioning mismatch, as the data would read as nulls.
        """
        entry = self._log.latest()
        layout = [self.row_schema, self.day_column]
        if entry.get("layout", layout) != layout:
            raise ValueError(f"{self.data.path} holds a table with other columns")
        return Version(
            entry["number"], entry.get("folders", []), entry.get("notes", {})
        )

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the given ``folders``, defaulting to those of the current version."""
        folders = self.current().folders if folders is None else folders
        return read_folders(
            self.data, [self.data / folder for folder in folders], self._schema
        )

    def commit(
        self,
        base: Version,
        df: DataFrame,
        replacing: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        *,
        laid_out: bool = False,
    ) -> None:
        """Atomically commit a version that adds ``df`` and drops the ``replacing`` directories.

        Fail if ``base`` is no longer the current version. Set ``laid_out`` to skip the shuffle when
        ``df`` already has one partition per output file.
        """
        replaced_folders = set(replacing)
        new_folders = self._write(df, laid_out)
        folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ] + new_folders
        version = Version(base.number + 1, folders, {**base.notes, **(notes or {})})
        self._log.add({**asdict(version), "layout": [self.row_schema, self.day_column]})
        for listener in self.listeners.values():
            listener()
        self._recent.append(version)
        self._writes.remove_except(
            {
                folder.partition("/")[0]
                for snapshot in self._recent
                for folder in snapshot.folders
            }
        )

    def append(self, df: DataFrame) -> None:
        self.commit(self.current(), df)

    def overwrite(self, df: DataFrame, *, laid_out: bool = False) -> None:
        base = self.current()
        self.commit(base, df, replacing=base.folders, laid_out=laid_out)

    def upsert(
        self,
        base: Version,
        updates_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
        *,
        laid_out: bool = False,
    ) -> None:
        """Rewrite the affected day partitions with ``merge(existing_df, updates_df)``."""
        if not self.day_column or not base.folders:
            merged_df = merge(self.read(base.folders), updates_df)
            self.commit(base, merged_df, base.folders, notes, laid_out=laid_out)
            return
        with cached(updates_df):
            affected_folders = base.folders_of(
                collect_day_partitions(updates_df, F.col(self.day_column))
            )
            self.commit(
                base,
                merge(self.read(affected_folders), updates_df),
                affected_folders,
                notes,
                laid_out=laid_out,
            )

    def unused_folders(self) -> list[str]:
        """Return paths not referenced by the current version, for a lifecycle policy to expire."""
        in_use = set(self.current().folders)
        all_folders = (
            folder for write in self.data.names() for folder in self._folders_in(write)
        )
        return [
            (self.data / folder).path for folder in all_folders if folder not in in_use
        ]

    def _write(self, df: DataFrame, laid_out: bool) -> list[str]:
        write = self._writes.new_name()
        path = (self.data / write).path
        with small_split_settings(df.sparkSession):
            if not self.day_column:
                write_parquet(df, path)
            elif laid_out:
                write_parquet(df, path, partition_by=[self.day_column])
            else:
                write_clustered(df, path, self.day_column)
        return self._folders_in(write)

    def _folders_in(self, write: str) -> list[str]:
        if not self.day_column:
            return [write]
        return [f"{write}/{day}" for day in (self.data / write).names()]


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
