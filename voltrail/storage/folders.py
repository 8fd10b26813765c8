"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="voltrail_"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{unique_name(purpose)}"


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def sibling(self, purpose: str) -> Location:
        """Return a unique hidden location in the same parent directory."""
        parent_dir, _, name = self.uri().rpartition("/")
        return Location(self.spark, f"{parent_dir}/{unique_name(f'_{name}_{purpose}')}")

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolved
        return fs.makeQualified(path).toString()

    def real_uri(self) -> str:
        """Return the URI with mount points and symlinks resolved. The path must exist."""
        fs, path = self._resolved
        return fs.resolvePath(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        return not any(self._visible_names())

    def partition_levels(self) -> list[str]:
        """Infer the partition columns from the nested ``key=value`` directories."""
        name = next(self._visible_names(), "")
        key, separator, _ = name.partition("=")
        return [key, *(self / name).partition_levels()] if separator else []

    def make_folder(self) -> None:
        fs, path = self._resolved
        fs.mkdirs(path)

    def publish_as(self, target: Location) -> None:
        """Move this path to ``target`` with a single rename. Fail if ``target`` exists."""
        fs, path = self._resolved
        _, target_path = target._resolved
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self._resolved
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        _, path = self._resolved
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(
            path, self.spark._jsc.hadoopConfiguration()
        )
        reader = parquet.ParquetFileReader.open(file)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fail if it already exists."""
        temp_file = self.sibling("draft")
        fs, path = temp_file._resolved
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self)

    def _visible_names(self) -> Iterator[str]:
        fs, path = self._resolved
        entries = fs.listStatus(path) if fs.exists(path) else ()
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith((".", "_")))

    @cached_property
    def _resolved(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TempFolderManager:
    """Allocates unique directory names and cleans up only the directories it allocated."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self._parent, self._prefix = parent, prefix
        self._made: set[str] = set()

    def new_name(self) -> str:
        name = unique_name(self._prefix)
        self._made.add(name)
        return name

    def remove_except(self, in_use: set[str]) -> None:
        for name in self._made - in_use:
            fs, path = (self._parent / name)._resolved
            fs.delete(path, True)
        self._made &= in_use
