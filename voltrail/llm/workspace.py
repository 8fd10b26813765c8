"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from voltrail.session import scoped_settings
from voltrail.storage.folders import Location, TempFolderManager, scratch_folder

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


class Workspace:
    """Checkpoints each step of a job to Parquet, so executor loss recomputes at most one step."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = Location(spark, scratch_folder(spark, purpose))
        self._owned = TempFolderManager(self._folder, "step")
        self._tables: dict[str, DataFrame] = {}

    def new_folder(self) -> str:
        """Create an empty folder for tasks to write to directly and return its URI."""
        folder = self._folder / self._owned.new_name()
        folder.make_folder()
        return folder.real_uri()

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        name = self._owned.new_name()
        path = (self._folder / name).path
        with scoped_settings(self._spark, _STEP_SETTINGS):
            df.write.options(**_FILE_OPTIONS).parquet(path)
        self._tables[name] = self._spark.read.schema(df.schema).parquet(path)
        return self._tables[name]

    def finish(self, df: DataFrame) -> DataFrame:
        """Store the job's result and delete all other data created by this workspace."""
        result = self.store(df)
        self._owned.remove_except(
            {name for name, table in self._tables.items() if table is result}
        )
        return result


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path for use in a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
