"""Helpers for reading and writing Parquet files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltrail.session import SPLIT_BYTES, parquet_settings, scoped_settings
from voltrail.storage.folders import Location, scratch_folder

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Let AQE coalesce cached plans. Otherwise even a tiny DataFrame keeps all its shuffle partitions.
_COALESCE_CACHED_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# The default of spark.shuffle.sort.bypassMergeThreshold. Up to this many partitions, tasks stream
# rows to shuffle files; above it, they buffer all their rows first (at least a full row group).
# Hash collisions between days are rare, and empty partitions do not launch tasks.
_CLUSTER_SLOTS = 200

# A few rows with bad timestamps can give a task enough distinct days to trigger a sort, so its input
# must fit in memory even without an explicit sort order. This size is about 1.4 million readings.
_CLUSTERING_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
}

# A task keeps one writer open per output partition, and falls back to sorting above this limit.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Sorting buffers all of a task's rows, so use smaller partitions. This also affects upstream joins.
_SORTED_WRITE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}

# Footer reads are I/O-bound, so run them concurrently.
_PARALLEL_FOOTER_READS = 8


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet directory. By default, fail if it already exists."""
    # Limit the row group size: readers cannot split one, and writers buffer one per open file.
    writer = (
        rows.write.option("parquet.block.size", SPLIT_BYTES)
        if partition_by
        else rows.write
    )
    with parquet_settings(rows.sparkSession):
        writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def write_unsorted(rows: DataFrame, path: str, level: str) -> None:
    """Write a new directory partitioned by low-cardinality ``level``, with no shuffle or sort."""
    with scoped_settings(rows.sparkSession, _UNSORTED_WRITE_SETTINGS):
        write_parquet(rows, path, partition_by=[level])


def write_clustered(
    rows: DataFrame, path: str, level: str, order: Sequence[str] = ()
) -> None:
    """Write a new directory partitioned by ``level``, rebalancing to avoid small files.

    Without rebalancing, every task would write a file per partition value. With it, the file count
    depends only on the data: small partitions get one file and large ones are split across tasks.
    If ``order`` is empty, rows are streamed through the shuffle to their files, although a task
    that sees many partition values still sorts its size-bounded input.
    """
    rebalanced_df = rows.hint("rebalance", _CLUSTER_SLOTS, level)
    if order:
        rebalanced_df = rebalanced_df.sortWithinPartitions(level, *order)
    with scoped_settings(
        rows.sparkSession,
        _CLUSTERING_SETTINGS
        | (_SORTED_WRITE_SETTINGS if order else _UNSORTED_WRITE_SETTINGS),
    ):
        write_parquet(rebalanced_df, path, partition_by=[level])


def replace_parquet(rows: DataFrame, path: str) -> None:
    """Write Parquet to a staging directory, then swap it in for any existing data at ``path``.

    Spark's overwrite mode deletes first, so a failed run would lose the data. Here the write
    finishes before the swap, and the previous directory is kept as a hidden sibling.
    """
    target = Location(rows.sparkSession, path)
    staging_dir = target.sibling("draft")
    write_parquet(rows, staging_dir.path)
    if target.exists():
        target.publish_as(target.sibling("previous"))
    staging_dir.publish_as(target)


def read_folders(root: Location, folders: Sequence[Location], schema: str) -> DataFrame:
    """Read only the columns in ``schema`` from zero or more directories of a partitioned table."""
    read_schema = StructType.fromDDL(schema)
    if not folders:
        return root.spark.createDataFrame([], read_schema).limit(0)
    reader = root.spark.read.schema(read_schema).option("basePath", root.path)
    return reader.parquet(*(folder.path for folder in folders)).select(
        read_schema.names
    )


def collect_day_partitions(
    rows: DataFrame, day: Column, *aggregates: Column
) -> dict[str, Row]:
    """Collect one row per distinct ``day``, with any ``aggregates``, keyed by partition name.

    The result is safe to collect because it is bounded by the number of calendar days.
    """
    partition_name = F.coalesce(
        F.col("day").cast("string"), F.lit(NULL_PARTITION)
    ).alias("name")
    daily_df = (
        rows.withColumn("day", day)
        .groupBy("day")
        .agg(partition_name, *aggregates)
        .drop("day")
    )
    return {row.name: row for row in daily_df.collect()}


def count_rows_per_partition(stored: DataFrame) -> Counter[str]:
    """Count rows per partition in the input files of ``stored``, reading only Parquet footers."""
    files = [Location(stored.sparkSession, unquote(uri)) for uri in stored.inputFiles()]
    row_counts: Counter[str] = Counter()
    with ThreadPoolExecutor(_PARALLEL_FOOTER_READS) as pool:
        for file, row_count in zip(files, pool.map(Location.parquet_rows, files)):
            partition_dir = file.path.rpartition("/")[0]
            row_counts[partition_dir.rpartition("=")[2]] += row_count
    return row_counts


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the result survives executor loss.

    This truncates the lineage and gives the planner an accurate size for choosing join strategies.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, *, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed.

    With ``on_disk``, tasks stream rows to executor disk instead of buffering them in memory.
    """
    with scoped_settings(rows.sparkSession, _COALESCE_CACHED_SETTINGS):
        rows.persist(
            StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
        )
    try:
        yield rows
    finally:
        rows.unpersist()
