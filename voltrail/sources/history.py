"""The history table: readings in Parquet, partitioned by event time as ``year=/month=/day=``."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.times import (
    to_utc,
    timestamp_literal,
    partition_columns_for_grain,
)
from voltrail.operators.relational import with_time_parts
from voltrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from voltrail.storage.files import read_folders, write_parquet
from voltrail.storage.folders import Location

DAY_PARTITION_COLUMNS = partition_columns_for_grain("day")
DAY_PARTITION_TYPES = dict.fromkeys(DAY_PARTITION_COLUMNS, "string")


def with_partition_columns(schema: str, grain: str = "day") -> str:
    """Append partition columns to a DDL schema, typed as strings to preserve zero padding."""
    return ", ".join(
        [schema, *(f"{column} string" for column in partition_columns_for_grain(grain))]
    )


def validate_history(readings: DataFrame) -> DataFrame:
    """Validate and select the history columns. IDs are required to tell revisions from originals.

    A missing column raises ``ValueError`` immediately, while a null ID fails the job that reads it.
    """
    if missing := [name for name in HISTORY_COLUMNS if name not in readings.columns]:
        raise ValueError(
            f"the readings lack {', '.join(missing)}; land-history writes all columns"
        )
    validated_id = F.coalesce(
        "reading_id", F.raise_error("a reading has no reading_id")
    )
    return readings.withColumn("reading_id", validated_id).select(*HISTORY_COLUMNS)


def append_history(readings: DataFrame, path: str) -> None:
    """Append readings to the history table. Rows with no event time go to the null partition."""
    output_df = with_time_parts(readings, grain="day")
    write_parquet(output_df, path, mode="append", partition_by=DAY_PARTITION_COLUMNS)


def scan_history(
    spark: SparkSession,
    path: str,
    start: datetime,
    end: datetime,
    schema: str = HISTORY_SCHEMA,
) -> DataFrame:
    """Return readings with an event time in ``[start, end)``, pruning all other day partitions."""
    first_day = to_utc(start).date()
    last_day = (to_utc(end) - timedelta(microseconds=1)).date()
    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(path)
    partition_date = F.concat_ws("-", *DAY_PARTITION_COLUMNS)
    event_time = F.col("event_time")
    return (
        read_folders(
            root,
            _list_month_folders(root, first_day, last_day),
            with_partition_columns(schema),
        )
        .filter(partition_date.between(first_day.isoformat(), last_day.isoformat()))
        .filter(
            (event_time >= timestamp_literal(start))
            & (event_time < timestamp_literal(end))
        )
        .drop(*DAY_PARTITION_COLUMNS)
    )


def _list_month_folders(
    root: Location, first_day: date, last_day: date
) -> list[Location]:
    """List only the month partitions in range, since Spark lists all input files before pruning."""
    first_month = (first_day.year, first_day.month)
    last_month = (last_day.year, last_day.month)
    return [
        month_folder
        for year, year_folder in _list_numeric_partitions(root)
        if first_day.year <= year <= last_day.year
        for month, month_folder in _list_numeric_partitions(year_folder)
        if first_month <= (year, month) <= last_month
    ]


def _list_numeric_partitions(folder: Location) -> list[tuple[int, Location]]:
    partition_values = {name: name.partition("=")[2] for name in folder.names()}
    return [
        (int(value), folder / name)
        for name, value in partition_values.items()
        if value.isdigit()
    ]
