"""Table loaders for a data directory containing one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltrail.schema import HISTORY_SCHEMA, MESSAGE_SCHEMA

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "readings": HISTORY_SCHEMA,
    "telemetry_messages": MESSAGE_SCHEMA,
    "commissioning_messages": MESSAGE_SCHEMA,
    "history_dumps": "dump_id bigint, exported_at timestamp, dump_text string",
    "quoted_lines": _LINES_SCHEMA,
    "inspection_lines": _LINES_SCHEMA,
    "alert_rules": (
        "rule_id bigint, alert_name string, measure_name string, direction string, threshold double"
    ),
    "sql_requests": "request_id bigint, query_text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "readings")


def load_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table and repartition it if needed for CPU-intensive work such as JSON parsing."""
    return repartition_if_needed(load_table(spark, data_dir, name))


def repartition_if_needed(
    df: DataFrame, judged_by: DataFrame | None = None
) -> DataFrame:
    """Repartition to the default parallelism if the input would use fewer than half of the cores.

    Text is highly compressible, so one split can take minutes to parse. Large inputs have enough
    partitions and are not shuffled. For a stream, pass a batch read of its files as ``judged_by``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if judged_by is None else judged_by).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_partitions * 2 < parallelism else df
