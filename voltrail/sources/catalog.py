"""Catalog registration of external tables and views."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from voltrail.operators.relational import quoted
from voltrail.session import scoped_settings
from voltrail.storage.folders import Location, scratch_folder

# Without this, Spark drops the declared schema and partitions of a streaming sink directory.
# Queries on the table still respect the sink's commit log.
_IGNORE_SINK_METADATA_SETTINGS = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}

_VIEW_COMMENT = "registration of current files"


def qualified_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    *,
    file_format: str = "parquet",
    schema: str | None = None,
    partitions: Mapping[str, str] | None = None,
) -> str:
    """Register the files at ``path`` as an external table and return its qualified name.

    If ``schema`` is omitted, the schemas of all files are merged, so re-registering picks up new
    columns. ``partitions`` maps partition columns to types. If omitted, the columns are discovered
    and typed as strings to preserve values like ``01``. An existing registration with a different
    definition is replaced without modifying any files. Managed tables are never replaced.
    """
    name = qualified_name(database, table)
    folder = Location(spark, path)
    if partitions is None:
        partitions = dict.fromkeys(folder.partition_levels(), "string")
    if schema is None:
        df = spark.read.load(path, format=file_format, mergeSchema=True)
        schema = df.drop(*partitions).schema.toNullable().toDDL()
    columns_ddl = ", ".join(
        [schema, *(f"{quoted(column)} {dtype}" for column, dtype in partitions.items())]
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partitions))})" if partitions else ""
    )
    location = literal(folder.uri())

    _create_database(spark, database)
    _create_table(
        spark,
        name,
        f"({columns_ddl}) USING {quoted(file_format)} {partition_clause} LOCATION {location}",
    )
    if partitions:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name


def register_view(spark: SparkSession, database: str, view: str, query: str) -> str:
    """Create a view, replacing any existing registration, and return its qualified name."""
    name = qualified_name(database, view)
    _create_database(spark, database)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description != _VIEW_COMMENT
    ):
        _drop_registration(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {literal(_VIEW_COMMENT)} AS {query}"
    )
    return name


def refresh_table(spark: SparkSession, name: str) -> None:
    """Refresh a partitioned table to pick up new partitions and new files in existing ones."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _create_database(spark: SparkSession, database: str) -> None:
    if not spark.catalog.databaseExists(quoted(database)):
        # A database needs a location even if all tables are external, and the warehouse may be local.
        location = literal(Location(spark, scratch_folder(spark, "database")).uri())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )


def _create_table(spark: SparkSession, name: str, definition: str) -> None:
    fingerprint = f"registration {hashlib.sha256(definition.encode()).hexdigest()}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description == fingerprint:
            return
        _drop_registration(spark, name)
    with scoped_settings(spark, _IGNORE_SINK_METADATA_SETTINGS):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {definition} COMMENT {literal(fingerprint)}"
        )


def _drop_registration(spark: SparkSession, name: str) -> None:
    existing = spark.catalog.getTable(name)
    if existing.tableType != "EXTERNAL" and existing.description != _VIEW_COMMENT:
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql(f"DROP {'VIEW' if existing.tableType == 'VIEW' else 'TABLE'} {name}")


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
