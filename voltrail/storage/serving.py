"""SQL serving tables for dashboards, loaded with idempotent batch writes."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.functions.times import utc_date
from voltrail.schema import READING_COLUMNS, READING_SCHEMA
from voltrail.sources.catalog import register_table
from voltrail.storage.batches import DailyBatchFolder

_MAX_ATTEMPTS = 3


class ServingTable(Protocol):
    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, so repeated calls store it only once."""

    def read(self) -> DataFrame:
        """Return all stored readings."""


class CatalogServingTable:
    """A Spark catalog table partitioned by event day. Requires no database server."""

    def __init__(
        self, spark: SparkSession, database: str, table: str, path: str
    ) -> None:
        self._spark = spark
        self._files = DailyBatchFolder(spark, path)
        self._files.location.make_folder()
        self._name = register_table(
            spark,
            database,
            table,
            path,
            schema=READING_SCHEMA,
            partitions={"event_day": "date"},
        )
        self._days = set(self._files.location.names())

    def append(self, readings: DataFrame, batch_id: int) -> None:
        self._files.append(
            readings.withColumn("event_day", utc_date("event_time")), batch_id
        )
        if new_partitions := self._files.last_partitions() - self._days:
            self._spark.catalog.recoverPartitions(self._name)
            self._days |= new_partitions
        self._spark.catalog.refreshTable(self._name)

    def read(self) -> DataFrame:
        return self._spark.table(self._name).select(*READING_COLUMNS)


class JdbcServingTable:
    """A JDBC table in a database reachable from all executors. Alerts are stored as JSON text.

    The table is created if missing and must be written by a single stream. In production, add an
    index on ``batch_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self._spark = spark
        self._url = url
        self._table = table
        self._properties = dict(properties or {})
        self._connections = max_connections
        self._exists = False

    def append(self, readings: DataFrame, batch_id: int) -> None:
        batch_df = readings.withColumns(
            {"alerts": F.to_json("alerts"), "batch_id": F.lit(batch_id).cast("bigint")}
        )
        expected_count = readings.count()
        batch_clause = "FROM {table} WHERE {batch_id} = " + str(batch_id)
        if not self._exists:
            self._write(batch_df.limit(0))
        # Tasks commit independently, so an earlier run or a retried task may have left rows behind.
        for attempts_left in range(_MAX_ATTEMPTS, -1, -1):
            (stored_count,) = self._execute(f"SELECT count(*) {batch_clause}")
            if stored_count == expected_count:
                return
            if stored_count:
                self._execute(f"DELETE {batch_clause}")
            if attempts_left:
                self._write(batch_df)
        raise RuntimeError(
            f"batch {batch_id} could not be stored exactly once in {self._table}"
        )

    def read(self) -> DataFrame:
        min_id, max_id = self._execute(
            "SELECT min({batch_id}), max({batch_id}) FROM {table}"
        )
        stored_df = self._spark.read.jdbc(
            self._url,
            self._table,
            column="batch_id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self._connections,
            properties=self._properties,
        )
        alerts = F.from_json("alerts", "array<string>")
        return stored_df.withColumn("alerts", alerts).select(*READING_COLUMNS)

    def _write(self, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self._connections)
        writer.jdbc(self._url, self._table, "append", self._properties)
        self._exists = True

    def _execute(self, template: str) -> list[int]:
        """Execute a SQL template and return its first row, or ``[]`` if there is no result set.

        ``{table}`` expands to the table name and ``{batch_id}`` to the quoted column name.
        """
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            statement = connection.createStatement()
            sql = template.format(table=self._table, batch_id=f"{quote}batch_id{quote}")
            if not statement.execute(sql):
                return []
            result = statement.getResultSet()
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]
