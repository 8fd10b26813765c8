"""Run ad hoc SQL queries against the catalog and return the results as rows of strings."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from voltrail.operators.relational import quoted, stringify
from voltrail.schema import HISTORY_SCHEMA
from voltrail.sources.catalog import register_table
from voltrail.sources.versions import register_versioned_table
from voltrail.storage.files import write_parquet
from voltrail.storage.folders import Location
from voltrail.storage.versioned import VersionedTable

OK, PREVIEW, FAILED = "ok", "preview", "failed"
DEFAULT_DATABASE = "telemetry"
DEFAULT_TABLE = "readings"
PREVIEW_ROWS = 10

_LOG_SCHEMA = "request_id bigint, outcome string, row_count bigint, error string"
_REQUESTS_PER_PAGE = 1000
_NUM_SALT_BUCKETS = 32
_SQL_DIALECT_CONFIG = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.session.timeZone": "UTC",
}

# TRANSFORM and reflect() parse as queries but can run shell commands or arbitrary Java code.
_CODE_EXECUTION_NODES = (
    "plans.logical.ScriptTransformation",
    "expressions.CallMethodViaReflection",
)


class UnsafeStatementError(ValueError):
    """Raised when a query could have side effects."""


@dataclass(frozen=True)
class QueryResult:
    outcome: str
    row_count: int | None = None
    error: str | None = None


class SqlService:
    """Run read-only Spark SQL with double-quoted identifiers against a default database.

    The service uses an isolated session, so its dialect settings do not affect other jobs and
    callers can only access the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        table: str = DEFAULT_TABLE,
    ) -> None:
        self._session = spark.newSession()
        for key, value in (spark.conf.getAll | _SQL_DIALECT_CONFIG).items():
            if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
                self._session.conf.set(key, value)
        self._session.catalog.setCurrentDatabase(quoted(database))
        self._preview = f'SELECT * FROM "{database}"."{table}" LIMIT {PREVIEW_ROWS}'

    def refresh(self) -> None:
        """Refresh cached table metadata so that subsequent requests see newly added files."""
        for table in self._session.catalog.listTables():
            self._session.catalog.refreshTable(quoted(table.name))

    def define(
        self, view_name: str, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Register a temporary view that applies ``transform`` to a catalog table."""
        transform(self._session.table(quoted(table))).createOrReplaceTempView(
            quoted(view_name)
        )

    def query(self, query_text: str | None = None) -> DataFrame:
        """Return a query's result with all columns as strings, defaulting to a table preview."""
        return stringify(self.typed(query_text or self._preview))

    def typed(self, query_text: str) -> DataFrame:
        """Return a single query's typed result, rejecting any other statement before it runs."""
        # DESCRIBE QUERY accepts only a single query, and analyses it without executing it.
        self._session.sql(f"DESCRIBE QUERY\n{query_text}")
        result = self._session.sql(query_text)
        plan = result._jdf.queryExecution().analyzed().toJSON()
        if any(
            f'"class":"org.apache.spark.sql.catalyst.{node}"' in plan
            for node in _CODE_EXECUTION_NODES
        ):
            raise UnsafeStatementError("queries may not run scripts or Java methods")
        return result

    def answer(self, path: str, query_text: str | None = None) -> QueryResult:
        """Write a query's full result to a new directory and return its row count or error."""
        observation = Observation()
        try:
            cells = self.query(query_text).select(F.array("*").alias("cells"))
            cells.observe(observation, F.count("*").alias("rows")).write.parquet(path)
        except (PySparkException, UnsafeStatementError) as error:
            return QueryResult(FAILED, error=str(error).strip())
        except Py4JJavaError as error:
            return QueryResult(FAILED, error=error.java_exception.toString())
        return QueryResult(OK if query_text else PREVIEW, observation.get["rows"])

    def answer_all(
        self, requests: DataFrame, output_path: str, concurrency: int = 8
    ) -> None:
        """Run each (request_id, query_text), writing results and a log to a new directory."""

        @inheritable_thread_target(self._session)
        def execute_request(request: Row) -> dict[str, object]:
            request_id = request.request_id
            query_text = request.query_text
            result = self.answer(
                f"{output_path}/results/request_id={request_id}", query_text
            )
            return {"request_id": request_id, **asdict(result)}

        for subdir in ("results", "log"):
            (Location(self._session, output_path) / subdir).make_folder()
        pending_requests = requests.toLocalIterator()
        with ThreadPoolExecutor(concurrency) as pool:
            while page := list(islice(pending_requests, _REQUESTS_PER_PAGE)):
                log_entries = pa.Table.from_pylist(
                    list(pool.map(execute_request, page))
                )
                log = self._session.createDataFrame(log_entries, _LOG_SCHEMA).coalesce(
                    1
                )
                write_parquet(log, f"{output_path}/log", mode="append")


def create_history_service(spark: SparkSession, readings_path: str) -> SqlService:
    """Register plain or versioned readings as the default table and return a service for it."""
    if "write" in Location(spark, readings_path).partition_levels():
        raise ValueError(
            f"{readings_path} holds retired files too; name the table's own folder"
        )
    if versioned_table := VersionedTable.find(spark, readings_path):
        register_versioned_table(versioned_table, DEFAULT_DATABASE, DEFAULT_TABLE)
    else:
        register_table(
            spark, DEFAULT_DATABASE, DEFAULT_TABLE, readings_path, schema=HISTORY_SCHEMA
        )
    return SqlService(spark)


def read_request_log(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each request's outcome and row count, plus the ``error`` for failed requests."""
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{output_path}/log")


def read_query_results(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all result rows. A preview, empty result or failure gets one row with null ``cells``."""
    log = read_request_log(spark, output_path).drop("error")
    cells = spark.read.schema("cells array<string>, request_id bigint").parquet(
        f"{output_path}/results"
    )
    has_rows = (F.col("outcome") == OK) & (F.col("row_count") > 0)
    # One request may produce most rows, so salt the join to avoid skew if the log is not broadcast.
    replicated_log = log.filter(has_rows).withColumn(
        "salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    )
    salted_cells = cells.withColumn(
        "salt", F.pmod("_metadata.row_index", F.lit(_NUM_SALT_BUCKETS))
    )
    joined = replicated_log.join(salted_cells, ["request_id", "salt"]).drop("salt")
    return joined.unionByName(log.filter(~has_rows), allowMissingColumns=True)
