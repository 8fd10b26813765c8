"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Spark's default INT96 timestamps have no statistics, so time filters cannot skip row groups.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Telemetry expands to about eight times its Parquet size during a sort or shuffle.
SPLIT_BYTES = 16 * 2**20

_SESSION_DEFAULTS = {
    **_PARQUET_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry is highly compressible, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Reuse generated code across micro-batches and stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs run unattended, so avoid debugging and UI overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with recommended defaults and optional overrides. Results do not depend on them."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings. Streams started in the block retain them after it exits."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parquet_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings used for all Parquet writes."""
    return scoped_settings(spark, _PARQUET_SETTINGS)


def small_split_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at ``SPLIT_BYTES``, or the session's limit if it is lower."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(configured_bytes, SPLIT_BYTES)
    return scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )
