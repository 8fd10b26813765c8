"""Ingestion, storage and analytics for battery-fleet telemetry on Apache Spark."""

__version__ = "0.1.0"
