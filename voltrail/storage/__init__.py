"""Storage layer: Parquet files, idempotent batch sinks, versioned tables and serving tables."""
