"""Data quality checks and ingestion audits."""
