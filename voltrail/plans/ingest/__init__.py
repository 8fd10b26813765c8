"""Data ingestion: message streams, file imports and publishing."""
