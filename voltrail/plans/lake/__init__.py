"""End-to-end pipelines that ingest a topic or batch and query the resulting tables."""
