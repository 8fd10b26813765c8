"""Data sources: files, topics, the history table and the catalog."""
