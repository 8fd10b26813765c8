"""Structured Streaming jobs. Each function starts a query and returns it."""
