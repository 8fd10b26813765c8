"""Approximate aggregations and statistical models."""
