"""Maintenance, catalog registration and queries for the stored history."""
