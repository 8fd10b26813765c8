"""Stateful streaming queries over readings."""
