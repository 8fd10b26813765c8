"""Aggregates with mergeable partial results, so a group can be split across tasks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate.

    ``aggregate`` reduces input values or partial results. ``combine`` merges two partial results,
    ignoring nulls.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def of_values(self, condition: Column | None = None) -> Column:
        """Aggregate the input values, restricted to rows matching ``condition`` if given."""
        value = F.col(self.value) if isinstance(self.value, str) else self.value
        return self.aggregate(value if condition is None else F.when(condition, value))


def total(value: Column | str) -> Fold:
    return Fold(value, F.sum, lambda left, right: F.coalesce(left + right, left, right))


def min_fold(value: Column | str) -> Fold:
    return Fold(value, F.min, F.least)


def highest(value: Column | str) -> Fold:
    return Fold(value, F.max, F.greatest)
