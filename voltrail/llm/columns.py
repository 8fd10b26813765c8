"""Helpers for operators that add columns to an input DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 1_000_000


def pack_row(table: DataFrame, *excluded_cols: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with temporary columns."""
    names = table.drop(*excluded_cols).columns
    return F.struct(*("`{}`".format(name.replace("`", "``")) for name in names)).alias(
        "row"
    )


def eval_once(value: Column, name: str) -> Column:
    """Return a column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that use it,
    re-evaluating it for every reference and array element. Generators are never inlined.
    """
    return F.explode(F.array(value)).alias(name)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Unlike ``eval_once``, this adds no column."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``. Small id sets are broadcast to avoid a shuffle."""
    ids = ids.select("doc_id")
    should_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(
        F.broadcast(ids) if should_broadcast else ids, "doc_id", "left_semi"
    )
