"""Exact medians and percentiles of groups that are too large for one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

RankFn = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFn:
    """Return the nearest-rank function ``ceiling(percent * n / 100)``, using integer arithmetic."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: float,
    ranks: Mapping[str, RankFn],
) -> DataFrame:
    """Return the values at the given 1-based ascending ranks per key, ignoring null keys and values.

    Each rank is a function of the group's value count. A histogram with bins of ``bin_width``
    locates the bin containing that rank, and only the distinct values in that bin are sorted. The
    width affects how work is split between these two steps, but never the result.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("bin", F.floor(F.col(value_col) / bin_width))
        .filter(F.isnotnull("bin"))
    )
    group_window = Window.partitionBy(*keys)

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("copies").over(window) - F.col("copies")

    rank_conditions = {
        name: (rank_fn(F.col("group_size")) - F.col("before")).between(
            1, F.col("copies")
        )
        for name, rank_fn in ranks.items()
    }
    target_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("before", count_preceding(group_window.orderBy("bin")))
        .withColumn("group_size", F.sum("copies").over(group_window))
        .filter(reduce(operator.or_, rank_conditions.values()))
        .drop("copies")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    return (
        value_counts.join(target_bins, [*keys, "bin"])
        .withColumn("before", F.col("before") + count_preceding(bin_window))
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(cond, F.col(value_col))).alias(name)
                for name, cond in rank_conditions.items()
            )
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: float, alias: str
) -> DataFrame:
    """Return the exact median per key, averaging the two middle values for even-sized groups."""
    ranks = {
        "lower": percentile_rank(50),
        "upper": lambda n: percentile_rank(50)(n + 1),
    }
    middle_values = values_at_ranks(df, keys, value_col, bin_width, ranks)
    return middle_values.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias(alias)
    )
