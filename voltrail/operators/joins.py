"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20
SALTS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join a batch or streaming DataFrame to a static lookup table on a low-cardinality key.

    The lookup table is broadcast if its estimated size is at most ``max_broadcast_bytes``. Otherwise
    the join is salted, because shuffling on so few keys would leave most of the cluster idle.
    """
    lookup_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup), join_key)
    salted = df.withColumn("salt", F.pmod(F.hash("*"), F.lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [join_key, "salt"]).drop("salt")


def join_summary(
    df: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its own per-key aggregate, allowing Spark to split skewed partitions.

    Skew join optimization applies only if both sides come directly from a shuffle, and Spark does
    not shuffle an aggregate that is already partitioned by the join key. Passing the key through a
    generator hides that partitioning, at the cost of shuffling one row per key.
    """
    return df.join(
        summary.withColumn(join_key, F.explode(F.array(join_key))), join_key, how
    )
