"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.llm.workspace import Workspace
from voltrail.operators.joins import join_summary


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges ``(node, other)``, map each node to the minimum node in its component.

    The minimum node itself has no output row. Each step is a per-node min aggregation and a join
    against one row per node, so a high-degree node's edges are never collected in a single task.
    """
    oriented_edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = workspace.store(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("hangs"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("n") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return join_summary(edges, min_neighbours, "other", "left").select(
        "node", F.coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = join_summary(edges, _min_neighbours(edges), "node")
    return joined.select(
        new_source.alias("node"), F.col("least").alias("other")
    ).distinct()
