"""Cluster devices into peer groups by load, temperature and charge using k-means.

MLlib's k-means initialises randomly per partition and can leave clusters empty. Peer groups must be
deterministic, so this implementation uses farthest-first initialisation and reseeds empty clusters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voltrail.functions.measures import is_nominal
from voltrail.storage.files import materialize

PROFILE_FEATURES = {
    "mean_temperature": "temperature",
    "mean_current": "current_amps",
    "mean_charge": "state_of_charge",
}

Point = list[float]

# Round means so that floating-point summation order cannot make identical profiles differ.
_DECIMALS = 10
_MAX_ITERATIONS = 500


def cluster_devices(
    readings: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each device's profile, ``cluster_id`` and ``distance`` from its cluster centre.

    Profiles are standardised before clustering. The algorithm converges when the fraction of
    devices that would be reassigned is at most ``tolerance``. Clusters are numbered in order of
    their minimum ``device_id``.
    """
    means = (
        F.round(F.avg(measure), _DECIMALS).alias(name)
        for name, measure in PROFILE_FEATURES.items()
    )
    valid_readings = readings.filter(
        F.isnotnull("device_id") & is_nominal(*PROFILE_FEATURES.values())
    )
    profiles = materialize(
        valid_readings.groupBy("device_id").agg(*means), "device_profiles"
    )
    points = profiles.withColumn("point", _standardise(profiles))

    assignment_centres, clusters = _run_kmeans(points, num_clusters, tolerance)
    min_device_ids = sorted(cluster.first_device for cluster in clusters)
    cluster_ids = F.lit(
        [min_device_ids.index(cluster.first_device) for cluster in clusters]
    ).cast("array<int>")
    centres = [cluster.centre for cluster in clusters]
    return _with_centres(points, anchors=assignment_centres, centres=centres).select(
        *profiles.columns,
        F.get(cluster_ids, _nearest_centre_index("anchors")).alias("cluster_id"),
        F.sqrt(
            F.get(_squared_distances("centres"), _nearest_centre_index("anchors"))
        ).alias("distance"),
    )


def _standardise(profiles: DataFrame) -> Column:
    stats = profiles.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in PROFILE_FEATURES
        )
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(PROFILE_FEATURES, stats)
        )
    )


def _run_kmeans(
    points: DataFrame, num_clusters: int, tolerance: float
) -> tuple[list[Point], list[Row]]:
    """Return the centres used to assign points and the resulting clusters, in matching order."""
    centres = _add_farthest_centres(points, [], num_clusters)
    clusters = _aggregate_clusters(points, centres, centres)
    for _ in range(_MAX_ITERATIONS):
        new_centres = _add_farthest_centres(
            points, [cluster.centre for cluster in clusters], len(centres)
        )
        new_clusters = _aggregate_clusters(points, new_centres, centres)
        num_reassigned, num_points = (
            sum(cluster[name] for cluster in new_clusters) for name in ("moved", "size")
        )
        if len(clusters) == len(centres) and num_reassigned <= tolerance * num_points:
            return centres, clusters
        centres, clusters = new_centres, new_clusters
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def _aggregate_clusters(
    points: DataFrame, centres: Sequence[Point], previous_centres: Sequence[Point]
) -> list[Row]:
    """Return one summary row per non-empty cluster, including its count of reassigned points."""
    coordinates = (F.avg(F.get("point", axis)) for axis in range(len(PROFILE_FEATURES)))
    clusters = (
        _with_centres(points, centres=centres, earlier=previous_centres)
        .withColumns(
            {
                "cluster": _nearest_centre_index("centres"),
                "earlier_cluster": _nearest_centre_index("earlier"),
            }
        )
        .groupBy("cluster")
        .agg(
            F.array(*coordinates).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != F.col("earlier_cluster")).alias("moved"),
            F.min("device_id").alias("first_device"),
        )
    )
    return sorted(clusters.collect())


def _add_farthest_centres(
    points: DataFrame, centres: list[Point], wanted: int
) -> list[Point]:
    """Add centres farthest-first until there are ``wanted`` or no distinct points remain."""
    min_squared_distance = F.array_min(_squared_distances("centres")).alias("gap")
    while len(centres) < wanted:
        candidates = _with_centres(
            points, centres=centres or [[0.0] * len(PROFILE_FEATURES)]
        )
        farthest = (
            candidates.select("point", min_squared_distance)
            .orderBy(F.desc("gap"), "point")
            .first()
        )
        if farthest is None or (centres and not farthest.gap):
            break
        centres = [*centres, farthest.point]
    return centres


def _with_centres(points: DataFrame, **centres: Sequence[Point]) -> DataFrame:
    columns = {
        name: F.lit(list(values)).cast("array<array<double>>")
        for name, values in centres.items()
    }
    return points.withColumns(columns)


@cache
def _nearest_centre_index(centres: str) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@cache
def _squared_distances(centres: str) -> Column:
    """Return the squared distance from ``point`` to each centre in the given array column."""

    def squared_distance_to(centre: Column) -> Column:
        deltas = (
            F.get("point", axis) - F.get(centre, axis)
            for axis in range(len(PROFILE_FEATURES))
        )
        return sum(delta * delta for delta in deltas)

    return F.transform(centres, squared_distance_to)
