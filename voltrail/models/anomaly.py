"""Multivariate anomaly detection: flag unusual combinations even when each measure is in range."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.measures import finite_or_null, has_status, is_nominal
from voltrail.schema import MEASURES, OPERATIONAL

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class NormalBehaviour:
    """Measure means and the whitening matrix that decorrelates and standardises centred values."""

    means: np.ndarray
    whitening: np.ndarray

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance, or null unless all measures are finite."""
        centred = [
            finite_or_null(name) - mean
            for name, mean in zip(MEASURES, self.means.tolist())
        ]
        components = (
            sum(value * weight for value, weight in zip(centred, weights) if weight)
            for weights in self.whitening.tolist()
        )
        return F.nanvl(
            sum(component * component for component in components), F.lit(math.inf)
        )


def fit_normal_behaviour(readings: DataFrame) -> NormalBehaviour | None:
    """Fit on operational readings in nominal range. Return None for empty or degenerate data."""
    healthy = readings.filter(has_status(OPERATIONAL) & is_nominal(*MEASURES))
    # Shift by one reading so sums of products are numerically stable, and 0 for a constant measure.
    origin = healthy.select(*MEASURES).first()
    if origin is None:
        return None
    offsets = [F.col(name) - origin[name] for name in MEASURES]
    products = [a * b for a, b in combinations_with_replacement(offsets, 2)]
    count, offset_sums, product_sums = (
        healthy.select("reading_id", *MEASURES)
        .dropDuplicates(["reading_id"])
        .agg(
            F.count("*"), F.array(*map(F.sum, offsets)), F.array(*map(F.sum, products))
        )
        .first()
    )
    mean_offset = np.array(offset_sums) / count
    moments = np.zeros((len(MEASURES), len(MEASURES)))
    rows, columns = np.triu_indices_from(moments)
    moments[rows, columns] = moments[columns, rows] = np.array(product_sums) / count
    whitening = _whitening_matrix(moments - np.outer(mean_offset, mean_offset))
    return (
        None
        if whitening is None
        else NormalBehaviour(np.array(origin) + mean_offset, whitening)
    )


def score_anomalies(
    readings: DataFrame,
    model: NormalBehaviour | None,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score each distinct reading by squared Mahalanobis distance and flag the anomalies."""
    score = model.squared_distance() if model else F.lit(None).cast("double")
    scored = readings.select(
        "reading_id", "device_id", "event_time", score.alias("score")
    )
    return scored.distinct().withColumn("anomalous", F.col("score") > threshold)


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    if np.diag(covariance).min() <= 0:
        return None
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation).min() < _SINGULARITY_TOLERANCE:
        return None
    return np.tril(np.linalg.inv(np.linalg.cholesky(correlation))) / stddevs
