"""Sigma clipping of one sensor's histogram."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

BAND_SCHEMA = (
    "value_count bigint, kept_count bigint, rounds int, "
    "band_low double, band_mean double, band_high double"
)

# Scale down very large values to avoid overflow when squaring. A power of two keeps this exact.
HUGE, SCALE_OF_HUGE = 2.0**400, 2.0**-600


@dataclass(frozen=True)
class SigmaClipper:
    """Remove outliers by iterative sigma clipping.

    Each pass drops values whose distance from the current mean exceeds ``deviations`` standard
    deviations plus the absolute tolerance ``slack``.
    """

    deviations: float = 3.0
    slack: float = 1e-6
    max_passes: int = 10

    def band(self, values: np.ndarray, counts: np.ndarray) -> dict[str, float]:
        """Compute the ``BAND_SCHEMA`` statistics from distinct values and their counts."""
        value_count, num_passes = counts.sum(), 0
        while num_passes < self.max_passes:
            scale = _get_scale_factor(values)
            distances = np.abs(
                values * scale - np.average(values * scale, weights=counts)
            )
            stddev = np.sqrt(np.average(distances**2, weights=counts))
            is_outlier = distances > stddev * self.deviations + self.slack * scale
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            num_passes = num_passes + 1
        scale = _get_scale_factor(values)
        return {
            "value_count": value_count,
            "kept_count": counts.sum(),
            "rounds": num_passes,
            "band_low": values.min(),
            "band_mean": np.average(values * scale, weights=counts) / scale,
            "band_high": values.max(),
        }

    def bands(self, values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(self.band, values, counts))


def _get_scale_factor(values: np.ndarray) -> float:
    return SCALE_OF_HUGE if np.abs(values).max() > HUGE else 1.0
