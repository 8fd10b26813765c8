"""Four-point rainflow counting over one segment of a battery's charge curve."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Charge is in tenths of a percent. Cycle depths are binned into 10% bands: 0, 10, ... 100.
BAND_WIDTH_TENTHS = 100
NUM_BANDS = 11


def extract_full_cycles(points: list[int]) -> tuple[list[int], list[int]]:
    """Return the depths of a segment's full cycles and its residual turning points."""
    depths: list[int] = []
    residual: list[int] = []
    for point in points:
        if (
            len(residual) >= 2
            and (point - residual[-1]) * (residual[-1] - residual[-2]) >= 0
        ):
            residual[-1] = point
        elif not residual or point != residual[-1]:
            residual.append(point)
        while len(residual) >= 4:
            depth = abs(residual[-3] - residual[-2])
            if depth > abs(residual[-4] - residual[-3]) or depth > abs(
                residual[-2] - residual[-1]
            ):
                break
            depths.append(depth)
            del residual[-3:-1]
    return depths, residual


def reduce_stretches(points: pd.Series, tallies: pd.Series) -> pd.DataFrame:
    """Extract each segment's full cycles and add them to the merged histogram of its subsegments.

    Each histogram in ``tallies`` holds the cycle count per band, followed by the sum of cycle
    depths per band.
    """
    results = []
    for segment, partial_histograms in zip(points, tallies):
        depths, residual = extract_full_cycles(segment.tolist())
        histogram = (
            np.reshape(partial_histograms, (-1, 2 * NUM_BANDS))
            .sum(axis=0, dtype=np.int64)
            .tolist()
        )
        for depth in depths:
            histogram[depth // BAND_WIDTH_TENTHS] += 1
            histogram[NUM_BANDS + depth // BAND_WIDTH_TENTHS] += depth
        results.append((residual, histogram))
    return pd.DataFrame(results, columns=["points", "tally"])
