"""Air-quality index expressions that map each pollutant's concentration onto a common scale."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import greatest, when

Breakpoints = Mapping[str, Sequence[tuple[float, float]]]

# (hourly concentration in µg/m³, index value) pairs for each pollutant.
DEFAULT_BREAKPOINTS: Breakpoints = {
    "P1": ((0, 0), (25, 25), (50, 50), (90, 75), (180, 100)),
    "P2": ((0, 0), (15, 25), (30, 50), (55, 75), (110, 100)),
}

# Sub-indices that differ by less than this are treated as equal.
TIE_TOLERANCE = 1e-9


def sub_index(concentration: Column, points: Sequence[tuple[float, float]]) -> Column:
    """Interpolate linearly between breakpoints, clamping to the first and last index values outside their range."""
    if len(points) < 2 or any(b[0] <= a[0] or b[1] < a[1] for a, b in pairwise(points)):
        raise ValueError(
            f"Breakpoints must be at least two rising (concentration, index) pairs: {points}"
        )
    index = when(concentration <= points[0][0], float(points[0][1]))
    for (low, low_index), (high, high_index) in pairwise(points):
        interpolated = (concentration - low) * (high_index - low_index) / (
            high - low
        ) + low_index
        index = index.when(concentration <= high, interpolated)
    return index.when(concentration > points[-1][0], float(points[-1][1]))


def air_index(
    p1_mean: Column, p2_mean: Column, breakpoints: Breakpoints = DEFAULT_BREAKPOINTS
) -> dict[str, Column]:
    """Return the ``air_index`` (highest non-null sub-index) and ``dominant_type`` columns. Ties resolve to P1."""
    p1_index = sub_index(p1_mean, breakpoints["P1"])
    p2_index = sub_index(p2_mean, breakpoints["P2"])
    return {
        "air_index": greatest(p1_index, p2_index),
        "dominant_type": when(
            p1_index.isNull() | (p2_index - p1_index >= TIE_TOLERANCE), "P2"
        ).otherwise("P1"),
    }
