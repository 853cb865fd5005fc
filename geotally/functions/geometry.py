"""Planar geometry on raw coordinates (degrees are treated as plane units)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """sqrt(dx*dx + dy*dy); null if any input is null, NaN if one is NaN.

    Written out rather than with hypot so that it rounds exactly like the
    vectorised nearest-centroid kernel.
    """
    dx = x2 - x1
    dy = y2 - y1
    return F.sqrt(dx * dx + dy * dy)


def is_finite(c: Column) -> Column:
    """True when c is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
