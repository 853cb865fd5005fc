"""Reproducible random draws as pure functions of (seed, stream, row id, axis).

Spark's rand()/randn() depend on how rows fall into partitions, so a rerun on
a different cluster layout would give different numbers. Hashing the row's
identity instead makes every draw independent of partitioning and of
recomputation after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, stream: str, row_id: Column, axis: int | Column = 0) -> Column:
    """A draw in the open interval (0, 1) from the top 53 bits of a 64-bit hash."""
    axis_col = axis if isinstance(axis, Column) else F.lit(axis)
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(stream), row_id.cast("long"), axis_col.cast("long"))
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def gaussian(seed: int, stream: str, row_id: Column, axis: int = 0) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniform draws."""
    u1 = uniform(seed, stream + ":r", row_id, axis)
    u2 = uniform(seed, stream + ":t", row_id, axis)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
