"""A distributed, reproducible generator of 2-D Gaussian clusters.

Point i (from 0) belongs to hidden mean ``i mod k`` and is that mean plus
Gaussian noise with standard deviation ``stddev * range``; means and starting
centres are uniform on [-range/2, range/2) per axis and are independent draws
(separate hash streams). Every value is a pure function of (seed, stream, row
id, axis), so the output does not depend on partitioning and no table is
broadcast: a point computes its own mean from its cluster number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.random import gaussian, uniform

# Generator defaults: seed, relative standard deviation, value range.
DEFAULT_SEED = 4650285087650871364
DEFAULT_STDDEV = 0.08
DEFAULT_RANGE = 100.0


def _uniform_coord(seed: int, stream: str, row_id, axis: int, value_range: float):
    return (uniform(seed, stream, row_id, axis) - F.lit(0.5)) * F.lit(value_range)


def generate_centers(spark: SparkSession, k: int, value_range: float = DEFAULT_RANGE,
                     seed: int = DEFAULT_SEED, num_partitions: int | None = None) -> DataFrame:
    """k starting centres (id 1..k, x, y) uniform on [-range/2, range/2)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ids = spark.range(1, k + 1, numPartitions=num_partitions).select(F.col("id"))
    return ids.select(
        "id",
        _uniform_coord(seed, "centers", F.col("id"), 0, value_range).alias("x"),
        _uniform_coord(seed, "centers", F.col("id"), 1, value_range).alias("y"),
    )


def generate_points(spark: SparkSession, n: int, k: int, stddev: float = DEFAULT_STDDEV,
                    value_range: float = DEFAULT_RANGE, seed: int = DEFAULT_SEED,
                    num_partitions: int | None = None) -> DataFrame:
    """n points (x, y) around k hidden means; consecutive rows cycle through the means."""
    if k < 1 or n < 0:
        raise ValueError("need k >= 1 and n >= 0")
    sigma = stddev * value_range
    rows = spark.range(0, n, numPartitions=num_partitions)
    cluster = F.col("id") % F.lit(k)
    return rows.select(
        (_uniform_coord(seed, "means", cluster, 0, value_range)
         + gaussian(seed, "noise", F.col("id"), 0) * F.lit(sigma)).alias("x"),
        (_uniform_coord(seed, "means", cluster, 1, value_range)
         + gaussian(seed, "noise", F.col("id"), 1) * F.lit(sigma)).alias("y"),
    )
