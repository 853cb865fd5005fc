"""Cluster assignment CSV files (centroid, lon, lat) with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.schemas import ASSIGNMENT


def write_assignments(assignments: DataFrame, path: str) -> None:
    """Write (centroid, lon, lat) as CSV with header ``centroid,lon,lat``.

    Replaces the target. Doubles are written in Java's round-trip form, NaN as
    'NaN', null as an empty field, so reading back gives the same values.
    """
    (assignments.select("centroid", "lon", "lat").write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("nanValue", "NaN")
     .csv(path))


def scan_assignments(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read assignment CSV files, skipping the first line of each, by position."""
    return (spark.read.schema(ASSIGNMENT).option("header", True)
            .option("enforceSchema", True).option("mode", "FAILFAST")
            .option("nullValue", "").option("nanValue", "NaN")
            .csv(path))
