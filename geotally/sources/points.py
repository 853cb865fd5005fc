"""Space-separated point ('x y') and centroid ('id x y') files, and in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.formatting import two_decimals
from geotally.schemas import CENTROID, POINT


def scan_points(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read 'x y' lines (no header) as doubles; a malformed line fails the read."""
    return (spark.read.schema(POINT).option("sep", " ").option("header", False)
            .option("mode", "FAILFAST").csv(path))


def scan_centroids(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read 'id x y' lines (no header); repeated ids stay separate rows."""
    return (spark.read.schema(CENTROID).option("sep", " ").option("header", False)
            .option("mode", "FAILFAST").csv(path))


def point_lines(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One text line 'x y' per point, each number with pattern '#0.00'."""
    return points.select(F.concat_ws(" ", two_decimals(F.col(x)), two_decimals(F.col(y))).alias("value"))


def centroid_lines(centroids: DataFrame) -> DataFrame:
    """One text line 'id x y' per centroid, coordinates with pattern '#0.00'."""
    return centroids.select(F.concat_ws(
        " ", F.col("id").cast("string"), two_decimals(F.col("x")), two_decimals(F.col("y"))).alias("value"))


def write_points(points: DataFrame, path: str) -> None:
    """Write points as 'x y' lines, two decimals, no header; replaces the target."""
    point_lines(points).write.mode("overwrite").text(path)


def write_centroids(centroids: DataFrame, path: str) -> None:
    """Write centroids as 'id x y' lines, two decimals, no header; replaces the target."""
    centroid_lines(centroids).write.mode("overwrite").text(path)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema=CENTROID) -> DataFrame:
    """Centroid (or point) rows held by the caller as a DataFrame.

    The fallback when no centroid file is given; meant for small, caller-held
    lists such as a handful of starting centres.
    """
    return spark.createDataFrame(list(rows), schema)
