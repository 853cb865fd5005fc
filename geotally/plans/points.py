"""k-means over arbitrary 2-D points from given starting centroids.

Reads the ``points`` (x, y) and ``centers`` (id, x, y) tables, or the
space-separated point and centroid files the generator writes.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import kmeans as KM
from geotally.plans.clustering import kmeans_sql
from geotally.session import job_folder
from geotally.sources.points import scan_centroids, scan_points, write_centroids, write_points
from geotally.sources.synthetic import DEFAULT_SEED, generate_centers, generate_points
from geotally.sources.tables import read_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points").select(
        F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))


def _centers(spark: SparkSession, tables_dir: str, max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> KM.Centroids:
    return KM.within_budget(read_table(spark, tables_dir, "centers"), max_centroids)


def cluster_point_rows(points: DataFrame, centroids: DataFrame, iterations: int = 10,
                       stop_when_stable: bool = True) -> DataFrame:
    """Run the rounds from ``centroids`` and label every point: centroid, x, y."""
    seeds = KM.within_budget(centroids)
    pts = points.select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    result = KM.fit(pts, seeds, iterations, stop_when_stable=stop_when_stable)
    return KM.label(pts, result.centroids).select("centroid", "x", "y")


def cluster_point_files(spark: SparkSession, points_path: str, centroids_path: str,
                        iterations: int = 10) -> DataFrame:
    """k-means over 'x y' point files from 'id x y' centroid files."""
    return cluster_point_rows(scan_points(spark, points_path), scan_centroids(spark, centroids_path),
                              iterations)


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its nearest centre: x, y, centroid, distance."""
    labelled = KM.label(_points(spark, tables_dir), _centers(spark, tables_dir), with_distance=True)
    return labelled.select("x", "y", "centroid", "distance")


def centroid_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per centre after one assignment pass: id, sum_x, sum_y, n."""
    sums, _ = KM.round_sums(_points(spark, tables_dir), _centers(spark, tables_dir))
    return sums.select("id", "sum_x", "sum_y", "n")


def centroid_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means update from the centres: id, x, y."""
    sums, _ = KM.round_sums(_points(spark, tables_dir), _centers(spark, tables_dir))
    return sums.select("id", (F.col("sum_x") / F.col("n")).alias("x"), (F.col("sum_y") / F.col("n")).alias("y"))


def _error(sums: KM.Centroids) -> float:
    total = sums["sse"].sum() if isinstance(sums, pd.DataFrame) else sums.agg(F.sum("sse")).first()[0]
    return float(total or 0.0)


def cluster_points_sse(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """For rounds 0..iterations: round, clusters (centroids after it) and sse of the points."""
    points = _points(spark, tables_dir)
    seeds = _centers(spark, tables_dir)
    sizes = {0: KM.centroid_count(seeds)}
    errors = {}

    def record(r: int, new: KM.Centroids) -> None:
        errors[r - 1] = _error(new)   # round r assigned against round r - 1's centroids
        sizes[r] = KM.centroid_count(new)

    result = KM.fit(points, seeds, iterations, stop_when_stable=False, on_round=record)
    errors[iterations] = _error(KM.assignment_summary(points, result.centroids))
    rows = [(r, sizes[r], errors[r]) for r in range(iterations + 1)]
    return spark.createDataFrame(rows, "round long, clusters long, sse double")


def written_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines of a points/centers folder pair: file ('points' or 'centers'), line."""
    return (spark.read.text(f"{output}/points").select(F.lit("points").alias("file"), F.col("value").alias("line"))
            .unionByName(spark.read.text(f"{output}/centers").select(
                F.lit("centers").alias("file"), F.col("value").alias("line"))))


def write_points_centers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the points table as 'x y' and the centers table as 'id x y' files
    (two decimals, no header) under ``output``/points and ``output``/centers,
    replacing what they held; returns the written lines."""
    output = output or job_folder(spark, "point-files")
    write_points(read_table(spark, tables_dir, "points"), f"{output}/points")
    write_centroids(read_table(spark, tables_dir, "centers"), f"{output}/centers")
    return written_lines(spark, output)


def generate_and_cluster(spark: SparkSession, tables_dir: str, output: str | None = None,
                         seed: int = DEFAULT_SEED, iterations: int = 10) -> DataFrame:
    """Benchmark workload: generate as many points and centres as the points
    and centers tables hold, write them as point files, read them back and
    cluster them. Returns centroid, x, y per generated point."""
    n = read_table(spark, tables_dir, "points").count()
    k = read_table(spark, tables_dir, "centers").count()
    output = output or job_folder(spark, "generated")
    write_points(generate_points(spark, n, k, seed=seed), f"{output}/points")
    write_centroids(generate_centers(spark, k, seed=seed), f"{output}/centers")
    return cluster_point_files(spark, f"{output}/points", f"{output}/centers", iterations)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.

NEAREST_CENTROID_SQL = """
WITH pt AS MATERIALIZED (SELECT row_number() OVER () AS pid, x, y FROM points),
best AS (
  SELECT pid, first(id ORDER BY d, id) AS id, min(d) AS d FROM (
    SELECT pt.pid, c.id, sqrt((pt.x - c.x) * (pt.x - c.x) + (pt.y - c.y) * (pt.y - c.y)) AS d
    FROM pt, centers c WHERE isfinite(pt.x) AND isfinite(pt.y))
  WHERE isfinite(d) GROUP BY pid)
SELECT pt.x, pt.y, CAST(coalesce(best.id, -1) AS BIGINT) AS centroid, best.d AS distance
FROM pt LEFT JOIN best USING (pid)"""

CENTROID_SUMS_SQL = f"""
SELECT centroid AS id, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n
FROM ({NEAREST_CENTROID_SQL}) WHERE centroid >= 0 GROUP BY centroid"""

CENTROID_MEANS_SQL = f"""
SELECT centroid AS id, sum(x) / count(*) AS x, sum(y) / count(*) AS y
FROM ({NEAREST_CENTROID_SQL}) WHERE centroid >= 0 GROUP BY centroid"""

CLUSTER_POINTS_SSE_SQL = kmeans_sql(
    "SELECT x, y FROM points", "SELECT id, x, y FROM centers", 10, "\nUNION ALL\n".join(
        [f"SELECT CAST({r} AS BIGINT) AS round, (SELECT count(*) FROM c{r}) AS clusters, "
         f"(SELECT coalesce(sum(d * d), 0.0) FROM a{r + 1}) AS sse" for r in range(10)]
        + ["SELECT CAST(10 AS BIGINT) AS round, (SELECT count(*) FROM c10) AS clusters, "
           "(SELECT coalesce(sum(d * d), 0.0) FROM f) AS sse"]))
