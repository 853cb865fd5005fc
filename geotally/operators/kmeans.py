"""Lloyd's k-means with caller-given seeds, as a loop of distributed rounds.

One round labels every point with its nearest centroid and moves each
centroid id to the mean of its points:

* up to ``max_centroids`` centroids are broadcast; each task labels its own
  points (no shuffle of points) and emits one partial row per centroid it used;
* a larger set stays a distributed DataFrame and is searched strip by strip (see
  :mod:`geotally.operators.partitioned`), with the same result;
* an aggregation on (group, id) merges the partials into the new centroids.

Functions that take centroids accept both forms: a pandas DataFrame, which is
broadcast, or a Spark DataFrame, which is not. :func:`within_budget` picks one.

Ids without points vanish, seeds that share an id merge in the first update,
and points labelled -1 are left out of the means. The loop stops early only
when no point changes cluster, which gives the same result as running the
remaining rounds.

With a ``state`` folder the centroids are written after every round, so a
stopped fit resumes at the next round (never repeating or skipping one) and the
per-round history can be read back as a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators import partitioned as PT
from geotally.operators.nearest import centroid_payload, label_batches, sum_batches
from geotally.session import job_folder
from geotally.sources.snapshots import completed
from geotally.sources.tables import saved

# Upper bound on broadcast centroids, all of which the driver holds while a round ends.
DEFAULT_MAX_CENTROIDS = 500_000

SUMS = T.StructType([
    T.StructField("g", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("sum_x", T.DoubleType()), T.StructField("sum_y", T.DoubleType()),
    T.StructField("n", T.LongType()), T.StructField("sse", T.DoubleType()), T.StructField("mark", T.LongType()),
])

Centroids = pd.DataFrame | DataFrame


def within_budget(centroids: DataFrame, max_centroids: int = DEFAULT_MAX_CENTROIDS,
                  at_most: int | None = None) -> Centroids:
    """Centroids (id, x, y and possibly g and more) as pandas if there are at most
    ``max_centroids``, else as they are. No more than that many reach the driver.
    They are counted unless ``at_most``, a known bound of their number, is low enough."""
    rows = centroids if "g" in centroids.columns else centroids.withColumn("g", F.lit(0).cast("long"))
    typed = rows.withColumns({"g": F.col("g").cast("long"), "id": F.col("id").cast("long"),
                              "x": F.col("x").cast("double"), "y": F.col("y").cast("double")})
    known = at_most is not None and at_most <= max_centroids
    if not known and typed.count() > max_centroids:
        return typed
    return gathered(typed)


def gathered(centroids: DataFrame) -> pd.DataFrame:
    """Centroids on the driver as plain numbers, which take 8 bytes each instead of an object."""
    if "mark" in centroids.columns:
        centroids = centroids.withColumn("mark", F.col("mark").cast("long"))
    return centroids.toArrow().to_pandas()


def centroid_count(centroids: Centroids) -> int:
    return len(centroids) if isinstance(centroids, pd.DataFrame) else centroids.count()


def payload_of(pdf: pd.DataFrame) -> dict:
    g = pdf["g"].to_numpy(np.int64) if "g" in pdf else np.zeros(len(pdf), np.int64)
    return centroid_payload(g, pdf["id"].to_numpy(np.int64), pdf["x"].to_numpy(np.float64),
                            pdf["y"].to_numpy(np.float64))


def spread(points: DataFrame) -> DataFrame:
    """Give a batch input at least one partition per core.

    Labelling is CPU work per point, so an input read as fewer partitions
    than the session's parallelism (a small file) would leave cores idle.
    Inputs that already have enough partitions, which is every large input,
    are returned unchanged and never shuffled.
    """
    if points.isStreaming:
        return points
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        return points.repartition(cores)
    return points


def curve_place(centroids: pd.DataFrame, x: str = "x", y: str = "y") -> Column:
    """A point's place on a Z-shaped curve over the area of the centroids.

    Points sorted by it lie close to the next ones and share their few nearest
    centroids, which makes every later search faster.
    """
    curve = F.lit(0).cast("long")
    for k, (column, own) in enumerate(((x, centroids["x"]), (y, centroids["y"]))):
        own = own[np.isfinite(own)]
        low, high = (float(own.min()), float(own.max())) if len(own) else (0.0, 0.0)
        place = (F.col(column).cast("double") - low) / ((high - low) or 1.0)
        bits = (F.greatest(F.least(place, F.lit(1.0)), F.lit(0.0)) * 0xFFFF).cast("long")
        for step, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, step)).bitwiseAND(F.lit(mask))
        curve = curve.bitwiseOR(F.shiftleft(bits, k))
    return curve


def label(points: DataFrame, centroids: Centroids, x: str = "x", y: str = "y",
          group: str | None = None, with_distance: bool = False) -> DataFrame:
    """Append ``centroid`` (nearest id or -1) and optionally ``distance`` to every point row."""
    if isinstance(centroids, DataFrame):
        return PT.label(points, centroids, x, y, group, with_distance)
    bc = points.sparkSession.sparkContext.broadcast(payload_of(centroids))
    fields = list(points.schema.fields) + [T.StructField("centroid", T.LongType(), False)]
    if with_distance:
        fields.append(T.StructField("distance", T.DoubleType()))
    return spread(points).mapInArrow(label_batches(bc, x, y, group, with_distance), T.StructType(fields))


def round_sums(points: DataFrame, centroids: Centroids, x: str = "x", y: str = "y", group: str | None = None,
               placed: PT.PlacedPoints | None = None):
    """(g, id, sum_x, sum_y, n, sse, mark) over the points labelled with each centroid id.

    ``mark`` is a checksum of the cluster's points. Returns the DataFrame and
    the broadcast (None if there is none), which the caller destroys once the
    result has been written or collected. ``placed`` holds the same points, dealt
    for a search among distributed centroids.
    """
    total = [F.sum(c).alias(c) for c in ["sum_x", "sum_y", "n", "sse"]]
    total.append(F.sum(F.col("mark").cast("decimal(38,0)")).alias("mark"))
    if isinstance(centroids, DataFrame):
        parts = placed.sums(centroids) if placed else PT.position_sums(PT.nearest(PT.positions_of(points, x, y, group), centroids))
        return parts.groupBy("g", "id").agg(*total), None
    bc = points.sparkSession.sparkContext.broadcast(payload_of(centroids))
    if "mark" not in points.columns:
        points = points.withColumn("mark", PT.position_mark(x, y))
    cols = [x, y, "mark"] + ([group] if group else [])
    partial = points.select(*cols).mapInArrow(sum_batches(bc, x, y, group, "mark"), SUMS)
    return partial.groupBy("g", "id").agg(*total), bc


def _means(sums: DataFrame) -> DataFrame:
    return sums.select("g", "id", (F.col("sum_x") / F.col("n")).alias("x"),
                       (F.col("sum_y") / F.col("n")).alias("y"), "n", "sse", "mark")


def same_labels(a: Centroids, b: Centroids) -> bool:
    """Whether two rounds gave every cluster the same points, by its count and checksum."""
    cols = ["g", "id", "n", "mark"]
    if isinstance(a, pd.DataFrame) and isinstance(b, pd.DataFrame):
        return len(a) == len(b) and a[cols].sort_values(cols).reset_index(drop=True).equals(
            b[cols].sort_values(cols).reset_index(drop=True))
    if isinstance(a, pd.DataFrame) or isinstance(b, pd.DataFrame):
        return False  # one set fits the budget and the other does not, so their sizes differ
    sums = [df.agg(F.count("*"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first() for df in (a, b)]
    return sums[0] == sums[1]


class KMeansState:
    """Per-round centroids kept in a shared folder: ``<path>/round=NNNNN``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def round_path(self, r: int) -> str:
        return f"{self.path}/round={r:05d}"

    def completed_rounds(self) -> list[int]:
        return completed(self.spark, self.path, "round=")

    def write(self, r: int, means: DataFrame) -> DataFrame:
        means.write.mode("overwrite").parquet(self.round_path(r))
        return self.read(r)

    def read(self, r: int) -> DataFrame:
        return self.spark.read.parquet(self.round_path(r))

    def history(self) -> DataFrame:
        """All saved rounds as one table: round, g, id, n, x, y, sse, mark."""
        df = self.spark.read.option("basePath", self.path).parquet(
            *[self.round_path(r) for r in self.completed_rounds()])
        return df.withColumn("round", F.col("round").cast("long"))


@dataclass
class FitResult:
    centroids: Centroids      # g, id, x, y (and n, sse of the round that produced them)
    rounds: int               # rounds run, counting those skipped as unchanged
    stable_round: int | None  # first round r >= 2 that labelled every point as round r - 1 did


def fit(points: DataFrame, seeds: Centroids, iterations: int = 10, x: str = "x", y: str = "y",
        group: str | None = None, stop_when_stable: bool = True, state: KMeansState | None = None,
        stop_after: int | None = None, max_centroids: int = DEFAULT_MAX_CENTROIDS,
        on_round=None) -> FitResult:
    """Run ``iterations`` rounds of Lloyd's algorithm from ``seeds`` (g, id, x, y).

    ``stop_after`` ends the fit after that round number (for a later resume
    from ``state``). ``on_round(r, centroids)`` sees every round's new
    centroids. A distributed set is written every round, with or without
    ``state``; once few enough centroids are left they are broadcast.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    spark = points.sparkSession
    current = seeds if "g" in seeds.columns else seeds.assign(g=0)
    if isinstance(current, DataFrame) and state is None:
        state = KMeansState(spark, job_folder(spark, "kmeans"))
    start = 1
    if state is not None:
        done = [r for r in state.completed_rounds() if r <= iterations]
        if done:
            start = done[-1] + 1
            current = within_budget(state.read(done[-1]), max_centroids)
    cols = [x, y] + ([group] if group else [])
    marked = spread(points.select(*cols, PT.position_mark(x, y).alias("mark")))
    cached = (marked if isinstance(current, DataFrame) else marked.sortWithinPartitions(curve_place(current, x, y))).persist(StorageLevel.MEMORY_AND_DISK)
    stable_round = None
    rounds = start - 1
    placed = None
    try:
        for r in range(start, iterations + 1):
            if stop_after is not None and r > stop_after:
                break
            if isinstance(current, DataFrame) and placed is None:
                placed = PT.PlacedPoints(cached, current, x, y, group)
            sums, bc = round_sums(cached, current, x, y, group, placed)
            means = _means(sums)
            new = within_budget(state.write(r, means), max_centroids) if state is not None else gathered(means)
            if bc is not None:
                bc.destroy()
            if placed is not None:
                placed.release()
            if on_round is not None:
                on_round(r, new)
            previous, current = current, new
            rounds = r
            if r >= 2 and same_labels(previous, current):
                stable_round = r
                if stop_when_stable:
                    rounds = iterations
                    break
    finally:
        if placed is not None:
            placed.close()
        cached.unpersist()
    return FitResult(current, rounds, stable_round)


def assignment_summary(points: DataFrame, centroids: Centroids, x: str = "x", y: str = "y",
                       group: str | None = None) -> DataFrame:
    """Per centroid id of one assignment pass: g, id, sum_x, sum_y, n, sse, mark, written once and read back."""
    sums, bc = round_sums(points, centroids, x, y, group)
    out = saved(sums, job_folder(points.sparkSession, "summary"))
    if bc is not None:
        bc.destroy()
    return out


def pulled(current: DataFrame, sums: DataFrame, decay: float = 1.0) -> DataFrame:
    """Centroids (g, id, x, y, weight) moved towards the points of one assignment pass.

    Each becomes the mean of its old position, weighted with its decayed weight,
    and its new points; one without new points keeps its place.
    """
    joined = current.join(sums.select("g", "id", "sum_x", "sum_y", "n"), ["g", "id"], "left")
    old, n = F.col("weight") * F.lit(decay), F.coalesce("n", F.lit(0))
    moved = [F.when(n > 0, (F.col(c) * old + F.col(f"sum_{c}")) / (old + n)).otherwise(F.col(c)).alias(c) for c in ["x", "y"]]
    return joined.select("g", "id", *moved, (old + n).alias("weight"))


def fit_mini_batch(points: DataFrame, seeds: DataFrame, rounds: int = 10, fraction: float = 0.1,
                   seed: int = 17, x: str = "x", y: str = "y", draw: str | None = None,
                   max_centroids: int = DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Mini-batch k-means: every round labels only a random ``fraction`` of
    the points and moves each centroid to the running mean of all points it
    has attracted so far (per-centroid learning rate 1 / count). Centroids
    keep their place until they attract a point; none vanish.

    A point is drawn by a hash of its ``draw`` column (its position if there is
    none), so the batches depend only on the data. Returns g, id, x, y, weight.
    """
    spark = points.sparkSession
    folder = job_folder(spark, "mini-batch")
    start = seeds.select(F.lit(0).cast("long").alias("g"), "id", "x", "y", F.lit(0.0).alias("weight"))
    current = saved(start, f"{folder}/round=0")
    key = F.col(draw) if draw else F.xxhash64(x, y)
    cached = spread(points.select(x, y, key.alias("draw"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for r in range(1, rounds + 1):
            batch = cached.where(F.pmod(F.xxhash64("draw", F.lit(seed + r)), F.lit(1_000_000)) < int(fraction * 1_000_000))
            near = within_budget(current, max_centroids)
            placed = PT.PlacedPoints(batch, near, x, y, None) if isinstance(near, DataFrame) else None
            sums, bc = round_sums(batch, near, x, y, placed=placed)
            current = saved(pulled(current, sums), f"{folder}/round={r}")
            if bc is not None:
                bc.destroy()
            if placed is not None:
                placed.close()
    finally:
        cached.unpersist()
    return current
