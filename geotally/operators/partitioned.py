"""Exact nearest-centroid search for centroid sets too large to broadcast.

The plane is cut into strips that hold about as many positions each, and points
and centroids are dealt to tasks by strip. A task searches its own strip. A point
whose nearest centroid there is closer than both borders is settled, which holds
for nearly all. Each of the others goes once more, to the strips that the circle
around it up to its best centroid so far reaches into.

Equal positions are searched once, with their number as a weight, and of several
centroids at one position only the lowest id counts. So no position, however
crowded, makes a strip too large. The result equals a brute-force search, ties
going to the lowest id.

:class:`PlacedPoints` deals the points of a fit once and keeps them there, so that
a round only moves the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.geometry import is_finite
from geotally.operators.nearest import CentroidTable
from geotally.session import job_folder
from geotally.sources.tables import saved

#: Different positions of points and centroids that one task searches at once.
STRIP_POSITIONS = 200_000

_FOUND = "g long, x double, y double, w long, id long, distance double"


class Strips:
    """Where each group's plane is cut along x, and the outermost centroids of every strip."""

    def __init__(self, positions: DataFrame, centroids: DataFrame, size: int):
        places = positions.select("g", "x").union(centroids.select("g", "x"))
        counts = places.groupBy("g").agg(F.count("*").alias("n")).where(F.col("n") > size)
        most = counts.agg(F.max("n")).first()[0] or 0
        parts = -(-most // size)
        self.cuts: dict[int, np.ndarray] = {}
        if parts > 1:
            shares = [k / parts for k in range(1, parts)]
            cuts = (places.join(F.broadcast(counts), "g").groupBy("g")
                    .agg(F.percentile_approx("x", shares, max(10_000, 10 * parts)).alias("cuts"), F.max("n").alias("n")))
            for row in cuts.collect():  # a few numbers for every strip
                step = max(1, most // row["n"])
                self.cuts[row["g"]] = np.unique(row["cuts"][step - 1:: step])
        self.edges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def of(self, g: np.ndarray, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.int64)
        for group in np.unique(g).tolist():
            if group in self.cuts:
                own = g == group
                out[own] = np.searchsorted(self.cuts[group], x[own], side="right")
        return out

    def room(self, g: int, strip: int, x: np.ndarray) -> np.ndarray:
        """Distance to the nearer border of the strip."""
        cuts = np.concatenate(([-np.inf], self.cuts.get(g, np.empty(0)), [np.inf]))
        return np.minimum(x - cuts[strip], cuts[strip + 1] - x)

    def set_edges(self, dealt: DataFrame) -> None:
        """Keep the first and last centroid of every strip, so that any point knows one that is not far."""
        at = F.struct("x", "y")
        rows = dealt.groupBy("g", "strip").agg(F.array(F.min(at), F.max(at)).alias("ends")).select("g", F.explode("ends").alias("p")).orderBy("g", "p").collect()
        found: dict[int, list] = {}
        for row in rows:
            found.setdefault(row["g"], []).append((row["p"]["x"], row["p"]["y"]))
        self.edges = {g: tuple(np.array(p).T) for g, p in found.items()}

    def reach(self, g: np.ndarray, x: np.ndarray, y: np.ndarray, best: np.ndarray) -> np.ndarray:
        """A distance within which every point has a centroid, or NaN if its group has none."""
        out = best.copy()
        for group in np.unique(g).tolist():
            if group not in self.edges:
                continue
            own = np.flatnonzero(g == group)
            ex, ey = self.edges[group]
            after = np.searchsorted(ex, x[own])
            for k in (after - 1, after):
                k = np.clip(k, 0, len(ex) - 1)
                out[own] = np.fmin(out[own], np.hypot(ex[k] - x[own], ey[k] - y[own]))
        return out


def _deal(rows: DataFrame, strips: Strips) -> DataFrame:
    g, x = rows.columns.index("g"), rows.columns.index("x")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(strips.of(batch.column(g).to_numpy(), batch.column(x).to_numpy()))], [*batch.schema.names, "strip"])

    return rows.mapInArrow(run, rows.withColumn("strip", F.lit(0).cast("long")).schema)


def _search(points: DataFrame, centroids: DataFrame, strips: Strips) -> DataFrame:
    """The nearest centroid inside the strip each point was dealt to, and whether none elsewhere can be nearer."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        g, strip = (k.as_py() for k in key)
        x, y = (left.column(c).to_numpy() for c in "xy")
        table = CentroidTable(np.zeros(len(right)), *(right.column(c).to_numpy() for c in ("id", "x", "y")))
        row, distance = table.nearest(np.zeros(len(x), np.int64), x, y)
        hit = row >= 0
        found = table.id[np.maximum(row, 0)] if table.size else row
        settled = hit & (distance < strips.room(g, strip, x) * (1 - 1e-9))
        return pa.table({"g": left.column("g"), "x": left.column("x"), "y": left.column("y"), "w": left.column("w"),
                         "id": pa.array(found, pa.int64(), mask=~hit), "distance": pa.array(distance, pa.float64(), mask=~hit), "settled": pa.array(settled)})

    return points.groupBy("g", "strip").cogroup(centroids.groupBy("g", "strip")).applyInArrow(run, f"{_FOUND}, settled boolean")


def _other_strips(left_over: DataFrame, strips: Strips) -> DataFrame:
    """Each point once for every further strip that may hold its nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            g, x, y = (batch.column(c).to_numpy() for c in range(3))
            reach = strips.reach(g, x, y, batch.column(5).fill_null(np.nan).to_numpy()) * (1 + 1e-9)
            known = ~np.isnan(reach)
            own, reach = strips.of(g, x), np.where(known, reach, 0.0)
            first, last = strips.of(g, x - reach), strips.of(g, x + reach)
            each = np.repeat(np.arange(len(x)), last - first + 1)
            strip = first[each] + np.arange(len(each)) - np.searchsorted(each, each)
            keep = strip != own[each]
            yield pa.RecordBatch.from_arrays([*batch.select([0, 1, 2, 3]).take(pa.array(each[keep])).columns, pa.array(strip[keep])], ["g", "x", "y", "w", "strip"])

    return left_over.mapInArrow(run, "g long, x double, y double, w long, strip long")


def nearest(positions: DataFrame, centroids: DataFrame, size: int = STRIP_POSITIONS) -> DataFrame:
    """For distinct finite positions (g, x, y, w): g, x, y, w, id, distance.

    ``centroids`` has g, id, x, y. Positions without any centroid in their group are left out.
    """
    folder = job_folder(positions.sparkSession, "strips")
    sites = saved(_finite_xy(_typed(centroids)).groupBy("g", "x", "y").agg(F.min("id").alias("id")), f"{folder}/centroids")
    points = saved(positions.select("g", "x", "y", "w"), f"{folder}/points")
    strips = Strips(points, sites, size)
    dealt = _deal(sites, strips)
    if strips.cuts:
        strips.set_edges(dealt)
    own = saved(_search(_deal(points, strips), dealt, strips), f"{folder}/own")
    if not strips.cuts:
        return own.where("id is not null").drop("settled")
    left_over = own.where("not settled")
    more = _search(_other_strips(left_over, strips), dealt, strips)
    return own.where("settled").drop("settled").union(_best(left_over.union(more)))


class PlacedPoints:
    """Points that stay with the task of their strip while centroids move from round to round."""

    def __init__(self, points: DataFrame, centroids: DataFrame, x: str, y: str, group: str | None, size: int = STRIP_POSITIONS):
        spark = points.sparkSession
        positions = saved(positions_of(points, x, y, group), job_folder(spark, "placed"))
        self.strips = Strips(positions, _finite_xy(_typed(centroids)), size)
        cut = sum(len(cuts) for cuts in self.strips.cuts.values())
        self.parts = max(3 * spark.sparkContext.defaultParallelism, 3 * cut)
        dealt = _deal(positions.withColumn("mark", position_mark("x", "y")), self.strips).repartition(self.parts, "g", "strip")
        self.points = dealt.sortWithinPartitions("g", "strip").persist(StorageLevel.MEMORY_AND_DISK)
        self._held: list[DataFrame] = []

    def sums(self, centroids: DataFrame) -> DataFrame:
        """g, id, sum_x, sum_y, n, sse, mark: totals of the points nearest to each centroid, in several rows for some.

        Valid until :meth:`release`, so write or collect it first.
        """
        dealt = _deal(_finite_xy(_typed(centroids)), self.strips).repartition(self.parts, "g", "strip")
        sites = dealt.groupBy("g", "strip", "x", "y").agg(F.min("id").alias("id")).sortWithinPartitions("g", "strip").persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(sites)
        if self.strips.cuts:
            self.strips.set_edges(sites)
        own = _search_sums(self.points, sites, self.strips).persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(own)
        done = own.where("settled").select("g", "id", F.col("x").alias("sum_x"), F.col("y").alias("sum_y"), F.col("w").alias("n"), F.col("distance").alias("sse"), "mark")
        if not self.strips.cuts:
            return done
        left_over = own.where("not settled").select("g", "x", "y", "w", "id", "distance")
        more = _search(_other_strips(left_over, self.strips), sites, self.strips).drop("settled")
        return done.union(position_sums(_best(left_over.union(more))))

    def release(self) -> None:
        """Let go of what the last round held."""
        while self._held:
            self._held.pop().unpersist()

    def close(self) -> None:
        self.release()
        self.points.unpersist()


def _search_sums(points: DataFrame, centroids: DataFrame, strips: Strips) -> DataFrame:
    """Totals (x, y, w, squared distance, mark) for each centroid over the settled points of its strip, and every other point as it is."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        g, strip = (k.as_py() for k in key)
        x, y, w, mark = (left.column(c).to_numpy() for c in ("x", "y", "w", "mark"))
        table = CentroidTable(np.zeros(len(right)), *(right.column(c).to_numpy() for c in ("id", "x", "y")))
        row, distance = table.nearest(np.zeros(len(x), np.int64), x, y)
        settled = (row >= 0) & (distance < strips.room(g, strip, x) * (1 - 1e-9))
        at, rest = row[settled], ~settled
        used, at = np.unique(at, return_inverse=True)
        sx, sy, n, sse, marks = (np.bincount(at, values[settled], len(used)) for values in (x * w, y * w, w, distance * distance * w, mark * w))
        found = np.concatenate([table.id[used], np.where(row[rest] >= 0, table.id[np.maximum(row[rest], 0)], 0) if table.size else np.zeros(rest.sum(), np.int64)])
        missing = np.concatenate([np.zeros(len(used), bool), row[rest] < 0])
        return pa.table({
            "g": np.full(len(found), g), "x": np.concatenate([sx, x[rest]]), "y": np.concatenate([sy, y[rest]]),
            "w": np.concatenate([n.astype(np.int64), w[rest]]), "id": pa.array(found, pa.int64(), mask=missing),
            "distance": pa.array(np.concatenate([sse, distance[rest]]), pa.float64(), mask=missing),
            "mark": np.concatenate([marks.astype(np.int64), mark[rest]]), "settled": np.arange(len(found)) < len(used)})

    return points.groupBy("g", "strip").cogroup(centroids.groupBy("g", "strip")).applyInArrow(run, f"{_FOUND}, mark long, settled boolean")


def _best(candidates: DataFrame) -> DataFrame:
    """The nearest of the centroids found for each position: g, x, y, w, id, distance."""
    best = candidates.where("id is not null").groupBy("g", "x", "y", "w").agg(F.min(F.struct("distance", "id")).alias("b"))
    return best.select("g", "x", "y", "w", "b.id", "b.distance")


def position_mark(x: str, y: str) -> Column:
    """24-bit hash of a position. Its sum over a cluster tells whether the cluster's points changed."""
    return F.xxhash64(F.col(x).cast("double"), F.col(y).cast("double")).bitwiseAND(F.lit((1 << 24) - 1))


def position_sums(near: DataFrame) -> DataFrame:
    """What each labelled position (g, x, y, w, id, distance) adds to its centroid: g, id, sum_x, sum_y, n, sse, mark."""
    w = F.col("w")
    return near.select("g", "id", (F.col("x") * w).alias("sum_x"), (F.col("y") * w).alias("sum_y"), w.alias("n"),
                       (F.col("distance") * F.col("distance") * w).alias("sse"), (position_mark("x", "y") * w).alias("mark"))


def _typed(centroids: DataFrame) -> DataFrame:
    return centroids.select(*(F.col(c).cast(kind).alias(c) for c, kind in (("g", "long"), ("id", "long"), ("x", "double"), ("y", "double"))))


def _finite_xy(df: DataFrame) -> DataFrame:
    return df.filter(is_finite(F.col("x")) & is_finite(F.col("y")))


def _group(group: str | None) -> Column:
    return F.col(group).cast("long") if group else F.lit(0).cast("long")


def positions_of(points: DataFrame, x: str, y: str, group: str | None) -> DataFrame:
    """Distinct finite positions (g, x, y) with their multiplicity w."""
    pts = points.select(_group(group).alias("g"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return _finite_xy(pts.filter(F.col("g").isNotNull())).groupBy("g", "x", "y").agg(F.count(F.lit(1)).alias("w"))


def label(points: DataFrame, centroids: DataFrame, x: str = "x", y: str = "y",
          group: str | None = None, with_distance: bool = False) -> DataFrame:
    """Every point row with ``centroid`` (nearest id, or -1) and optionally ``distance``."""
    near = nearest(positions_of(points, x, y, group), centroids)
    keyed = points.withColumn("_g", _group(group)).withColumn("_x", F.col(x).cast("double")) \
        .withColumn("_y", F.col(y).cast("double"))
    found = near.select(F.col("g").alias("_g"), F.col("x").alias("_x"), F.col("y").alias("_y"),
                        F.col("id").alias("_id"), F.col("distance").alias("_distance"))
    joined = keyed.join(found, ["_g", "_x", "_y"], "left")
    added = [F.coalesce("_id", F.lit(-1).cast("long")).alias("centroid")]
    return joined.select(*points.columns, *added, *([F.col("_distance").alias("distance")] if with_distance else []))
