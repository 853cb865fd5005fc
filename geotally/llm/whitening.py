"""Whitening of vectors by an eigendecomposition that is built up piece by piece.

Every task keeps the spectrum of the vectors it has seen, that is their number,
mean, and the eigenvalues and eigenvectors of their scatter. New vectors are
centred rank-one updates: the changed eigenvalues are the roots of a secular
equation, and directions that an update does not touch are deflated. A batch is
first compressed to as many vectors as there are dimensions, with equal scatter.
Spectra of tasks are combined by the same updates, a few at a time. A last pass
over all vectors refines the result: it projects the covariance on the found
basis and solves the small problem that is left (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import job_folder
from geotally.sources.tables import read_table, saved

#: Entries become whole numbers of 1/SCALE above -OFFSET/SCALE.
SCALE, OFFSET = 64, 1_000_000
#: Entries of this size or more count as infinite.
LARGEST = float(1 << 40)
#: Spectra that one task combines.
MERGED = 8

_EPS = np.finfo(float).eps
_SPECTRUM = "n long, sums array<long>, mean array<double>, values array<double>, vectors array<double>"


def rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of a decomposed symmetric matrix plus ``v v'``."""
    z, d, u = vectors.T @ v, values.copy(), vectors.copy()
    small = 8 * _EPS * max(np.abs(d).max(initial=0.0), z @ z)
    if not small:
        return values, vectors
    for i in range(len(d) - 1):  # of two equal eigenvalues, one direction can be turned away from the update
        if d[i + 1] - d[i] <= small and z[i]:
            r = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / r, z[i] / r
            u[:, [i, i + 1]] = u[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, r
    live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > small)
    if not len(live):
        return values, vectors
    p, q = d[live], z[live]
    gap = np.append(np.diff(p), q @ q)
    middle = p + gap / 2
    # Each root lies between two poles; it is found as a distance from the nearer one.
    sign = 1 + ((q**2)[None, :] / (p[None, :] - middle[:, None])).sum(axis=1)
    right = (sign < 0) & (np.arange(len(p)) < len(p) - 1)
    base = np.where(right, np.append(p[1:], p[-1]), p)
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, np.where(np.arange(len(p)) < len(p) - 1, gap / 2, gap))
    far = p[None, :] - base[:, None]
    for _ in range(80):
        at = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = 1 + ((q**2)[None, :] / (far - at[:, None])).sum(axis=1) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    at = (low + high) / 2
    away = far - at[:, None]  # pole j minus root i
    away[away == 0] = np.finfo(float).tiny
    # The update that has exactly these roots gives eigenvectors at right angles.
    poles = p[None, :] - p[:, None]
    np.fill_diagonal(poles, 1.0)
    ratio = -away.T / np.where(np.eye(len(p), dtype=bool), 1.0, -poles.T)  # (root j - pole i) / (pole j - pole i)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(q)
    turn = (exact[None, :] / away).T
    u[:, live] = u[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    d[live] = base + at
    order = np.argsort(d, kind="stable")
    return d[order], u[:, order]


@dataclass
class Spectrum:
    """Number, mean and decomposed scatter of some vectors, with their exact sums."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, mean: np.ndarray, updates: Iterable[np.ndarray]) -> None:
        """Take in ``n`` vectors, given by the centred vectors that make up their scatter."""
        total = self.n + n
        for v in (*updates, np.sqrt(self.n * n / total) * (mean - self.mean)):
            self.values, self.vectors = rank_one(self.values, self.vectors, v)
        self.mean = self.mean + n / total * (mean - self.mean)
        self.n, self.sums = total, self.sums + sums

    def add_rows(self, x: np.ndarray) -> None:
        mean = x.mean(axis=0)
        centred = x - mean
        self.add(len(x), x.sum(axis=0), mean, np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.sums, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0.0))).T)

    def batch(self) -> pa.RecordBatch:
        parts = [self.sums, self.mean, self.values, self.vectors.ravel()]
        return pa.RecordBatch.from_arrays([pa.array([self.n])] + [pa.array([x.tolist()]) for x in parts], ["n", "sums", "mean", "values", "vectors"])

    @staticmethod
    def of(row: dict) -> Spectrum:
        sums, mean, values, vectors = (np.array(row[c]) for c in ("sums", "mean", "values", "vectors"))
        return Spectrum(row["n"], sums, mean, values, vectors.reshape(len(mean), -1))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def whole_entries(vector: Column) -> Column:
    """Entries as whole numbers, as the rest of this module takes them."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def fit_spectrum(vectors: DataFrame, size: int, folder: str) -> Spectrum | None:
    """Spectrum of a one-column table of whole-number vectors."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                own.add_rows(_matrix(batch.column(0), size))
        if own.n:
            yield own.batch()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            for row in batch.to_pylist():
                own.merge(Spectrum.of(row))
        if own.n:
            yield own.batch()

    parts = saved(vectors.mapInArrow(build, _SPECTRUM), f"{folder}/spectra=0")
    count = parts.count()
    for step in range(1, 64):
        if count <= 1:
            break
        parts = saved(parts.repartition(-(-count // MERGED)).mapInArrow(combine, _SPECTRUM), f"{folder}/spectra={step}")
        count = parts.count()
    row = parts.first()
    return Spectrum.of(row.asDict()) if row else None


def _products(vectors: DataFrame, size: int, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Mean product of each two coordinates of the centred vectors in a basis. Sums of tasks meet cell by cell."""
    width = basis.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            y = (_matrix(batch.column(0), size) - centre) @ basis
            total, n = total + y.T @ y, n + len(y)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2 + 1)), pa.array(np.append(total.ravel(), n))], ["cell", "value"])

    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    found = cells["value"].to_numpy()
    return (found[:-1] / found[-1]).reshape(width, width)


@dataclass
class Whitening:
    """Components of a set of vectors: ``basis`` has them as columns, with their variances."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        return OFFSET + (self.sums - OFFSET * self.n) / self.n


def fit_whitening(vectors: DataFrame, size: int, components: int, folder: str) -> Whitening | None:
    """Fit on a one-column table of whole-number vectors, or None without any.

    Directions in which the vectors do not differ are no components.
    """
    own = fit_spectrum(vectors, size, folder)
    if own is None:
        return None
    centre = OFFSET + (own.sums - OFFSET * own.n) / own.n
    basis = np.linalg.qr(own.vectors[:, ::-1])[0]
    small = _products(vectors, size, centre, basis)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    real = values > size * _EPS * max(values[0], 0.0) * 16
    kept = np.flatnonzero(real)[:components]
    found = Whitening(own.n, own.sums, basis @ turn[:, kept], values[kept], float(np.trace(small)), 0.0)
    if len(kept):
        identity = _products(vectors, size, centre, found.basis / np.sqrt(found.variances))
        found.identity_error = float(np.abs(identity - np.eye(len(kept))).max())
    return found


def whitened(rows: DataFrame, model: Whitening, size: int) -> DataFrame:
    """Coordinates of ``(id, x)`` rows: one row for each component, numbered from 1 by falling variance."""
    n, centre = model.n, model.centre
    basis = model.basis / np.sqrt(model.variances)
    sums = [int(s) - OFFSET * n for s in model.sums]
    squares, width = sum(s * s for s in sums), len(model.variances)
    near = np.array(sums, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            y = (x - centre) @ basis
            own = x - OFFSET
            # The sum of (n x - S)^2 in whole numbers of any length, from three sums for each vector.
            a, b = np.einsum("ij,ij->i", own, own).tolist(), (own @ near).tolist()
            deviation = [n * n * p - 2 * n * q + squares for p, q in zip(a, b)]
            each = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                 pa.array([str(v) for v in deviation], pa.string()).take(each), pa.array(y.ravel())], ["id", "component", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    explained = F.element_at(F.array(*(F.lit(float(v / model.total)) for v in model.variances)), F.col("component"))
    return (rows.mapInArrow(run, f"id {kind}, component int, deviation string, whitened double")
            .select("id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    explained.alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whiten_embeddings(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened coordinates of every vector, fitted on each different vector once.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``: ``n`` vectors were fitted, ``deviation`` is the exact sum
    over dimensions of (n x - S)^2 with S the sum of all fitted vectors,
    ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the covariance of the coordinates is from the
    identity. Vectors that are null or empty or hold a null, NaN or infinite
    entry are left out, and so are those that do not have the most frequent
    length. There are at most ``components`` components, fewer if the vectors
    differ in fewer directions, and none (so no rows) if all are equal.
    Repeated rows are all returned. Other columns are ignored.
    """
    folder = job_folder(rows.sparkSession, "whitening")
    own = rows.select(rows[vec_id].alias("id"), rows[embedding].alias("v")).where(usable(F.col("v")))
    sizes = own.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    size = sizes["size"] if sizes else 1
    whole = own.where(F.size("v") == size).select("id", whole_entries(F.col("v")).alias("x"))
    distinct = saved(whole.select("x").distinct(), f"{folder}/distinct")
    model = fit_whitening(distinct, size, components, folder)
    if model is None or not len(model.variances):
        model = Whitening(1, np.zeros(size, np.int64), np.zeros((size, 1)), np.ones(1), 1.0, 0.0)
        whole = whole.limit(0)
    return whitened(whole, model, size).withColumnRenamed("id", "vec_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of the whole ``embeddings`` table."""
    return whiten_embeddings(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
