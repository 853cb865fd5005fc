"""Near-duplicate embeddings by cross-polytope hashing with verified pairs.

A vector is turned by fast Hadamard rotations with random signs, and the axis it
then points along most closely is its hash. Several tables of such hashes, each
probed at the next best axes too, bring nearly all close pairs into a common
bucket. Buckets are compared in bounded blocks by exact cosine. Tasks return
link counts and spanning links only, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.components import components
from geotally.llm.minhash_dedup import whole_groups
from geotally.session import job_folder
from geotally.sources.tables import read_table


@dataclass(frozen=True)
class PolytopeSettings:
    """A pair links at a cosine of ``cosine`` or more.

    With the defaults, a pair at cosine 0.95 in 64 dimensions meets in one table
    with a chance of 0.73, so 10 tables miss it with a chance of 2e-6. More
    ``hashes`` in a table make buckets smaller for much larger collections, and
    need more tables.
    """

    cosine: float = 0.95
    tables: int = 10
    hashes: int = 2
    probes: int = 2
    block: int = 1024


@lru_cache(maxsize=8)
def _signs(width: int, tables: int, hashes: int) -> np.ndarray:
    draw = np.random.Generator(np.random.PCG64(width * 1_000_003 + 77))
    return draw.choice(np.array([-1.0, 1.0], np.float32), size=(tables, hashes, 3, width))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, whose width is a power of two, keeping lengths."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return x / np.float32(width**0.5)


def buckets(vectors: np.ndarray, s: PolytopeSettings) -> np.ndarray:
    """Bucket keys by row, table and probe; probe 0 is the vector's own bucket."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    unit = np.zeros((n, width), np.float32)
    unit[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = np.empty((n, s.tables, s.probes + 1), np.int64)
    axes = min(3, width)
    for t, table in enumerate(_signs(width, s.tables, s.hashes)):
        own, moves, gaps = np.zeros(n, np.int64), [], []
        for k, signs in enumerate(table):
            turned = unit
            for flip in signs:
                turned = hadamard(turned * flip)
            size_of = np.abs(turned)
            best = np.argsort(-size_of, axis=1, kind="stable")[:, :axes]
            axis = 2 * best + (np.take_along_axis(turned, best, 1) < 0)
            length = np.take_along_axis(size_of, best, 1)
            scale = (2 * width) ** k
            own += axis[:, 0] * scale
            moves += [(axis[:, j] - axis[:, 0]) * scale for j in range(1, axes)]
            gaps += [length[:, 0] - length[:, j] for j in range(1, axes)]
        near = np.argsort(np.stack(gaps, 1), axis=1, kind="stable")[:, : s.probes]
        out[:, t, 0] = own
        out[:, t, 1:] = own[:, None] + np.take_along_axis(np.stack(moves, 1), near, 1)
    return (out * s.tables + np.arange(s.tables)[None, :, None]) * 65_536 + size


def _first_meeting(keys: np.ndarray, x: np.ndarray, y: np.ndarray, bucket: int, tables: int) -> np.ndarray:
    """True where the pair (x, y) meets in no bucket before this one, in order of table and key."""
    alive, table = np.arange(len(x)), (bucket >> 16) % tables
    for t in range(table + 1):
        kx, ky = keys[x[alive], t], keys[y[alive], t]
        met = np.zeros(len(alive), bool)
        for own, others in ((kx[:, 0], ky), (ky[:, 0], kx)):
            met |= (own[:, None] == others).any(axis=1) & ((t < table) | (own < bucket))
        alive = alive[~met]
    first = np.zeros(len(x), bool)
    first[alive] = True
    return first


def _linked(unit: np.ndarray, chunk: np.ndarray, home: np.ndarray, cosine: float) -> np.ndarray:
    """Pairs of one block that are close enough, each with at least one vector in its own bucket."""
    x, y = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    ok = home[x] | home[y]
    if (chunk != chunk[0]).any():  # chunks are compared within themselves in a block of their own
        ok &= chunk[x] != chunk[y]
    return np.stack((x[ok], y[ok]))


def _spanning(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest id that each vector reaches by the pairs (x, y)."""
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, x, before[y])
        np.minimum.at(low, y, before[x])
    return low


def embedding_links(vectors: DataFrame, s: PolytopeSettings = PolytopeSettings()) -> DataFrame:
    """Links between different vectors, given as ``(id, n, vec)`` with n copies of each.

    Returns rows ``(id, other, n)``: the sum of n over a vector's rows counts the
    vectors it links with, and the links from id to other span its component.
    """

    def by_width(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        widths = batch.column(column).value_lengths().to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            yield part, part.column(column).flatten().to_numpy().astype(np.float64).reshape(part.num_rows, width)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home = np.tile(np.arange(s.probes + 1) == 0, s.tables)
        for batch in batches:
            for part, own in by_width(batch, 1):
                for start in range(0, len(own), 2048):
                    found = buckets(own[start: start + 2048], s)
                    ids = part.column(0).to_numpy()[start: start + 2048]
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, len(home))), pa.array(found.ravel()), pa.array(np.tile(home, len(ids)))],
                                                     ["id", "bucket", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, 0):
            for batch, own in by_width(whole, 6):  # one block has vectors of one width
                block, bucket, ids, chunk, weight = (batch.column(k).to_numpy() for k in range(5))
                home = batch.column(5).to_numpy(zero_copy_only=False)
                unit = own / np.linalg.norm(own, axis=1, keepdims=True)
                cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True]))).tolist()
                for a, b in zip(cuts, cuts[1:]):
                    if b - a < 2:
                        continue
                    x, y = _linked(unit[a:b], chunk[a:b], home[a:b], s.cosine)
                    if not len(x):
                        continue
                    near = np.unique(np.concatenate((x, y)))
                    x, y = np.searchsorted(near, x), np.searchsorted(near, y)
                    first = _first_meeting(buckets(own[a:b][near], s), x, y, int(bucket[a]), s.tables)
                    n, id_ = weight[a:b][near], ids[a:b][near]
                    counts = np.bincount(x[first], n[y[first]], len(near)) + np.bincount(y[first], n[x[first]], len(near))
                    yield pa.RecordBatch.from_arrays([pa.array(id_), pa.array(_spanning(id_, x, y)), pa.array(counts.astype(np.int64))], ["id", "other", "n"])

    spark = vectors.sparkSession
    folder = job_folder(spark, "embedding-buckets")
    vectors.select("id", "vec").mapInArrow(keys, "id long, bucket long, home boolean").write.parquet(folder)
    placed = spark.read.parquet(folder)
    large = placed.groupBy("bucket").agg(F.count("*").alias("rows")).where(F.col("rows") > s.block)
    chunked = placed.join(large, "bucket", "left").withColumn("chunks", F.coalesce(F.ceil(F.col("rows") / s.block), F.lit(1)).cast("int"))
    chunked = chunked.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(5)), "chunks").cast("int"))
    dealt = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.select("id", "bucket", "home", "chunk", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block"))
    rows = dealt.join(vectors, "id").select("block", "bucket", "id", "chunk", "n", "home", "vec")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "id long, other long, n long")


def embedding_dedup(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", settings: PolytopeSettings = PolytopeSettings()) -> DataFrame:
    """Links, groups and verdict ``(vec_id, n_links, component_id, kept)`` of every vector.

    Two vectors link at a cosine of ``settings.cosine`` or more. ``n_links``
    counts the other vectors linked directly, and the smallest id of a group is
    kept. Null vectors, zero vectors and those with a null or non-finite value
    link with nothing, as do vectors of different lengths and rows without an
    id. Equal rows count as one vector; an id must not have two vectors. Other
    columns are ignored. ``vec_id`` must be an integer column.
    """
    spark = rows.sparkSession
    folder = job_folder(spark, "embedding-duplicates")
    own = rows.select(rows[vec_id].cast("long").alias("id"), rows[embedding].alias("vec"))
    finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = own.where(F.col("id").isNotNull() & finite & F.exists("vec", lambda v: v != 0)).withColumn("mark", F.xxhash64("vec")).withColumn("mark2", F.hash("vec"))
    firsts = usable.groupBy("mark", "mark2").agg(F.min("id").alias("first"), F.count_distinct("id").alias("n"))
    usable.select("id", "mark", "mark2").distinct().join(firsts, ["mark", "mark2"]).select("id", "first", "n").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    classes = usable.select("id", "vec").join(members.where("id = first").select("id", "n"), "id").dropDuplicates(["id"])
    embedding_links(classes, settings).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    copies = members.where("id != first").select("id", F.col("first").alias("other"))
    found = components(links.where("id != other").select("id", "other").union(copies), "embedding-duplicates")
    counts = links.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("others"))
    linked = members.join(counts, "first", "left").select("id", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    out = own.select("id").join(linked, "id", "left").join(found, "id", "left")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_dedup(read_table(spark, tables_dir, "embeddings"))
