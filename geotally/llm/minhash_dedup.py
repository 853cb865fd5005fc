"""Near-duplicate documents by MinHash bands with sequential Bayesian verification.

Documents with equal shingle sets form one class, and only its smallest id goes
on. Classes that share a band of their signatures are candidates. A candidate's
signatures are compared a few values at a time, and the pair is dropped once the
posterior probability that it is similar enough falls below ``miss``, or once a
sketch shows that the sets differ in too many shingles. Survivors are confirmed
on their full shingle sets.

Three searches keep the pairs few. The first tries each class with the most
similar of the smallest ids of its buckets, which joins most groups of copies.
The other two look only at buckets that still hold several components and
compare their members in blocks: first each class tries its most similar member
of another component, then all likely pairs of different components are tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.components import components
from geotally.llm.text import grouped, mix, shingles, utf8, words
from geotally.session import job_folder
from geotally.sources.tables import read_table, saved


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity rule and search settings.

    A pair links when ``100 * shared >= percent * united`` shingles. With 32
    bands of 4 values, a pair at 75 % similarity shares no band with a chance of
    5e-6. ``miss`` is the chance at which a pair that is similar enough may be
    dropped by its signature.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    batch: int = 16
    miss: float = 1e-6
    hubs: int = 2
    block: int = 512

    @property
    def values(self) -> int:
        return self.bands * self.band_rows


#: Bits of the parity sketch: bit b says whether an odd number of a set's shingles falls on b.
PARITY_BITS = 2048

_DRAW = np.random.Generator(np.random.PCG64(71_993))
_MASKS = _DRAW.integers(0, 1 << 32, 1024, dtype=np.uint64).astype(np.uint32)
_FACTORS = _DRAW.integers(0, 1 << 32, 1024, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


@lru_cache
def least_matches(values: int, batch: int, percent: int, miss: float) -> tuple[int, ...]:
    """Fewest equal signature values after each batch that keep a pair in play.

    The prior of the similarity is uniform, so after m matches in n values the
    posterior is Beta(m + 1, n - m + 1), whose upper tail at t is the chance of
    at most m successes in n + 1 draws of probability t.
    """
    t, out = percent / 100, []
    for n in range(batch, values + 1, batch):
        tail, m = 0.0, 0
        while m <= n:
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def similar_signatures(x: np.ndarray, y: np.ndarray, s: MinHashSettings) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the signature pairs that no batch could rule out, and their numbers of equal values."""
    alive, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
    for k, least in enumerate(least_matches(s.values, s.batch, s.percent, s.miss)):
        part = slice(k * s.batch, (k + 1) * s.batch)
        matches[alive] += np.count_nonzero(x[alive, part] == y[alive, part], axis=1)
        alive = alive[matches[alive] >= least]
        if not len(alive):
            break
    return alive, matches[alive]


def close_enough(sizes: np.ndarray, parities: np.ndarray, other_sizes: np.ndarray, other_parities: np.ndarray, s: MinHashSettings) -> np.ndarray:
    """Whether two sets may differ in few enough shingles. They differ in at least as many as their parities do in bits,
    so no pair that is similar enough is ruled out."""
    unlike = np.bitwise_count(parities ^ other_parities).sum(axis=1, dtype=np.int64)
    return (100 + s.percent) * unlike <= (100 - s.percent) * (sizes + other_sizes)


def _signatures(column: pa.Array, s: MinHashSettings) -> list[pa.Array]:
    """Set size, set fingerprint, signature, parity sketch and band keys of each text."""
    raw, offsets = utf8(column)
    runs, at = shingles(words(raw, offsets, lower=True), s.shingle_words)
    n = len(column)
    size, mark, parity = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), [bytes(PARITY_BITS // 8)] * n
    for i, (a, b) in enumerate(zip(at, at[1:])):
        if b > a:
            own = np.sort(runs[a:b])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            size[i] = len(own)
            mark[i] = own.sum(), mix(own + np.uint64(1)).sum()
            parity[i] = np.packbits(np.bincount((own & np.uint64(PARITY_BITS - 1)).view(np.int64), minlength=PARITY_BITS) & 1).tobytes()
    full = np.flatnonzero(size)
    low = np.zeros((n, s.values), np.uint32)
    if len(full):
        short = (runs >> np.uint64(32)).astype(np.uint32)
        starts, hold = at[:-1][full], np.empty_like(short)
        for k in range(s.values):
            np.bitwise_xor(short, _MASKS[k], out=hold)
            np.multiply(hold, _FACTORS[k], out=hold)
            low[full, k] = np.minimum.reduceat(hold, starts)
    keys = np.zeros((n, s.bands), np.uint64)
    for r in range(s.band_rows):
        keys = mix(keys + low[:, r::s.band_rows].astype(np.uint64) + np.uint64(1))
    keys = mix(keys + np.arange(s.bands, dtype=np.uint64))
    sketch = low.astype(np.uint16)  # 16 bits a value tell values apart but for one chance in 65,536
    return [pa.array(size), pa.array(mark[:, 0].view(np.int64)), pa.array(mark[:, 1].view(np.int64)),
            pa.array([x.tobytes() for x in sketch], pa.binary()), pa.array(parity, pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * s.bands), pa.array(keys.ravel().view(np.int64)))]


def _sketches(column: pa.Array, s: MinHashSettings) -> np.ndarray:
    return utf8(column)[0].view(np.uint16).reshape(-1, s.values)


def _confirmed(pairs: DataFrame, docs: DataFrame, s: MinHashSettings, path: str) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose full shingle sets are similar enough. ``docs`` has (id, text); pairs are kept at ``path``."""
    pairs = saved(pairs, path)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, 1):
            raw, offsets = utf8(group.column(1))
            runs, at = shingles(words(raw, offsets, lower=True), s.shingle_words)
            sets = [np.unique(runs[a:b]).tobytes() for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([group.column(0), pa.array(sets, pa.binary())], ["id", "full"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                shared = np.count_nonzero(both[1:] == both[:-1])
                ok[i] = 100 * shared >= s.percent * (len(x) + len(y) - shared)
            yield batch.select([0, 1]).filter(pa.array(ok))

    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = docs.join(named, "id", "left_semi").mapInArrow(full_sets, "id long, full binary")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("full").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("full").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def _hub_pairs(bands: DataFrame, classes: DataFrame, s: MinHashSettings) -> DataFrame:
    """Each class with the ``hubs`` most similar of the smallest ids of its buckets, as far as signatures agree."""
    hubs = bands.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    pairs = bands.join(hubs, "band").where("id != b").select(F.col("id").alias("a"), "b").distinct()

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok, equal = similar_signatures(_sketches(batch.column(2), s), _sketches(batch.column(3), s), s)
            yield pa.RecordBatch.from_arrays([*batch.select([0, 1]).take(pa.array(ok)).columns, pa.array(-equal)], ["a", "b", "unlike"])

    named = (pairs.join(classes.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
             .join(classes.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
             .select("a", "b", "x", "y").mapInArrow(likely, "a long, b long, unlike long"))
    nearest = named.groupBy("a").agg(F.slice(F.sort_array(F.collect_set(F.struct("unlike", "b"))), 1, s.hubs).alias("b"))  # at most one for each band
    return nearest.select("a", F.explode("b.b").alias("b"))


def _split_pairs(bands: DataFrame, classes: DataFrame, joined: DataFrame, s: MinHashSettings, best: bool) -> DataFrame:
    """Likely pairs of different components that meet in a bucket; with ``best`` only the most similar for each class.

    Members of a bucket are dealt into chunks, and each pair of chunks is one
    block, so a bucket of any size is spread over many small groups.
    """
    own = bands.join(joined.select("id", "component_id"), "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("part"))
    mixed = (own.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"))
             .where("low != high").select("band", F.ceil(F.col("n") / s.block).cast("int").alias("chunks")))
    dealt = own.join(mixed, "band").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(7)), "chunks").cast("int"))
    blocks = dealt.select("band", "id", "part", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    blocks = blocks.select(F.xxhash64("band", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block"), "id", "part")
    rows = blocks.join(classes.select("id", "sketch", "size", "parity"), "id").select("block", "id", "part", "sketch", "size", "parity")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, 0):
            block, ids, part = (batch.column(k).to_numpy() for k in range(3))
            sketch, size = _sketches(batch.column(3), s), batch.column(4).to_numpy()
            parity = utf8(batch.column(5))[0].view(np.uint64).reshape(-1, PARITY_BITS // 64)
            cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
            stop = np.repeat(cuts[1:], np.diff(cuts))
            found = []
            for step in range(1, int(np.diff(cuts).max())):
                x = np.flatnonzero(np.arange(len(block)) + step < stop)
                x = x[part[x] != part[x + step]]
                for cut in range(0, len(x), 8192):
                    p = x[cut: cut + 8192]
                    ok, equal = similar_signatures(sketch[p], sketch[p + step], s)
                    x_ok, y_ok = p[ok], p[ok] + step
                    near = close_enough(size[x_ok], parity[x_ok], size[y_ok], parity[y_ok], s)
                    ok, equal = ok[near], equal[near]
                    found.append(np.stack((ids[p[ok]], ids[p[ok] + step], equal)))
            if found:
                pairs = np.concatenate(found, axis=1)
                if best:
                    pairs = np.concatenate((pairs, pairs[[1, 0, 2]]), axis=1)
                    pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
                    pairs = pairs[:, np.flatnonzero(np.diff(pairs[0], prepend=pairs[0, :1] - 1))]
                pairs = np.unique(np.stack((pairs[:2].max(axis=0), pairs[:2].min(axis=0))), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(likely, "a long, b long").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows equal in an integer column are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(column)[-1].as_py() != keys[0]:
            ready = [*held, batch.slice(0, cut)]
            yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def minhash_dedup(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: MinHashSettings = MinHashSettings()) -> DataFrame:
    """Group near-duplicate documents and keep the smallest id of each group.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs``. Letters A-Z count as a-z. A text of fewer than five words has its
    whole sequence as its one shingle; null and blank texts have none, link with
    nothing and are kept. Rows that share an id are kept or dropped together.
    A row without an id is kept, in a group of no id. Other columns are ignored.
    ``doc_id`` must be an integer column.
    """
    s, folder = settings, job_folder(docs.sparkSession, "near-duplicates")
    own = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, 1):
            yield pa.RecordBatch.from_arrays([group.column(0), *_signatures(group.column(1), s)],
                                             ["id", "size", "mark", "mark2", "sketch", "parity", "bands"])

    signed = saved(own.mapInArrow(sign, "id long, size long, mark long, mark2 long, sketch binary, parity binary, bands array<long>"), f"{folder}/signed")
    linkable = signed.where("size > 0 and id is not null")
    firsts = linkable.groupBy("size", "mark", "mark2").agg(F.min("id").alias("first"))
    members = saved(linkable.select("id", "size", "mark", "mark2").join(firsts, ["size", "mark", "mark2"]).select("id", "first").distinct(),
                    f"{folder}/members")
    classes = linkable.join(members.where("id = first").select("id"), "id", "left_semi").dropDuplicates(["id"])
    bands = classes.select("id", F.explode("bands").alias("band"))

    joined = components(saved(_confirmed(_hub_pairs(bands, classes, s), own, s, f"{folder}/pairs=1"), f"{folder}/links=1"), "near-duplicates-hubs")
    for search, best in ((2, True), (3, False)):
        found = saved(_confirmed(_split_pairs(bands, classes, joined, s, best), own, s, f"{folder}/pairs={search}"), f"{folder}/links={search}")
        known = joined.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
        joined = components(known.union(found), f"near-duplicates-{search}")
    copies = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    every = joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(copies)
    found = components(every, "near-duplicates")
    return (signed.select("id", "size").join(found, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return minhash_dedup(read_table(spark, tables_dir, "documents"))
