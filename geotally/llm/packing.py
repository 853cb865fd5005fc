"""Pack documents into training sequences, neighbours in content side by side.

Each token stands for a fixed direction drawn from its hash, and a document for
the mean direction of its tokens, projected to a few dimensions. Measured against
the whole corpus, that gives every document a cell of a fine grid, and the cell's
place on a Hilbert curve. Along the curve documents with similar words are close,
so they are laid end to end in that order and cut wherever a sequence is full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.bpe import ENCODE_BYTES, SPLIT_PATTERN, parse_ranks, read_ranks
from geotally.llm.order import running_totals
from geotally.llm.text import grouped
from geotally.session import job_folder
from geotally.sources.tables import read_table, saved


@dataclass(frozen=True)
class PackingSettings:
    """Sequences of ``length`` tokens. ``end`` is the id that ends every document. The curve runs through
    ``dimensions`` dimensions of ``2 ** bits`` cells each."""

    length: int = 2048
    end: int = 1
    dimensions: int = 4
    bits: int = 15


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def directions(tokens: int, dimensions: int) -> np.ndarray:
    """A fixed random direction for each token id."""
    return np.random.Generator(np.random.PCG64(40_127)).standard_normal((tokens, dimensions), dtype=np.float32)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell numbers (below ``2 ** bits``) on a Hilbert curve.

    Cells that follow each other on the curve are neighbours in the grid.
    """
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for shift in range(bits - 1, 0, -1):  # undo, from the coarsest level, how each cube's curve is turned
        side = 1 << shift
        for i in range(n):
            upper = (x[i] & side) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & (side - 1))
            x[0] ^= np.where(upper, side - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> shift) & 1)
    return key


def sequence_starts(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one start: the rest is cut into powers of two, which need no padding."""
    at, rest, out = total - total % length, total % length, []
    while rest:
        out.append(at)
        size = 1 << (rest.bit_length() - 1)
        at, rest = at + size, rest - size
    return out


def _encoded(docs: DataFrame, ranks: bytes, s: PackingSettings, pattern: str) -> DataFrame:
    """Token ids of ``(id, text)`` rows, two or four bytes each, with their number and mean direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, pattern)
        table = directions(max(encoding.n_vocab, s.end + 1), s.dimensions)
        kind = np.dtype("<u2" if len(table) <= 1 << 16 else "<u4")
        for group in grouped(batches, 1, ENCODE_BYTES):
            found = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in group.column(1).to_pylist()]
            at = np.cumsum([0, *(len(x) + 1 for x in found)])
            ids = np.full(at[-1], s.end, kind)
            for x, start in zip(found, at):
                ids[start: start + len(x)] = x
            sums = np.stack([np.add.reduceat(table[:, k][ids], at[:-1], dtype=np.float64) for k in range(s.dimensions)], axis=1)
            counts = np.diff(at)
            data = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((at * kind.itemsize).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([group.column(0), data, pa.array(counts), pa.array((sums / counts[:, None]).tolist(), pa.list_(pa.float64()))],
                                             ["id", "ids", "n", "v"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, ids binary, n long, v array<double>")


def _curve_keys(places: DataFrame, s: PackingSettings) -> DataFrame:
    """Hilbert key of ``(row, n, v)`` rows, measured by the mean and spread of ``v`` over all rows."""
    each = [F.col("v")[k] for k in range(s.dimensions)]
    figures = places.agg(*(F.avg(c) for c in each), *(F.stddev_pop(c) for c in each)).first()
    mean, spread = (np.array([x or 0.0 for x in part]) for part in (figures[: s.dimensions], figures[s.dimensions:]))
    spread[spread == 0] = 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = (batch.column(2).flatten().to_numpy().reshape(-1, s.dimensions) - mean) / spread
            share = 1 / (1 + np.exp(-1.702 * z))  # near the share of a normal distribution below z, so cells fill evenly
            cells = np.minimum((share * (1 << s.bits)).astype(np.int64), (1 << s.bits) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(hilbert_keys(cells, s.bits))], ["row", "n", "curve"])

    return places.mapInArrow(run, "row long, n long, curve long")


def pack_documents(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", settings: PackingSettings = PackingSettings(),
                   pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Cut documents into pieces that fill sequences, and place the pieces.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    ``ids`` (little-endian numbers of 4 bytes) are the document's tokens from
    ``start`` on, and they lie in the sequence from ``offset`` on. Every
    sequence is full but for at most eleven short ones at the end, whose lengths
    are powers of two. ``ranks`` is the content of a vocabulary file. Null and
    empty texts consist of the end id alone; texts of any length are cut like
    others. Repeated rows are packed each on their own. Other columns are
    ignored, and no rows give no pieces.
    """
    s, folder = settings, job_folder(docs.sparkSession, "packing")
    own = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    encoded = saved(_encoded(own, ranks, s, pattern).withColumn("row", F.monotonically_increasing_id()), f"{folder}/encoded")
    keyed = saved(_curve_keys(encoded.select("row", "n", "v"), s), f"{folder}/keys")
    placed = running_totals(keyed, ["curve", "row"], f"{folder}/order", amount="n", before="at")
    total = keyed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    full = total // s.length
    short = np.array([*sequence_starts(total, s.length), total])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, (data, n, at) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                data = data.as_buffer()
                ids = np.frombuffer(data, f"<u{data.size // n}").astype("<u4")
                start = 0
                while start < n:
                    here = at + start
                    if here < full * s.length:
                        sequence, offset = divmod(here, s.length)
                        room = s.length - offset
                    else:
                        k = int(np.searchsorted(short, here, side="right")) - 1
                        sequence, offset, room = full + k, here - int(short[k]), int(short[k + 1]) - here
                    size = min(room, n - start)
                    out.append((i, start, size, ids[start: start + size].tobytes(), n, sequence, offset))
                    start += size
            if out:
                of, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *(pa.array(c) for c in rest)],
                                                 ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (encoded.select("id", "ids", "n", "row").join(placed.select("row", "at"), "row").select("id", "ids", "n", "at")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Put the pieces of :func:`pack_documents` together: ``sequence_id`` and its ``ids``."""
    return (pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda out, part: F.concat(out, part["ids"])).alias("ids")))


def default_vocabulary() -> str:
    """Path of the 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of the whole ``documents`` table, with a checksum in place of the ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_ranks(vocabulary or default_vocabulary()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
