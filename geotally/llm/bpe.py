"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

Texts are cut by a split pattern, and the distinct pieces of a task's share of
the corpus are laid out as one long row of tokens. An inverted index holds, for
every rank, the positions of the token pairs that merge at that rank. Merges are
applied in rank order, each to all of its positions, and only the pairs next to
a merge are looked up again. The ids equal those of piece-by-piece encoding.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.text import grouped, utf8
from geotally.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a task remembers; it starts afresh beyond them.
REMEMBERED_PIECES = 200_000
#: Text gathered before a replay: more text shares each merge among more words.
ENCODE_BYTES = 4 << 20


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one ``base64-token rank`` pair per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Merges:
    """A vocabulary prepared for replaying merges and for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(tokens) + 1
        listed = [tokens.get(i, b"") for i in range(self.width)]
        self.token_bytes = np.frombuffer(b"".join(listed), np.uint8)
        self.token_at = np.concatenate(([0], np.cumsum([len(t) for t in listed])))
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.width + right)
                    values.append(rank)
        order = np.argsort(keys) if keys else np.empty(0, np.int64)
        self.keys = np.array(keys, np.int64)[order]
        self.values = np.array(values, np.int64)[order]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which each token pair merges, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.values[at], -1)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty pieces in one row, and the offsets of each piece."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        edges = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(ids)
        after, before = np.arange(1, n + 2), np.arange(-1, n + 1)  # neighbours; n and -1 stand for none
        after[edges[1:] - 1] = n
        before[edges[:-1]] = -1
        rank = np.full(n + 1, -1)
        alive = np.ones(n, bool)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Look up the pairs that start at these positions and file them under their ranks."""
            right = after[at]
            has = right < n
            rank[at[~has]] = -1
            at, right = at[has], right[has]
            found = self.rank_of(ids[at], ids[right])
            rank[at] = found
            at, found = at[found >= 0], found[found >= 0]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for a, b, r in zip(cuts, cuts[1:], found[cuts[:-1]].tolist()):
                if r in index:
                    index[r].append(at[a:b])
                else:
                    index[r] = [at[a:b]]
                    heapq.heappush(waiting, r)

        enter(np.arange(n))
        while waiting:
            r = heapq.heappop(waiting)
            at = index.pop(r)
            at = np.sort(np.concatenate(at) if len(at) > 1 else at[0])
            at = at[alive[at] & (rank[at] == r)]
            at = at[np.concatenate(([True], at[1:] != at[:-1]))[: len(at)]]
            if not len(at):
                continue
            right = after[at]
            if len(at) > 1 and (right[:-1] == at[1:]).any():  # a run such as "aaa": every other pair, from the left
                taken, last = [], -1
                for i, (x, y) in enumerate(zip(at.tolist(), right.tolist())):
                    if x != last:
                        taken.append(i)
                        last = y
                left_over = np.delete(at, taken)
                at, right = at[taken], right[taken]
            else:
                left_over = at[:0]
            ids[at] = r
            alive[right] = False
            rank[right] = -1
            after[at] = after[right]
            follow = after[at]
            before[follow[follow < n]] = at[follow < n]
            previous = before[at]
            fresh = previous >= 0
            fresh[1:] &= previous[1:] != at[:-1]
            enter(np.concatenate((at, previous[fresh], left_over[alive[left_over]])))
        sums = np.concatenate(([0], np.cumsum(alive)))
        return ids[alive], sums[edges]


@lru_cache(maxsize=2)
def _merges(data: bytes) -> Merges:
    return Merges(parse_ranks(data))


def spread(values: np.ndarray, at: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the runs ``values[at[i]:at[i + 1]]`` of all wanted i end to end; also gives where each ends up."""
    start, length = at[wanted], at[wanted + 1] - at[wanted]
    ends = np.concatenate(([0], np.cumsum(length)))
    return values[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)], ends


class Encoder:
    """Encodes groups of texts, remembering the pieces it has met."""

    def __init__(self, merges: Merges, pattern: str = SPLIT_PATTERN):
        self.merges = merges
        self.split = regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.at = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one row, and the offsets of each text."""
        cut = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        counts = np.array([len(x) for x in cut], np.int64)
        every = list(chain.from_iterable(cut))
        piece = np.fromiter(map(self.known.get, every, repeat(-1)), np.int64, len(every))
        unknown = np.flatnonzero(piece < 0).tolist()
        if unknown:
            fresh = list({every[i] for i in unknown})
            ids, at = self.merges.replay([p.encode() for p in fresh])
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.at = np.concatenate((self.at, self.at[-1] + at[1:]))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            piece[unknown] = [self.known[every[i]] for i in unknown]
        ids, ends = spread(self.ids, self.at, piece)
        return ids, ends[np.concatenate(([0], np.cumsum(counts)))]


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of a text column as ``array<int>``; a column of that name is replaced.

    ``ranks`` is the content of a vocabulary file. Null and empty texts give an
    empty array. Special tokens are ordinary text.
    """
    rest = [c for c in docs.columns if c.lower() != ids.lower()]
    own = docs.select(*(docs[c] for c in rest))
    column = rest.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_merges(ranks), pattern)
        for group in grouped(batches, column, ENCODE_BYTES):
            found, at = encoder.encode([t or "" for t in group.column(column).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*group.columns, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found, pa.int32()))], [*rest, ids])

    return own.mapInArrow(run, own.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; a column of that name is replaced. Null ids give no bytes."""
    rest = [c for c in docs.columns if c.lower() != decoded.lower()]
    own = docs.select(*(docs[c] for c in rest))
    column = rest.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                own = part.column(column)
                counts = own.value_lengths().fill_null(0).to_numpy()
                data, ends = spread(merges.token_bytes, merges.token_at, own.flatten().to_numpy().astype(np.int64))
                at = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
                out = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(at), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, out], [*rest, decoded])

    return own.mapInArrow(run, own.withColumn(decoded, F.lit(None).cast("binary")).schema)


def read_ranks(path: str) -> bytes:
    """Content of a vocabulary file on the machine that starts the job."""
    with open(path, "rb") as f:
        return f.read()


def default_vocabulary() -> str:
    """Path of the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents; their token counts and digests of ids and decoded bytes.

    ``vocabulary`` is the path of a rank file, by default :func:`default_vocabulary`.
    """
    ranks = read_ranks(vocabulary or default_vocabulary())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = decode(encode(docs, ranks).drop("text"), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
