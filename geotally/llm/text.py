"""Vectorised words and word shingles of Arrow text columns.

A word is a maximal run of bytes other than the six ASCII white-space
characters. UTF-8 never uses those bytes inside a longer character, so words
can be cut from raw bytes. Words and shingles are compared by 64-bit hashes:
two different words of one document meet with a chance of about 1e-19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for step in (_STEP, _STEP_INVERSE):
        p = np.full(size, step, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None and at[-1] > at[0] else np.empty(0, np.uint8)
    return raw, at - at[0]


def grouped(batches: Iterator[pa.RecordBatch], column: int, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a text column has about ``size`` bytes in each; a longer text stands alone."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of a group of texts; those of text i are ``at[i]`` to ``at[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    at: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.at)


def words(raw: np.ndarray, offsets: np.ndarray, lower: bool = False, letters: np.ndarray = IS_WORD) -> Words:
    """Find and hash the words of texts given as bytes and offsets.

    ``lower`` maps A-Z to a-z. ``letters`` says which of the 256 bytes belong to words.
    """
    inside = letters[raw]
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(raw), bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    size = max(1 << 21, 1 << int(len(raw)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(start, end, np.searchsorted(start, offsets), hashes)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the offsets of each text's runs (none for shorter texts)."""
    n = len(w.hashes) - size + 1
    counts = np.maximum(w.counts - size + 1, 0)
    at = np.concatenate(([0], np.cumsum(counts)))
    if n <= 0 or not at[-1]:
        return np.empty(0, np.uint64), at
    out = w.hashes[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += w.hashes[k: n + k]
    whole = np.ones(n, bool)
    for cut in w.at[1:-1]:
        whole[max(0, cut - size + 1): cut] = False
    return mix(out[whole]), at


def shingles(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`windows`, but a text with some words and fewer than ``size`` has its whole sequence as one."""
    out, at = windows(w, size)
    short = np.flatnonzero((w.counts > 0) & (w.counts < size))
    if not len(short):
        return out, at
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = w.counts[short] > k
        whole[has] = whole[has] * _STEP + w.hashes[w.at[short[has]] + k]
    whole = mix(whole + w.counts[short].astype(np.uint64))
    return np.insert(out, at[short], whole), at + np.concatenate(([0], np.cumsum((w.counts > 0) & (w.counts < size))))
