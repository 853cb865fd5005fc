"""Find license notices in documents.

MinHash signatures of overlapping text windows retrieve the license texts that a
window may hold, and exact containment of the license's word shingles confirms
them. Windows are as long as the license text they are meant for. Short notices,
such as "licensed under the MIT License", are read by their grammar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geotally.llm.license_texts import AFTER, BEFORE, LEAD_WORDS, LICENSE_TEXTS, named_licenses
from geotally.llm.text import Words, grouped, shingles, utf8, words
from geotally.sources.tables import read_table

#: Bytes of words: digits, letters, and all characters beyond ASCII. Punctuation and case differ between copies of a notice.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = True
LETTERS[0x80:] = True

SHINGLE_WORDS = 5
_LEADS = words(*utf8(pa.array(LEAD_WORDS)), True, LETTERS).hashes


@dataclass(frozen=True)
class LicenseSettings:
    """A notice matches when at least ``percent`` of its shingles stand close together.

    A window that covers a passage with 75 % of a license's shingles has a
    similarity of at least 0.4 to it, so that 32 bands of one value miss it
    with a chance below 1e-7.
    """

    percent: int = 75
    bands: int = 32


_DRAW = np.random.Generator(np.random.PCG64(40_507))
_MASKS = _DRAW.integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)
_FACTORS = _DRAW.integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class Template:
    name: str
    parts: np.ndarray
    lows: np.ndarray
    needs: tuple[str, ...] = ()

    @property
    def stride(self) -> int:
        """A power of two, so that templates of similar length share the work."""
        return 1 << max(0, (len(self.parts) // 4).bit_length() - 1)

    @property
    def strides(self) -> int:
        """Window length in strides: long enough to cover the whole text wherever it starts."""
        return -(-(len(self.parts) + self.stride - 1) // self.stride)


def _plain(text: str) -> str:
    """Words in lower case between single spaces."""
    return f" {re.sub('[^0-9a-z\x80-\U0010ffff]+', ' ', re.sub('[A-Z]+', lambda m: m[0].lower(), text)).strip()} "


def _hashed(short: np.ndarray, band: int) -> np.ndarray:
    return (short ^ _MASKS[band]) * _FACTORS[band]


def templates(texts: Sequence[tuple[str, str]], s: LicenseSettings) -> list[Template]:
    out = []
    for name, text in texts:
        raw, offsets = utf8(pa.array([text]))
        parts = np.unique(shingles(words(raw, offsets, True, LETTERS), SHINGLE_WORDS)[0])
        if not len(parts):
            raise ValueError(f"the text of license {name} has no words")
        short = (parts >> np.uint64(32)).astype(np.uint32)
        out.append(Template(name, parts, np.array([_hashed(short, k).min() for k in range(s.bands)]),
                            tuple(_plain(x) for x in re.findall(r"\[(.*?)\]", text, re.DOTALL))))
    return out


def candidates(runs: np.ndarray, known: Sequence[Template], s: LicenseSettings) -> list[tuple[int, np.ndarray]]:
    """Templates and the first shingles of the windows that share a band with them."""
    short = (runs >> np.uint64(32)).astype(np.uint32)
    lengths = sorted({(t.stride, t.strides) for t in known})
    found: dict[int, list[np.ndarray]] = {}
    for band in range(s.bands):
        values = _hashed(short, band)
        lowest = {n: np.minimum.reduceat(values, np.arange(0, len(values), n)) for n in {n for n, _ in lengths}}
        for stride, strides in lengths:
            blocks = lowest[stride]
            low = blocks.copy()
            for k in range(1, min(strides, len(blocks))):
                np.minimum(low[:-k], blocks[k:], out=low[:-k])
            for i, t in enumerate(known):
                if (t.stride, t.strides) == (stride, strides) and len(hit := np.flatnonzero(low == t.lows[band])):
                    found.setdefault(i, []).append(hit * stride)
    return [(i, np.unique(np.concatenate(at))) for i, at in found.items()]


def passages(runs: np.ndarray, template: Template, percent: int) -> list[tuple[int, int, float]]:
    """First and last shingle, and containment, of each passage of one text that holds enough of the template."""
    at = np.flatnonzero(np.isin(runs, template.parts))
    if not len(at):
        return []
    n, out = len(template.parts), []
    for own in np.split(at, np.flatnonzero(np.diff(at) >= SHINGLE_WORDS + n // 4) + 1):
        share = len(np.unique(runs[own]))
        if 100 * share >= percent * n:
            out.append((int(own[0]), int(own[-1]), share / n))
    return out


def short_notices(raw: np.ndarray, w: Words) -> Iterator[tuple[int, str, int, int, int]]:
    """Text, license, first and last byte, and number of words of each notice that names a license."""
    for i in np.flatnonzero(np.isin(w.hashes, _LEADS)).tolist():
        d = int(np.searchsorted(w.at, i, side="right")) - 1
        first, last = max(i - BEFORE, int(w.at[d])), min(i + AFTER, int(w.at[d + 1])) - 1
        begin = int(w.start[first])
        text = raw[begin: int(w.end[last]) + (last + 1 < w.at[d + 1])].tobytes().decode("latin-1")  # one character a byte
        for k in range(first, i + 1):
            found = list(named_licenses(text, int(w.start[k]) - begin))
            for name, a, b in found:
                yield d, name, begin + a, begin + b, int(np.searchsorted(w.start, begin + b) - np.searchsorted(w.start, begin + a))
            if found:
                break


def best(found: list[tuple]) -> list[tuple]:
    """Of overlapping notices ``(text, first byte, end, ..., matched)`` the one with most matched words and highest share."""
    kept: list[tuple] = []
    for row in sorted(found, key=lambda r: (r[0], -r[-1], -r[-2], r[1])):
        if not any(row[0] == k[0] and row[1] < k[2] and k[1] < row[2] for k in kept):
            kept.append(row)
    return sorted(kept)


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", texts: Sequence[tuple[str, str]] = LICENSE_TEXTS,
                  settings: LicenseSettings = LicenseSettings()) -> DataFrame:
    """License notices in whole texts: ``doc_id, license, start, end, containment``.

    ``start`` and ``end`` are character positions, the end not included. Case
    and punctuation don't count. Documents without a notice, null texts among
    them, give no rows; repeated rows each give theirs. Where notices overlap,
    the best match is reported. A license named without the version that its
    SPDX id needs is reported as ``LicenseRef-``. Other columns are ignored.
    """
    s = settings
    known = templates(texts, s)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, 1):
            raw, offsets = utf8(group.column(1))
            w = words(raw, offsets, True, LETTERS)
            runs, at = shingles(w, SHINGLE_WORDS)
            if not len(runs):
                continue
            rows = [(d, a, b, name, 1.0, n) for d, name, a, b, n in short_notices(raw, w)]
            for i, starts in candidates(runs, known, s):
                reach = starts + known[i].stride * known[i].strides
                first = np.searchsorted(at, starts, side="right") - 1
                last = np.searchsorted(at, np.minimum(reach, len(runs)), side="left")
                for d in np.unique(np.concatenate([np.arange(a, b) for a, b in zip(first, last)])).tolist():
                    for a, b, share in passages(runs[at[d]: at[d + 1]], known[i], s.percent):
                        begin = int(w.start[w.at[d] + a])
                        end = int(w.end[min(w.at[d] + b + SHINGLE_WORDS, w.at[d + 1]) - 1])
                        plain = _plain(raw[begin:end].tobytes().decode())
                        if all(x in plain for x in known[i].needs):
                            rows.append((d, begin, end, known[i].name, share, round(share * len(known[i].parts)) + SHINGLE_WORDS - 1))
            if rows:
                rows = best(rows)
                d, begin, end, name, share, _ = zip(*rows)
                begin, end = ([len(raw[offsets[i]: x].tobytes().decode()) for i, x in zip(d, of)] for of in (begin, end))
                yield pa.RecordBatch.from_arrays([group.column(0).take(pa.array(d)), pa.array(name), pa.array(begin), pa.array(end), pa.array(share)],
                                                 ["doc_id", "license", "start", "end", "containment"])

    own = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(find, f"doc_id {kind}, license string, start long, end long, containment double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
