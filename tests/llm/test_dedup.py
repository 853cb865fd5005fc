from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm.components import components
from geotally.llm.embedding_dedup import PolytopeSettings, embedding_dedup
from geotally.llm.line_dedup import RARITY_SLOTS, _frequency, repeated_lines, without_repeated_lines
from geotally.llm.minhash_dedup import PARITY_BITS, MinHashSettings, close_enough, least_matches, minhash_dedup
from tests.llm.support import DOCS, groups, odd_documents, shingle_set


def test_components_match_union_of_links(spark):
    links = [(5, 4), (4, 3), (9, 8), (3, 1), (8, 7), (7, 7), (None, 2), (20, 21), (21, 22), (22, 20), (1, 5)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {3: 1, 4: 1, 5: 1, 8: 7, 9: 7, 21: 20, 22: 20}
    chain = [(i, i + 1) for i in range(60)]
    assert {r.component_id for r in components(spark.createDataFrame(chain, "x long, y long")).collect()} == {0}


@pytest.mark.parametrize("settings", [MinHashSettings(), MinHashSettings(hubs=1, block=2)])
def test_near_duplicate_documents_match_all_pairs(spark, settings):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as size", "2 as id")
    found = minhash_dedup(docs, settings=settings).collect()
    sets = {r[0]: shingle_set(r[1]) for r in rows if r[0] is not None}
    want = groups(sets)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_signature_bounds_keep_similar_pairs():
    least = least_matches(128, 16, 75, 1e-6)
    assert list(least) == sorted(least) and least[0] < 12 and 60 < least[-1] < 96


def test_parity_sketches_keep_similar_pairs():
    draw = np.random.default_rng(2)
    for shared, own in ((300, 50), (300, 49), (300, 90), (3, 1)):
        sets = [draw.integers(0, 1 << 60, shared)] * 2
        sets = [np.concatenate((x, draw.integers(0, 1 << 60, own))) for x in sets]
        bits = [np.packbits(np.bincount(x % PARITY_BITS, minlength=PARITY_BITS) & 1).view(np.uint64)[None, :] for x in sets]
        size = np.array([shared + own])
        assert close_enough(size, bits[0], size, bits[1], MinHashSettings())[0] or 100 * shared < 75 * (shared + 2 * own)
    assert not close_enough(np.array([390]), bits[0] ^ bits[0], np.array([390]), ~(bits[0] ^ bits[0]), MinHashSettings())[0]


def test_near_duplicate_documents_of_no_rows(spark):
    assert minhash_dedup(spark.createDataFrame([], DOCS)).collect() == []


def _expected_lines(rows):
    lines = sorted({(i, n, line) for i, t, *_ in rows if i is not None and t for n, line in enumerate(t.split("\n")) if line.strip(" \t\x0b\x0c\r")})
    sets = [shingle_set(x[2], lower=False) for x in lines]
    gone = set()
    for j, (i, n, _) in enumerate(lines):
        if any(100 * len(sets[j] & s) >= 75 * len(sets[j] | s) for s in sets[:j]):
            gone.add((i, n))
    return gone


def test_repeated_lines_match_all_pairs(spark):
    rows = [r for r in odd_documents() if r[0] != 23] + [(100, "a b c d e f g h i j k l\nx", None, None, 1), (101, "x\na b c d e f g h i j k z", None, None, 1), (102, "x", None, None, 1)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as key", "2 as line_no")
    found = repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in found} == _expected_lines(rows)
    assert all((r.first_doc_id, r.first_line_no) < (r.doc_id, r.line_no) for r in found)
    left = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert left[100] == "a b c d e f g h i j k l\nx" and 101 not in left and 102 not in left and left[17] is None and left[18] == ""
    assert repeated_lines(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_lines_of_rows_in_any_order(spark):
    texts = {}
    for k in range(20):
        words = [f"w{k}x{i}" for i in range(40)]
        middle = words[:36] + [f"y{k}x{i}" for i in range(4)]
        last = [f"z{k}x{i}" for i in range(4)] + middle[4:]
        texts |= {k: words, 100 + k: middle, 200 + k: last, 300 + k: middle}
    rows = [(i, " ".join(w), None, None, None) for i, w in sorted(texts.items(), reverse=True)]
    found = repeated_lines(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()
    assert {(r.doc_id, r.line_no) for r in found} == _expected_lines(rows) == {(i, 0) for i in texts if i >= 100}


def test_repeated_lines_near_the_threshold(spark):
    """Lines of made-up words that keep more or less of one of five bases, so that similarities lie on both sides of 75 %."""
    rows = []
    for k in range(150):
        size, cut = 8 + 9 * (k % 5), k // 5 % 15
        words = [f"b{k % 5}x{i}" for i in range(cut, size)] + [f"own{k}x{i}" for i in range(k % 4)]
        rows.append((k, " \t".join(words) + "\nshared passage of quite a few words that all of them hold " + " ".join(words[:3]), None, None, None))
    rows += [(3, "another text of a repeated id\n" + rows[8][1], None, None, None), rows[7]]
    found = repeated_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.line_no) for r in found} == _expected_lines(rows)


def test_embeddings_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(40, 24))
    x = np.concatenate((x, x[:10] + 0.05 * draw.normal(size=(10, 24)), np.repeat(x[:1], 30, 0) + 0.08 * draw.normal(size=(30, 24)), x[3:4], 2 * x[4:5]))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0]), (None, x[0].tolist()), (0, x[0].tolist())]
    rows = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "2 as id")
    for settings in (PolytopeSettings(), PolytopeSettings(block=8)):
        found = embedding_dedup(rows, settings=settings).collect()
        assert len(found) == len(x) + len(odd)
        low = groups({i: frozenset([i]) for i in range(len(x))}, 101)
        for _ in range(len(x)):
            low = {i: min([low[i], *(low[j] for j in np.flatnonzero(near[i]).tolist())]) for i in low}
        for r in found:
            if r.vec_id is None or r.vec_id >= 1000:
                assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
            else:
                assert (r.n_links, r.component_id) == (near[r.vec_id].sum(), low[r.vec_id])


def test_token_frequencies_take_little_memory_of_the_driver(spark):
    word = F.xxhash64("id").cast("string")
    lines = spark.range(400_000).groupBy(F.floor(F.col("id") / 20)).agg(F.concat_ws(" ", F.collect_list(word), F.lit("a b c d e f")).alias("words"))
    tracemalloc.start()
    try:
        levels = _frequency(lines)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(levels) == RARITY_SLOTS and max(levels) == 13  # runs of the last six words come 20,000 times, a slot has 1.7 tokens otherwise
    assert most < 30_000_000
