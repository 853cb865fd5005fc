from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from geotally.llm.bpe import read_ranks
from geotally.llm.packing import PackingSettings, default_vocabulary, hilbert_keys, pack_documents, sequence_starts, sequences
from tests.llm.support import DOCS, odd_documents


def test_hilbert_keys_visit_every_cell_by_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_the_rest_is_cut_into_powers_of_two():
    assert sequence_starts(2048 * 3, 2048) == [] and sequence_starts(0, 2048) == []
    assert sequence_starts(2048 + 1024 + 5, 2048) == [2048, 3072, 3076]


def test_pieces_hold_every_token_once_and_fill_sequences(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as id", "2 as n", "3 as ids")
    settings = PackingSettings(length=64, end=1)
    pieces = pack_documents(docs, read_ranks(default_vocabulary()), settings=settings)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(((r[0] is not None, r[0] or 0), tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1]) for r in rows)
    found = pieces.collect()
    texts: dict = {}
    for r in sorted(found, key=lambda r: r.start):
        texts.setdefault((r.doc_id is not None, r.doc_id or 0), []).append(r)
    for key, own in texts.items():
        ids = sorted(i for r in own for i in np.frombuffer(r.ids, "<u4").tolist())
        assert ids == sorted(i for k, t in want if k == key for i in t)
        assert sum(r.length for r in own) == sum(len(t) for k, t in want if k == key)
        if sum(k == key for k, _ in want) == 1:
            whole = next(t for k, t in want if k == key)
            assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == whole
            assert {r.doc_tokens for r in own} == {len(whole)} and own[0].start == 0
    joined = {r.sequence_id: bytes(r.ids) for r in sequences(pieces).collect()}
    sizes = [len(joined[k]) // 4 for k in sorted(joined)]
    assert sorted(joined) == list(range(len(joined))) and sum(sizes) == sum(len(t) for _, t in want)
    assert all(n == 64 or n & (n - 1) == 0 for n in sizes) and sum(n < 64 for n in sizes) <= 6
    for r in found:
        assert joined[r.sequence_id][4 * r.offset: 4 * (r.offset + r.length)] == bytes(r.ids)


def test_similar_documents_are_packed_side_by_side(spark):
    topics = [["red", "green", "blue", "black"], ["one", "seven", "nine", "twelve"], ["oak", "pine", "birch", "maple"]]
    rows = [(i, " ".join(np.random.default_rng(i).choice(topics[i % 3], 60).tolist())) for i in range(300)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), read_ranks(default_vocabulary()), settings=PackingSettings(length=256))
    order = [r.doc_id % 3 for r in sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))]
    assert np.mean(np.diff(order) == 0) > 0.9


def test_no_documents_give_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], DOCS), read_ranks(default_vocabulary())).collect() == []
