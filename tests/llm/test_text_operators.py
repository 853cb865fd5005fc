from __future__ import annotations

import gzip
import hashlib
import os
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from geotally.llm import bpe, quality_rules as rules
from geotally.llm.license_texts import LICENSE_TEXTS
from geotally.llm.licenses import find_licenses
from geotally.llm.mixing import mix_sources, poisson_table
from geotally.llm.perplexity import PerplexitySettings, perplexity_filter
from geotally.llm.sharding import shard_documents, with_shards
from geotally.llm.warc import normalise_archives, read_records, write_archives
from tests.llm.support import DOCS, SPACES, odd_documents, prose


def _rule_figures(text):
    text = text or ""
    words = [w for w in SPACES.split(text) if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    runs = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    twice = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if twice[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_rules_match_plain_counts(spark):
    rows = [*odd_documents(), (200, "#a $$ | b\n" * 5, None, None, None), (201, prose(5, 50).upper(), None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as n_words")
    found = {r.doc_id: r for r in rules.quality_rules(docs).collect()}
    for i, text, *_ in rows:
        want, r = _rule_figures(text), found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert found[3].kept and not found[200].kept and not found[201].kept and not found[24].kept
    assert rules.quality_rules(spark.createDataFrame([], DOCS)).collect() == []


def test_cascade_gives_one_verdict_in_any_order():
    import pyarrow as pa
    column = pa.array([r[1] for r in odd_documents()])
    assert (rules.cascade(column, rules.RULES) == rules.cascade(column, rules.RULES[::-1])).all()
    assert {m.name for m in rules.measure(column)} == {r.name for r in rules.RULES}


def test_token_ids_match_the_tokenizer_and_decode_to_the_text(spark):
    data = bpe.read_ranks(bpe.default_vocabulary())
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(data), special_tokens={})
    rows = [*odd_documents(), (300, "aaaaaaa hahahahaha <|endoftext|>\r\n\t  x  ", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as ids", "2 as decoded")
    found = bpe.decode(bpe.encode(docs, data), data)
    assert sorted(found.columns) == sorted(docs.columns)
    for r in found.collect():
        assert r.ids == plain.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_license_notices(spark):
    notice = "LICENSED under the Apache License -- version 2.0"
    rows = [(1, f"{prose(1, 80)} é {notice}. {prose(2, 50)}", 0), (2, "Released under the MIT License.", 0), (3, prose(3, 200), 0), (4, None, 0), (5, "", 0),
            (6, "x. Released under the MIT License.\n" * 2, 0), (7, "Released under the new MIT License.", 0)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license int")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (2, "MIT"), (6, "MIT"), (6, "MIT")]
    one = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][one.start: one.end] == notice


def test_license_versions_and_variants(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = next(text for name, text in LICENSE_TEXTS if name == "BSD-2-Clause")
    notices = {
        gnu.format("GNU General Public License", 2): ["GPL-2.0-or-later"],
        gnu.format("GNU General Public License", 3): ["GPL-3.0-or-later"],
        gnu.format("GNU Affero General Public License", 3): ["AGPL-3.0-or-later"],
        gnu.format("GNU Lesser General Public License", 3): ["LGPL-3.0-or-later"],
        gnu.format("GNU Lesser General Public License", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("GNU General Public License", 7): [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0-only"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "It is distributed under the GPLv2+.": ["GPL-2.0-or-later"],
        "Released under the terms of the GNU LGPL v2.1 or later.": ["LGPL-2.1-or-later"],
        "This project is licensed under the MIT License": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
        "License: BSD-3-Clause": ["BSD-3-Clause"],
        bsd: ["BSD-2-Clause"],
        next(text for name, text in LICENSE_TEXTS if name == "BSD-3-Clause"): ["BSD-3-Clause"],
        next(text for name, text in LICENSE_TEXTS if name == "Apache-2.0"): ["Apache-2.0"],
        next(text for name, text in LICENSE_TEXTS if name == "MPL-2.0"): ["MPL-2.0"],
        next(text for name, text in LICENSE_TEXTS if name == "CC0-1.0"): ["CC0-1.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Available under the BSD license.": ["LicenseRef-BSD"],
        "We discussed the MIT License under the old tree.": [],
    }
    rows = [(i, f"{prose(i, 40)} é. {text} {prose(i + 50, 40)}") for i, text in enumerate(notices)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert {text: [r.license for r in found if r.doc_id == i] for i, text in enumerate(notices)} == notices


def test_shards_are_even_gapless_and_stable(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id % 7 = 0, null, concat('é', id)) as text", "1 as shard")
    found = shard_documents(rows, 8).collect()
    shards = Counter(r.shard for r in found)
    assert set(shards) == set(range(8)) and max(shards.values()) < 1.2 * min(shards.values())
    for k, n in shards.items():
        assert sorted(r.slot for r in found if r.shard == k) == list(range(n))
    assert all(r.grown_shard in (r.shard, 8) for r in found) and any(r.grown_shard == 8 for r in found)
    for r in found:
        data = b"" if r.doc_id % 7 == 0 else f"é{r.doc_id}".encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    again = {r.doc_id: r.shard for r in shard_documents(rows, 9).collect()}
    assert all(again[r.doc_id] == r.grown_shard for r in found)
    heavy = with_shards(rows, "doc_id", [3.0, 1.0]).groupBy("shard").count().collect()
    assert 0.7 < next(r["count"] for r in heavy if r.shard == 0) / 6000 < 0.8


def test_mixing_reaches_the_weights(spark):
    rows = spark.range(9000).selectExpr("id as doc_id", "'some text' as text", "if(id % 9 = 0, 'rare', if(id % 9 = 1, null, 'often')) as source", "5 as copy")
    mixed = mix_sources(rows, {"rare": 2.0, "often": 1.0}).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"rare", "often"} and abs(counts["rare"] - 6000) < 400 and abs(counts["often"] - 3000) < 250
    assert mixed.groupBy("doc_id").agg(F.max("copy").alias("m"), F.count("*").alias("n")).where("m != n").count() == 0
    assert poisson_table(0.0) == [1.0] and abs(poisson_table(2.0)[0] - 0.1353353) < 1e-6 and poisson_table(900.0)[-1] > 0.999999
    assert mix_sources(spark.createDataFrame([], DOCS)).collect() == []


def test_perplexity_keeps_clean_text_and_drops_noise(spark):
    noise = "".join(chr(33 + (i * i * 7) % 90) + (" " if i % 6 == 5 else "") for i in range(400))
    rows = [(i, prose(i, 120), "en", None, None) for i in range(300)] + [(1000 + i, noise[i:], "en", None, None) for i in range(20)] + [(2000, None, None, None, None), (2001, "", "xx", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    trusted = spark.range(150)
    one = {r.doc_id: r for r in perplexity_filter(docs, trusted).collect()}
    assert sum(one[i].kept for i in range(150, 300)) >= 147 and not any(one[1000 + i].kept for i in range(20))
    assert not one[2000].kept and one[2001].perplexity is None
    many = {r.doc_id: r for r in perplexity_filter(docs, trusted, settings=PerplexitySettings(shard_rows=2000)).collect()}
    assert all(abs(many[i].perplexity - one[i].perplexity) < 1e-9 for i in range(300))


def test_perplexity_of_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert perplexity_filter(docs, spark.range(3), unwanted=spark.range(3)).collect() == []


def test_fluent_text_with_unwanted_words_is_dropped(spark):
    def spiced(i):  # made-up insults in otherwise good text
        return prose(i, 200).replace(" ", " grobnik ", 3)

    rows = [(i, prose(i, 200), "en", None, None) for i in range(500)] + [(1000 + i, spiced(500 + i), "en", None, None) for i in range(60)]
    found = {r.doc_id: r.kept for r in perplexity_filter(spark.createDataFrame(rows, DOCS), spark.range(400), unwanted=spark.range(1000, 1030)).collect()}
    assert sum(found[i] for i in range(400, 500)) >= 90
    assert sum(found[i] for i in range(1030, 1060)) == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "x" * 200 + "é</p>"
    rows = [(5, "http://a/ b\r\n", page), (3, None, page), (9, "http://c", page), (1, "http://d", "short"), (2, "http://e", "short"), (7, "http://f", None), (8, "http://g", "y" * 3_000_000)]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/whole")
    index = normalise_archives(files, f"{scratch}/records")
    found = {int(r.record_id[10:-1]): r for r in read_records(index).collect()}
    for i, _, html in rows:
        data, r = (html or "").encode(), found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if i in (5, 9) else ("response", None))
        assert r.payload is None if i in (5, 9) else bytes(r.payload) == data
    for r in index.collect():
        assert os.path.exists(f"{r.path}.idx") and gzip.decompress(open(r.path, "rb").read())[:8] == b"WARC/1.1"
    assert read_records(normalise_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none"), f"{scratch}/no")).collect() == []


def test_a_cut_off_archive_fails(spark, scratch):
    with open(f"{scratch}/bad.warc.gz", "wb") as f:
        f.write(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 50)[:-20])
    with pytest.raises(Exception, match="too early"):
        normalise_archives(spark.createDataFrame([(f"{scratch}/bad.warc.gz",)], "path string"), f"{scratch}/out")
