"""Word counting: hand-made lines, SQL checks on the tables, laws and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotally.operators import words as W
from geotally.operators.word_table import WordCountTable
from geotally.plans import words as P
from tests.support import assert_same_rows, sql_frame, tables_dir


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def counts(df):
    return {r.word: r.occurences for r in df.collect()}


@pytest.mark.parametrize("text, expected", [
    ("Test test test test", {"test": 4}),
    ("Don't stop, don't!", {"dont": 2, "stop": 1}),
    ("well-known  B2B\t1812", {"wellknown": 1, "bb": 1}),
    ("café Straße 你好", {"caf": 1, "strae": 1}),
    ("a\u00a0b", {"ab": 1}),
    ("a\x0bb", {"a": 1, "b": 1}),
    ("a\x0cb\rc\nd", {"a": 1, "b": 1, "c": 1, "d": 1}),
    ("İ K", {"i": 1, "k": 1}),
    ("-- 42", {}),
    ("", {}),
    ("   \t  ", {}),
    ("  leading and trailing  ", {"leading": 1, "and": 1, "trailing": 1}),
    ("CHAPTER XII", {"chapter": 1, "xii": 1}),
])
def test_word_counts_of_hand_made_lines(spark, text, expected):
    assert counts(W.word_counts(lines(spark, text))) == expected


def test_count_by_word_keeps_the_empty_word(spark):
    got = counts(W.count_by_word(lines(spark, "-- 42 a", "a b", "")))
    assert got == {"": 2, "a": 2, "b": 1}


def test_tokens_have_positions_and_no_empty_tokens(spark):
    df = spark.createDataFrame([("b", 1, "  x\t y  "), ("b", 2, ""), ("b", 3, "z")], "book string, line_no long, text string")
    got = sorted(tuple(r) for r in W.token_rows(df, keep=["book", "line_no"]).collect())
    assert got == [("b", 1, 1, "x"), ("b", 1, 2, "y"), ("b", 3, 1, "z")]


def test_tokenize_lowercases_before_stripping(spark):
    df = spark.createDataFrame([("b", 1, "İstanbul Don't 1812")], "book string, line_no long, text string")
    got = [r.word for r in W.tokenize(df, keep=["book", "line_no"]).orderBy("position").collect()]
    assert got == ["istanbul", "dont", ""]


def test_top_words_ties_break_by_word(spark):
    df = lines(spark, "b a c", "b a c", "d")
    got = [tuple(r) for r in W.top_words(W.word_counts(df), 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


ORACLES = [
    ("word_count", P.WORD_COUNT_SQL), ("split_whitespace", P.SPLIT_WHITESPACE_SQL),
    ("strip_non_letters", P.STRIP_NON_LETTERS_SQL), ("book_index", P.BOOK_INDEX_SQL), ("book_keywords", P.BOOK_KEYWORDS_SQL), ("tokenize", P.TOKENIZE_SQL),
    ("drop_empty_words", P.DROP_EMPTY_WORDS_SQL), ("count_by_word", P.COUNT_BY_WORD_SQL),
    ("word_count_per_book", P.WORD_COUNT_PER_BOOK_SQL), ("top_words", P.TOP_WORDS_SQL),
    ("top_words_per_book", P.TOP_WORDS_PER_BOOK_SQL), ("vocabulary_stats", P.VOCABULARY_STATS_SQL),
    ("approx_heavy_hitters", P.APPROX_HEAVY_HITTERS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_word_reports_match_sql(spark, tables, name, sql):
    d = tables_dir(tables)
    assert_same_rows(getattr(P, name)(spark, d), sql_frame(d, sql))


def test_counts_sum_to_non_empty_tokens(spark):
    d = tables_dir("odd")
    stats = P.vocabulary_stats(spark, d).first()
    wc = P.word_count(spark, d)
    assert wc.agg(F.sum("occurences")).first()[0] == stats.words
    assert wc.count() == stats.distinct_words
    assert P.count_by_word(spark, d).agg(F.sum("occurences")).first()[0] == stats.tokens


def test_per_book_counts_sum_to_corpus_counts(spark):
    d = tables_dir("sf0.001")
    per_book = P.word_count_per_book(spark, d).groupBy("word").agg(F.sum("occurences").alias("occurences"))
    assert_same_rows(per_book, P.word_count(spark, d))


def test_lowercase_tokens_follow_unicode_lowering(spark):
    d = tables_dir("odd")
    got = P.lowercase_tokens(spark, d).join(P.split_whitespace(spark, d), ["book", "line_no", "position"])
    for r in got.collect():
        if "Σ" not in r.token:  # the form of a final capital sigma is left open
            assert r.lower == r.token.lower(), (r.token, r.lower)


def test_approx_distinct_words_within_five_percent(spark):
    d = tables_dir("sf0.01")
    exact = P.word_count(spark, d).count()
    estimate = P.approx_distinct_words(spark, d).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_word_count_plan_has_one_exchange_and_no_python(spark):
    plan = W.word_counts(spark.read.parquet(f"{tables_dir('sf0.001')}/text_lines.parquet").select("text")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan and "ArrowEval" not in plan, plan
    assert "ReadSchema: struct<text:string>" in plan, plan


def test_word_table_follows_its_books(spark, scratch):
    table = WordCountTable(spark, f"{scratch}/t", buckets=8)
    table.start(lines(spark, "one two two", "three four", None, ""))
    before = set(table.read().inputFiles())
    table.revise("a", lines(spark, "three four"), lines(spark, "Three five!"))
    want = {"one": 1, "two": 2, "three": 1, "five": 1}
    assert {r.word: r.occurences for r in table.read().collect()} == want
    changed = len(before - set(table.read().inputFiles()))
    assert changed <= 2  # the buckets of "four" and "five"
    version = table.revise("a", lines(spark, "three four"), lines(spark, "Three five!"))  # the same change again
    assert {r.word: r.occurences for r in table.read().collect()} == want
    assert table.revise("b", lines(spark, "one"), lines(spark, "one")) == version + 1  # no count differs, but the change is known
    table.revise("c", lines(spark, "one two two", "three five"), lines(spark))
    assert table.read().collect() == []
    table.revise("d", lines(spark), lines(spark, "six"))
    assert [tuple(r) for r in table.read().collect()] == [("six", 1)]


def test_vocabulary_stats_read_each_line_once_for_its_tokens(spark):
    """Exploded words don't carry the text of their line along, so nothing is counted again for every word."""
    plan = W.vocabulary_stats(spark.read.parquet(f"{tables_dir('sf0.001')}/text_lines.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    generated = [line for line in plan.splitlines() if "Generate explode" in line]
    assert generated and all("[0], false" in line for line in generated), plan
