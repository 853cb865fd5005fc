"""Word reports over the ``text_lines`` table (book, line_no, text).

Each report is a function of (spark, tables_dir) returning a DataFrame; the
SQL constants state the same results for DuckDB over the same tables and are
used by the tests as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.text import lowercase, strip_non_letters as strip_letters
from geotally.operators import words as W
from geotally.session import job_folder
from geotally.sources.tables import read_table
from geotally.sources.text import scan_word_counts, write_word_counts

KEY = ["book", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count every normalised word of the corpus and write the counts as CSV.

    The CSV (header ``word,occurences``) replaces what ``output`` held; the
    returned DataFrame reads the written files back.
    """
    output = output or job_folder(spark, "word_count")
    counts = W.word_counts(_lines(spark, tables_dir).select("text"))
    write_word_counts(counts, output)
    return scan_word_counts(spark, output)


def split_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line: book, line_no, position, token."""
    return W.token_rows(_lines(spark, tables_dir), keep=KEY)


def lowercase_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: book, line_no, position, lower (full Unicode lower case)."""
    return W.token_rows(_lines(spark, tables_dir), keep=KEY).select(
        *KEY, "position", lowercase(F.col("token")).alias("lower"))


def strip_non_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: book, line_no, position, letters (ASCII letters only, case kept)."""
    return W.token_rows(_lines(spark, tables_dir), keep=KEY).select(
        *KEY, "position", strip_letters(F.col("token")).alias("letters"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its normalised word, which may be empty."""
    return W.tokenize(_lines(spark, tables_dir), keep=KEY)


def drop_empty_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token whose normalised word is not empty."""
    return W.drop_empty_words(W.tokenize(_lines(spark, tables_dir), keep=KEY))


def count_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per normalised word, the empty word included."""
    return W.count_by_word(_lines(spark, tables_dir).select("text"))


def word_count_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per book and word: book, word, occurences."""
    return W.word_counts(_lines(spark, tables_dir).select("book", "text"), by=["book"])


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n most frequent words of the corpus: rank, word, occurences."""
    return W.top_words(W.word_counts(_lines(spark, tables_dir).select("text")), n)


def top_words_per_book(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent words of every book: book, rank, word, occurences."""
    counts = W.word_counts(_lines(spark, tables_dir).select("book", "text"), by=["book"])
    return W.top_words_per_group(counts, "book", n)


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus totals: lines, tokens, words, distinct_words."""
    return W.vocabulary_stats(_lines(spark, tables_dir).select("text"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty words (HyperLogLog++, 1% relative sd)."""
    return W.approx_distinct_words(_lines(spark, tables_dir).select("text"))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words that make up at least ``share`` of all words, with their counts."""
    return W.heavy_hitters(_lines(spark, tables_dir).select("text"), share=share)


def book_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word and book, the numbers of the lines where the word stands."""
    return W.word_index(_lines(spark, tables_dir))


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 words of each book that are most particular to it."""
    return W.keywords(_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the tables registered as views.
# DuckDB's \s leaves out the vertical tab, so the six characters are spelled out.

_TOKENS_CTE = r"""
WITH t AS (
  SELECT book, line_no,
         list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
  FROM text_lines),
tok AS (
  SELECT book, line_no, CAST(i AS BIGINT) AS position, toks[i] AS token
  FROM (SELECT book, line_no, toks, unnest(range(1, len(toks) + 1)) AS i FROM t))
"""

SPLIT_WHITESPACE_SQL = _TOKENS_CTE + "SELECT book, line_no, position, token FROM tok"

STRIP_NON_LETTERS_SQL = _TOKENS_CTE + (
    "SELECT book, line_no, position, regexp_replace(token, '[^A-Za-z]', '', 'g') AS letters FROM tok")

TOKENIZE_SQL = _TOKENS_CTE + (
    "SELECT book, line_no, position, regexp_replace(lower(token), '[^a-z]', '', 'g') AS word FROM tok")

DROP_EMPTY_WORDS_SQL = _TOKENS_CTE + """
SELECT * FROM (
  SELECT book, line_no, position, regexp_replace(lower(token), '[^a-z]', '', 'g') AS word FROM tok)
WHERE word <> ''"""

COUNT_BY_WORD_SQL = _TOKENS_CTE + """
SELECT regexp_replace(lower(token), '[^a-z]', '', 'g') AS word, count(*) AS occurences
FROM tok GROUP BY 1"""

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurences
FROM (SELECT regexp_replace(lower(token), '[^a-z]', '', 'g') AS word
      FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]')) AS token FROM text_lines))
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_PER_BOOK_SQL = r"""
SELECT book, word, count(*) AS occurences
FROM (SELECT book, regexp_replace(lower(token), '[^a-z]', '', 'g') AS word
      FROM (SELECT book, unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]')) AS token FROM text_lines))
WHERE word <> ''
GROUP BY book, word
"""

TOP_WORDS_SQL = f"""
SELECT rank, word, occurences FROM (
  SELECT CAST(row_number() OVER (ORDER BY occurences DESC, word) AS BIGINT) AS rank, word, occurences
  FROM ({WORD_COUNT_SQL}))
WHERE rank <= 100
"""

TOP_WORDS_PER_BOOK_SQL = f"""
SELECT book, rank, word, occurences FROM (
  SELECT book, CAST(row_number() OVER (PARTITION BY book ORDER BY occurences DESC, word) AS BIGINT) AS rank,
         word, occurences
  FROM ({WORD_COUNT_PER_BOOK_SQL}))
WHERE rank <= 10
"""

VOCABULARY_STATS_SQL = _TOKENS_CTE + f"""
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM tok) AS tokens,
       (SELECT count(*) FROM tok WHERE regexp_replace(lower(token), '[^a-z]', '', 'g') <> '') AS words,
       (SELECT count(*) FROM ({WORD_COUNT_SQL})) AS distinct_words
"""

APPROX_HEAVY_HITTERS_SQL = f"""
SELECT word, CAST(occurences AS DOUBLE) AS occurences
FROM ({WORD_COUNT_SQL})
WHERE occurences >= 0.001 * (SELECT sum(occurences) FROM ({WORD_COUNT_SQL}))
"""

BOOK_INDEX_SQL = _TOKENS_CTE + """
SELECT word, book, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT regexp_replace(lower(token), '[^a-z]', '', 'g') AS word, book, line_no FROM tok)
WHERE word <> '' GROUP BY word, book"""

BOOK_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_BOOK_SQL}),
s AS (
  SELECT book, word, occurences, occurences * ln((SELECT count(DISTINCT book) FROM c) / count(*) OVER (PARTITION BY word)) AS score FROM c)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY round(score, 9) DESC, word) AS rank, word, occurences, score
FROM s QUALIFY rank <= 10"""
