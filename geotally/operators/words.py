"""Word counting over lines of text.

Every function takes a DataFrame with a text column and returns a DataFrame.
Counting is a single hash aggregation: Spark combines counts inside each task
before the shuffle on the word, so the shuffle carries at most one row per
distinct word per task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions import text as T
from geotally.session import job_folder
from geotally.sources.tables import saved


def token_rows(lines: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, position (1-based) and token."""
    keep = keep or []
    exploded = lines.select(*keep, F.posexplode(T.split_pieces(text)).alias("pos", "token"))
    return (exploded.filter(F.col("token") != "")
            .select(*keep, (F.col("pos") + 1).cast("long").alias("position"), "token"))


def tokenize(lines: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per token with its normalised word (possibly empty)."""
    keep = keep or []
    return token_rows(lines, text, keep).select(
        *keep, "position", T.normalize_word(F.col("token")).alias("word"))


def drop_empty_words(words: DataFrame) -> DataFrame:
    """Drop rows whose word is empty."""
    return words.filter(F.col("word") != "")


def word_counts(lines: DataFrame, text: str = "text", by: list[str] | None = None) -> DataFrame:
    """(``by``..., word, occurences) for every non-empty word."""
    by = by or []
    words = lines.select(*by, F.explode(T.line_words(text)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurences"))


def count_by_word(lines: DataFrame, text: str = "text") -> DataFrame:
    """Counts per word including the empty word, as counted before the empty-word filter.

    A line's tokens without a word are its tokens minus its words; they are
    counted as that many at once.
    """
    words, empty = T.line_words(text), F.col("tokens") - F.size("words")
    parts = lines.select(T.token_count(text).alias("tokens"), words.alias("words"))
    counted = parts.select(F.when(empty > 0, empty).alias("empty"), F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    n = F.when(F.col("word") == "", F.coalesce("empty", F.lit(0))).otherwise(1)
    return counted.groupBy("word").agg(F.sum(n).alias("occurences")).where("occurences > 0")


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent words: rank, word, occurences; ties by word (code points).

    Planned as a top-k: each task keeps its n best rows, then one merge.
    """
    order = [F.col("occurences").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", "word", "occurences")


def top_words_per_group(counts: DataFrame, group: str, n: int = 10) -> DataFrame:
    """The n most frequent words of every group: group, rank, word, occurences.

    The rank filter lets Spark keep only the n best rows per group inside each
    task before the shuffle, so a huge group never moves whole.
    """
    w = Window.partitionBy(group).orderBy(F.col("occurences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= n).select(group, "rank", "word", "occurences")


def word_index(lines: DataFrame, book: str = "book", line_no: str = "line_no", text: str = "text") -> DataFrame:
    """Where each word occurs: word, book, and the ascending numbers of the book's lines with it.

    Line numbers are gathered inside each task first, so a word that stands in
    most lines reaches the shuffle as one row for each book and task.
    """
    words = lines.select(F.explode(F.array_distinct(T.line_words(text))).alias("word"), F.col(book).alias("book"), F.col(line_no).alias("line"))
    return words.groupBy("word", "book").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def keywords(lines: DataFrame, book: str = "book", text: str = "text", n: int = 10) -> DataFrame:
    """The ``n`` words that set each book apart: book, rank, word, occurences, score.

    The score is the word's count times ln(books / books with the word), so a
    word found in every book scores 0; ties, up to rounding, go to the lower word.
    """
    counts = saved(word_counts(lines.withColumnRenamed(book, "book"), text, ["book"]), job_folder(lines.sparkSession, "book-words"))
    books = counts.agg(F.count_distinct("book")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("books"))
    score = F.col("occurences") * F.log(F.lit(float(books)) / F.col("books"))
    order = Window.partitionBy("book").orderBy(F.round("score", 9).desc(), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= n).select("book", "rank", "word", "occurences", "score")


def vocabulary_stats(lines: DataFrame, text: str = "text") -> DataFrame:
    """One row: lines, tokens, words (non-empty), distinct_words.

    Lines and words are totalled apart: a token count selected beside exploded
    words would be taken anew for every word of its line.
    """
    of_lines = lines.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(T.token_count(text)), F.lit(0)).alias("tokens"))
    of_words = word_counts(lines, text).agg(F.coalesce(F.sum("occurences"), F.lit(0)).alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    return of_lines.crossJoin(of_words)


def approx_distinct_words(lines: DataFrame, text: str = "text", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-empty words (relative sd ``rsd``)."""
    words = lines.select(F.explode(T.line_words(text)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitters(lines: DataFrame, text: str = "text", share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all non-empty words, with counts.

    The words are counted once, exactly, and the counts written; their total and
    the words above the share are read from there.
    """
    spark = lines.sparkSession
    counts = saved(word_counts(lines, text), job_folder(spark, "word-counts"))
    total = counts.agg(F.coalesce(F.sum("occurences"), F.lit(0))).first()[0]
    # Counts are integers, so "at least share * total" is "at least its ceiling", computed exactly.
    needed = math.ceil(Decimal(str(share)) * int(total))
    return counts.filter(F.col("occurences") >= F.lit(needed)).select("word", F.col("occurences").cast("double").alias("occurences"))
