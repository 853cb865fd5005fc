"""Plain-text lines in, word counts out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.schemas import WORD_COUNT


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of every text file under ``path``: column ``text``.

    Lines end only at a line feed, so vertical tabs, form feeds and lone
    carriage returns stay inside a line; one trailing carriage return (a CRLF
    file) is removed. Empty lines are rows; nothing follows the final line feed.
    Large files are split across tasks by the line reader.
    """
    lines = spark.read.option("lineSep", "\n").option("wholetext", False).text(path)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("text"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write (word, occurences) as CSV with the header ``word,occurences``.

    The target's previous content is replaced. Spark writes the header at the
    top of every part file, so each file can be read on its own.
    """
    (counts.select("word", "occurences").write.mode("overwrite")
     .option("header", True).csv(path))


def scan_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word-count CSV files written by :func:`write_word_counts`."""
    return (spark.read.schema(WORD_COUNT).option("header", True)
            .option("mode", "FAILFAST").csv(path))
