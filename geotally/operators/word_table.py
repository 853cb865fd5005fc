"""Word counts that follow a corpus whose books are withdrawn, reissued and added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.words import word_counts
from geotally.sources.snapshots import BucketedTable


class WordCountTable(BucketedTable):
    """A table of ``word, occurences`` with one row per word of the corpus.

    A change counts only the lines that leave and those that come, and rewrites
    only the buckets of words whose counts differ. Words that no line holds any
    more have no row.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, ["word"], buckets)

    def merge(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        return current.union(rows).groupBy("word").agg(F.sum("occurences").alias("occurences")).where("occurences > 0")

    def start(self, lines: DataFrame, text: str = "text") -> int:
        """Count a whole corpus."""
        return self.replace(word_counts(lines, text))

    def revise(self, change: str, withdrawn: DataFrame, added: DataFrame, text: str = "text") -> int:
        """Take the ``withdrawn`` lines out of the counts and put the ``added`` ones in.

        A reissued book has its old lines in the one and its new lines in the
        other. ``change`` names the revision; one that the table already has is
        not applied again.
        """
        sides = [lines.select(F.col(text).alias("text"), F.lit(sign).alias("sign")) for lines, sign in ((withdrawn, -1), (added, 1))]
        counts = word_counts(sides[0].union(sides[1]), by=["sign"])
        moved = counts.groupBy("word").agg(F.sum(F.col("sign") * F.col("occurences")).alias("occurences")).where("occurences != 0").persist()
        try:
            return self.upsert(moved, change)
        finally:
            moved.unpersist()
