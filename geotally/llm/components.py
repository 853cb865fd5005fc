"""Connected components of a distributed graph.

Large-star and small-star steps in turn pull every node towards the smallest
id it can reach. Links stay in tables on the shared folder throughout, and each
round is written and read back, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.session import job_folder
from geotally.sources.tables import saved


def _star(links: DataFrame, keep: Column) -> DataFrame:
    """Join the neighbours of every node (those that ``keep`` names) to the smallest of node and neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (links.join(least, "a").where(keep & (F.col("b") != F.col("low")))
            .select(F.col("b").alias("a"), F.col("low").alias("b")))


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has two columns of ids, in either direction and with repeats. The
    result has one row ``(id, component_id)`` for each node of a link between
    two different ids; nodes without one are absent. Null ids are ignored.
    """
    spark = links.sparkSession
    folder = job_folder(spark, name)
    a, b = (F.col(c) for c in links.columns)
    now = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where("a is not null and b is not null and a != b").distinct(), f"{folder}/round=0")
    mark, step = None, 0
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not seen[0] or tuple(seen) == mark:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        mark, step = tuple(seen), step + 1
        both = now.union(now.select("b", "a"))
        large = _star(both, F.col("b") > F.col("a")).distinct()
        small = _star(large, F.lit(True)).union(large.groupBy("a").agg(F.min("b").alias("b")))
        now = saved(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a != b").distinct(), f"{folder}/round={step}")
