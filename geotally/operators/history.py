"""Histories of towers: where each stood, with what range, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.schemas import TOWER_KEY


def tower_history(reports: DataFrame) -> DataFrame:
    """One row for each version of a tower, from reports in any order.

    A version starts at the tower's first report and whenever its position or
    range differs from the report before, so a value that returns starts a new
    one. It lasts until the next version starts; the last one has no end. Of
    reports of one tower with equal ``updated`` only the one with the greatest
    lon, then lat, then range counts, which also drops repeats inside each task.
    Null equals null and NaN equals NaN.

    Returns the tower's key, valid_from, valid_to, lon, lat, range, reports.
    """
    counted = reports.groupBy(*TOWER_KEY, "updated").agg(F.max(F.struct("lon", "lat", "range")).alias("at"))
    in_time = Window.partitionBy(*TOWER_KEY).orderBy("updated")
    same = F.lag("updated").over(in_time).isNotNull()
    for c in ("lon", "lat", "range"):
        same = same & F.col(f"at.{c}").eqNullSafe(F.lag(f"at.{c}").over(in_time))
    versions = (counted.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("new").over(in_time))
                .groupBy(*TOWER_KEY, "version").agg(F.min("updated").alias("valid_from"), F.first("at").alias("at"), F.count("*").alias("reports")))
    following = Window.partitionBy(*TOWER_KEY).orderBy("version")
    return versions.select(*TOWER_KEY, "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "at.lon", "at.lat", "at.range", "reports")
