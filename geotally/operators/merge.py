"""Keeping one current row per tower: merging later reports into a tower table.

A tower is identified by (radio, mcc, net, area, cell) as stored, null equal
to null. The merged row of a tower is the one with the greatest ``updated``
over the table and the new reports; a new report wins a tie with the table.
Stale reports change nothing, unknown towers are inserted, and merging the
same reports twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.towers import latest_per_tower
from geotally.schemas import TOWER_COLUMNS, TOWER_KEY
from geotally.sources.snapshots import BucketedTable


def merge_reports(table: DataFrame, reports: DataFrame) -> DataFrame:
    """The tower table after applying ``reports`` (both with the 14 columns)."""
    both = (table.select(*TOWER_COLUMNS, F.lit(0).alias("source"))
            .unionByName(reports.select(*TOWER_COLUMNS, F.lit(1).alias("source"))))
    return latest_per_tower(both, prefer="source")


class TowerTable(BucketedTable):
    """A tower table with one row per tower, kept in buckets of towers.

    A merge rewrites only the buckets of the towers it has reports of. A reader
    never sees a half-written table and a failed merge leaves the previous
    version current; rerunning it is safe because merging is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        super().__init__(spark, path, TOWER_KEY, buckets)

    def merge(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        return merge_reports(current, rows)

    def replace(self, towers: DataFrame) -> int:
        """Write the most recent report of every tower as the whole table."""
        return super().replace(latest_per_tower(towers))
