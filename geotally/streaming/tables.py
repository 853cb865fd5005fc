"""Result tables that streaming jobs keep current after every micro-batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from geotally.sources.snapshots import BucketedTable


class KeyedTable(BucketedTable):
    """A table with one row per key; an upsert replaces the rows of the keys it
    carries (null keys match null keys) and keeps all others.

    Upserting the same rows twice gives the same table, so a micro-batch
    replayed after a restart changes nothing.
    """

    def merge(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        same_key = reduce(lambda a, b: a & b, [current[k].eqNullSafe(rows[k]) for k in self.keys])
        return current.join(rows, same_key, "left_anti").unionByName(rows)

    def upsert(self, rows: DataFrame) -> int:
        return super().upsert(rows) if self.exists() else self.replace(rows)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
