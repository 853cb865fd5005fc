"""Running totals over a whole table in a global order, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.sources.tables import saved


def running_totals(rows: DataFrame, by: list[str], path: str, amount: str | None = None, before: str = "before") -> DataFrame:
    """Add the total of a long column over all rows that come earlier in the order of ``by``.

    Without ``amount`` every row counts as 1, which numbers the rows from 0. The
    rows are dealt to tasks by ranges of ``by``, each task adds up its own
    range, and the totals of the ranges before it, one row a task, come on top.
    ``by`` should tell equal rows apart, or a large group of them lands in one
    task. The sorted rows are kept at ``path``.
    """
    columns = rows.columns
    place = columns.index(amount) if amount else None

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            own = np.ones(batch.num_rows, np.int64) if place is None else batch.column(place).to_numpy().astype(np.int64)
            ends = total + np.cumsum(own)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - own), pa.array(ends)], [*columns, "__own", "__end"])
            total = int(ends[-1]) if len(ends) else total

    kinds = rows.withColumns({"__own": F.lit(0).cast("long"), "__end": F.lit(0).cast("long")}).schema
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(add_up, kinds)
    held = saved(dealt.withColumn("__part", F.spark_partition_id()), path)
    parts = held.groupBy("__part").agg(F.max("__end").alias("n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__first"))
    return (held.join(F.broadcast(firsts), "__part")  # one row a task
            .withColumn(before, F.col("__own") + F.col("__first")).select(*columns, before))
