"""Structured Streaming jobs over arriving text lines, tower reports and points.

Every job keeps its progress and state in a checkpoint folder on shared
storage, so a stopped job restarted with the same folder neither loses nor
double-counts input. Running aggregates live in Spark's state store (no
watermark: late rows still count); after every micro-batch the changed rows
are merged into the parts of a result table that hold their keys. By default a job
processes what is available and stops (``availableNow``); pass
``trigger={"processingTime": "1 minute"}`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.text import line_words
from geotally.operators import kmeans as KM
from geotally.operators.merge import TowerTable
from geotally.sources.snapshots import SnapshotTable, completed
from geotally.streaming.tables import KeyedTable

AVAILABLE_NOW = {"availableNow": True}


def _upsert(table):
    """A batch function that merges each micro-batch into ``table``. The batch is
    kept while the table uses it twice, so its stateful steps run once."""

    def merge(batch: DataFrame, _epoch: int) -> None:
        kept = batch.persist()
        try:
            table.upsert(kept)
        finally:
            kept.unpersist()

    return merge


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None):
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))


def start_word_count(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
                     text: str = "text"):
    """Running word counts of a stream of lines, merged into ``table_path``
    (word, occurences) after every micro-batch."""
    spark = lines.sparkSession
    words = lines.select(F.explode(line_words(text)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurences"))
    table = KeyedTable(spark, table_path, ["word"])
    return (_writer(counts, checkpoint, trigger).outputMode("update")
            .foreachBatch(_upsert(table)).start())


def daily_report_counts(towers: DataFrame) -> DataFrame:
    """Reports per UTC day of ``updated`` (epoch seconds) and radio as stored."""
    day = F.date_from_unix_date(F.floor(F.col("updated") / F.lit(86400)).cast("int"))
    return towers.groupBy(day.alias("day"), F.col("radio")).agg(F.count(F.lit(1)).alias("reports"))


def start_daily_reports(towers: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Running (day, radio, reports) of a stream of tower rows; late rows count."""
    table = KeyedTable(towers.sparkSession, table_path, ["day", "radio"])
    return (_writer(daily_report_counts(towers), checkpoint, trigger).outputMode("update")
            .foreachBatch(_upsert(table)).start())


def start_assign_points(points: DataFrame, centroids: KM.Centroids, output: str, checkpoint: str,
                        trigger: dict | None = None):
    """Label every arriving point with its nearest fixed centroid and append
    (x, y, centroid, distance) to Parquet files at ``output``. The file sink
    commits each batch once, so a restart adds no duplicates.

    Centroids too many to broadcast are searched by joins with intermediate
    tables, which only a finished micro-batch allows. Its labels are written to
    a folder ``batch=N`` of their own, which a replayed batch leaves as it is.
    """
    wanted = ["x", "y", "centroid", "distance"]
    if not isinstance(centroids, DataFrame):
        labelled = KM.label(points, centroids, with_distance=True).select(*wanted)
        return _writer(labelled, checkpoint, trigger).format("parquet").option("path", output).outputMode("append").start()
    spark = points.sparkSession

    def append(batch: DataFrame, epoch: int) -> None:
        if epoch not in completed(spark, output, "batch="):
            KM.label(batch, centroids, with_distance=True).select(*wanted).write.mode("overwrite").parquet(f"{output}/batch={epoch}")

    return _writer(points, checkpoint, trigger).foreachBatch(append).start()


def start_upsert_towers(reports: DataFrame, table: TowerTable, checkpoint: str, trigger: dict | None = None):
    """Merge every micro-batch of tower reports into the tower table."""
    return (_writer(reports, checkpoint, trigger)
            .foreachBatch(_upsert(table)).start())


class StreamingCentroids(SnapshotTable):
    """Centroids (g, id, x, y, weight) updated by every micro-batch of points.

    Snapshot ``v`` holds the centroids after micro-batch ``v - 2`` (``v = 1``
    is the starting fit), so a replayed micro-batch is recognised and skipped.
    """

    def start(self, centroids: DataFrame) -> None:
        """Begin with fitted centroids (g, id, x, y, n), weighted with their points."""
        if not self.exists():
            self.replace(centroids.select("g", "id", "x", "y", F.col("n").cast("double").alias("weight")))

    def apply(self, batch: DataFrame, epoch: int, decay: float, x: str, y: str) -> None:
        if (self.current_version() or 0) >= epoch + 2:
            return
        current = self.read()
        sums, bc = KM.round_sums(batch, KM.within_budget(current), x=x, y=y)
        KM.pulled(current, sums, decay).write.mode("overwrite").parquet(self.version_path(epoch + 2))
        if bc is not None:
            bc.destroy()


def start_streaming_kmeans(points: DataFrame, centroids: StreamingCentroids, checkpoint: str,
                           decay: float = 1.0, x: str = "lon", y: str = "lat", trigger: dict | None = None):
    """Move the centroids towards every micro-batch of arriving points.

    Each centroid becomes the weighted mean of its old position (weight
    decayed by ``decay``) and the batch points nearest to it; with decay 1 it
    is the running mean of every point it ever attracted.
    """
    return (_writer(points, checkpoint, trigger)
            .foreachBatch(lambda batch, epoch: centroids.apply(batch, epoch, decay, x, y)).start())
