"""Streaming versions of the counting, labelling and merge jobs over the tables.

Each function reads its table as a stream of files (``files_per_batch`` at a time, or all that are there), runs the job until everything available is processed and
returns the result table. Work folders (checkpoint, result table) default to
a new folder under the session's shared root; pass the same ``work`` folder
again to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import kmeans as KM
from geotally.operators.merge import TowerTable
from geotally.plans.clustering import cluster_tower_rows, tower_points
from geotally.plans.points import NEAREST_CENTROID_SQL
from geotally.plans.words import WORD_COUNT_SQL
from geotally.session import job_folder
from geotally.sources.tables import read_table, read_table_stream
from geotally.streaming import jobs as J
from geotally.streaming.tables import KeyedTable, run_to_end


def streaming_word_count(spark: SparkSession, tables_dir: str, work: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Word counts over text_lines read as a stream: word, occurences."""
    work = work or job_folder(spark, "stream-word-count")
    lines = read_table_stream(spark, tables_dir, "text_lines", files_per_batch).select("text")
    run_to_end(J.start_word_count(lines, f"{work}/counts", f"{work}/checkpoint"))
    return KeyedTable(spark, f"{work}/counts", ["word"]).read().select("word", "occurences")


def streaming_daily_reports(spark: SparkSession, tables_dir: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Tower reports per UTC day and radio over cell_towers read as a stream."""
    work = work or job_folder(spark, "stream-daily-reports")
    towers = read_table_stream(spark, tables_dir, "cell_towers", files_per_batch)
    run_to_end(J.start_daily_reports(towers, f"{work}/reports", f"{work}/checkpoint"))
    return KeyedTable(spark, f"{work}/reports", ["day", "radio"]).read().select("day", "radio", "reports")


def streaming_assign_points(spark: SparkSession, tables_dir: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Points read as a stream, each labelled with its nearest fixed centre."""
    work = work or job_folder(spark, "stream-assign-points")
    centres = KM.within_budget(read_table(spark, tables_dir, "centers"))
    points = read_table_stream(spark, tables_dir, "points", files_per_batch)
    run_to_end(J.start_assign_points(points, centres, f"{work}/labels", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/labels").select("x", "y", "centroid", "distance")


def streaming_upsert_towers(spark: SparkSession, tables_dir: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """A tower table that starts as cell_towers and takes tower_diffs as a stream."""
    work = work or job_folder(spark, "stream-upsert-towers")
    table = TowerTable(spark, f"{work}/towers")
    if not table.exists():
        table.replace(read_table(spark, tables_dir, "cell_towers"))
    reports = read_table_stream(spark, tables_dir, "tower_diffs", files_per_batch)
    run_to_end(J.start_upsert_towers(reports, table, f"{work}/checkpoint"))
    return table.read()


def streaming_kmeans(spark: SparkSession, tables_dir: str, work: str | None = None,
                     files_per_batch: int | None = None, decay: float = 1.0) -> DataFrame:
    """Centroids fitted on cell_towers, then moved by tower_diffs as they arrive.

    Returns id, x, y, weight of every centroid after the last micro-batch.
    """
    work = work or job_folder(spark, "stream-kmeans")
    state = J.StreamingCentroids(spark, f"{work}/centroids")
    if not state.exists():
        fitted = cluster_tower_rows(read_table(spark, tables_dir, "cell_towers")).fit.centroids
        state.start(fitted if isinstance(fitted, DataFrame) else spark.createDataFrame(fitted))
    points = tower_points(read_table_stream(spark, tables_dir, "tower_diffs", files_per_batch))
    run_to_end(J.start_streaming_kmeans(points, state, f"{work}/checkpoint", decay=decay))
    return state.read().select("id", "x", "y", "weight")


# ---------------------------------------------------------------------------
# The final results in DuckDB SQL (a stream ends where the batch job ends).

STREAMING_ASSIGN_POINTS_SQL = NEAREST_CENTROID_SQL
STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL

STREAMING_DAILY_REPORTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(updated / 86400) AS INTEGER) AS day, radio, count(*) AS reports
FROM cell_towers GROUP BY 1, 2"""
