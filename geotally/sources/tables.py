"""Access to the Parquet tables the jobs read (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.sources.snapshots import file_system, is_file

#: Tables that saved() has written in this process.
_SAVED: set[str] = set()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables.

    Column pruning and filters of the caller reach the Parquet scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet at a new path and read them back, which ends their lineage.

    Spark deletes the shuffle files of a finished job once the driver's garbage
    collector has found it unused; asking for a collection here keeps a job of
    many steps from filling the executors' disks.
    """
    rows.write.parquet(path)
    _SAVED.add(path)
    rows.sparkSession.sparkContext._jvm.System.gc()
    return rows.sparkSession.read.parquet(path)


def discard(rows_path: str, spark: SparkSession) -> None:
    """Delete a table that :func:`saved` wrote in this process and that nothing reads any more.

    Any other path is left alone.
    """
    if rows_path in _SAVED:
        _SAVED.remove(rows_path)
        fs, _, folder = file_system(spark, rows_path)
        fs.delete(folder, True)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as
    a glob matching only that file (a stream's base path must be a folder)."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Table ``name`` as a streaming DataFrame: files are taken up in
    modification order, optionally a few per micro-batch."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
