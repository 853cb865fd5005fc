"""Tables kept as numbered, immutable Parquet snapshots on shared storage.

``<path>/<prefix>NNNNNN`` folders are written whole by one Spark job; a
snapshot counts only once Spark's ``_SUCCESS`` marker is there, so a reader
never picks up a half-written one and a crashed write leaves the previous
snapshot current. Paths go through the Hadoop file system API, so any store
Spark can write (HDFS, S3, a local disk in tests) works.

A :class:`BucketedTable` keeps one row per key and deals its rows into buckets,
so that a small change rewrites a few buckets and not the whole table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """Hadoop file system of a path, the JVM gateway and the path as Hadoop's Path."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm, root


def _newest_first(spark: SparkSession, path: str, prefix: str) -> Iterator[int]:
    fs, jvm, root = file_system(spark, path)
    if not fs.exists(root):
        return
    folders = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            folders[int(name[len(prefix):])] = status.getPath()
    for number in sorted(folders, reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folders[number], "_SUCCESS")):
            yield number


def completed(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of the ``<prefix>N`` subfolders of ``path`` holding a ``_SUCCESS`` marker."""
    return sorted(_newest_first(spark, path, prefix))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, _, root = file_system(spark, path)
    return fs.exists(root) and fs.getFileStatus(root).isFile()


class SnapshotTable:
    """A table whose every change is written as the next snapshot ``v=NNNNNN``."""

    prefix = "v="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return completed(self.spark, self.path, self.prefix)

    def current_version(self) -> int | None:
        return next(_newest_first(self.spark, self.path, self.prefix), None)

    def version_path(self, v: int) -> str:
        return f"{self.path}/{self.prefix}{v:06d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no snapshot at {self.path}")
        return self.spark.read.parquet(self.version_path(v))

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next snapshot, which becomes current."""
        v = (self.current_version() or 0) + 1
        rows.write.mode("overwrite").parquet(self.version_path(v))
        return v


class BucketedTable:
    """A table with one row per key, dealt into buckets by a hash of the key.

    An upsert reads and rewrites only the buckets of the keys it carries. Each
    version is one row of ``<path>/versions`` that names the folder of every
    bucket under ``<path>/rows``; it is written last, so a failed upsert leaves
    the table as it was. The number of buckets is fixed when the table is first
    written: take one that keeps a bucket to some hundred MB. The newest
    ``keep`` versions stay readable. Of older ones, this object deletes the
    buckets that it wrote itself.

    Subclasses say in :meth:`merge` what the rows of a bucket become.
    """

    _VERSION = "buckets int, columns string, folders map<int,string>, changes array<string>"
    _BUCKET = "key_bucket"

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64, keep: int = 2):
        self.spark, self.path, self.keys, self.keep = spark, path.rstrip("/"), keys, keep
        self._buckets = buckets
        self._log = SnapshotTable(spark, f"{self.path}/versions")
        self._written: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def merge(self, current: DataFrame, rows: DataFrame) -> DataFrame:
        """The rows of some buckets after ``rows``, all of the same buckets, have arrived."""
        raise NotImplementedError

    def versions(self) -> list[int]:
        return self._log.versions()

    def exists(self) -> bool:
        return self._log.exists()

    def read(self, version: int | None = None) -> DataFrame:
        entry = self._log.read(version).first()
        return self._rows(entry, entry.folders)

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows``, one for each key, as the whole table."""
        old = self._log.read().first().folders if self.exists() else {}
        return self._commit(self._buckets, rows.schema.json(), self._write(rows, self._buckets), [], old)

    def upsert(self, rows: DataFrame, change: str | None = None) -> int:
        """Merge ``rows`` into the table; without rows the table keeps its content. ``rows`` is read twice.

        A named ``change`` is recorded in the same step. If the table already has
        it, nothing is read or written, so merges that add up can be repeated.
        """
        version = self._log.current_version()
        entry = self._log.read(version).first()
        if change in entry.changes:
            return version
        touched = [r[0] for r in rows.select(self._bucket(entry.buckets)).distinct().collect()]  # at most one row a bucket
        if not touched and change is None:
            return version
        old = {b: folder for b, folder in entry.folders.items() if b in touched}
        new = {}
        if touched:
            columns = T.StructType.fromJson(json.loads(entry.columns)).names
            new = self._write(self.merge(self._rows(entry, touched), rows.select(*columns)).select(*columns), entry.buckets)
        folders = {b: folder for b, folder in entry.folders.items() if b not in old} | new
        return self._commit(entry.buckets, entry.columns, folders, entry.changes + [change] * (change is not None), old)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _rows(self, entry: Row, wanted) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry.columns))
        paths = [entry.folders[b] for b in wanted if b in entry.folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, buckets: int) -> dict[int, str]:
        """Write rows by bucket to a new folder; the folder of each bucket that has any."""
        folder = f"{self.path}/rows/{uuid4().hex}"
        rows.withColumn(self._BUCKET, self._bucket(buckets)).repartition(self._BUCKET).write.partitionBy(self._BUCKET).parquet(folder)
        fs, _, root = file_system(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        found = {int(name.partition("=")[2]): f"{folder}/{name}" for name in names if name.startswith(f"{self._BUCKET}=")}
        self._written.update(found.values())
        return found

    def _commit(self, buckets: int, columns: str, folders: dict[int, str], changes: list[str], old: dict[int, str]) -> int:
        entry = self.spark.createDataFrame([(buckets, columns, folders, changes)], self._VERSION)
        version = self._log.replace(entry.coalesce(1))
        self._replaced += [(version, folder) for folder in old.values() if folder in self._written]
        for _, folder in [r for r in self._replaced if r[0] <= version + 1 - self.keep]:
            fs, _, path = file_system(self.spark, folder)
            fs.delete(path, True)
            self._written.remove(folder)
        self._replaced = [r for r in self._replaced if r[0] > version + 1 - self.keep]
        return version
