"""Session helpers: a local session for scripts and tests, and job folders.

Jobs that write intermediate or final files (CSV exports, k-means state,
streaming checkpoints) put them under the shared folder named by the
``spark.checkpoint.dir`` setting, so every executor and a restarted driver
see the same files. On a cluster that setting must name shared storage
(HDFS, S3, ...); only a local session falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "geotally") -> SparkSession:
    """A local session with adaptive execution and the UI switched off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job files: ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder, and on a local master only
    to a new temporary folder (which is then also set as the checkpoint folder).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs keep their state and outputs there"
            )
        root = tempfile.mkdtemp(prefix="geotally-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job.

    Nothing is created; the job's writers create the folder.
    """
    return f"{shared_root(spark)}/geotally/{name}-{uuid.uuid4().hex[:12]}"
