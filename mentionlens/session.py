"""Session helpers: time zone, storage locations and lineage cuts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    Timestamps are stored without a zone and meant as UTC, so the session zone
    is UTC.  AQE stays on: it turns joins against small derived tables (label
    maps, per-brand aggregates) into broadcasts only after measuring them, and
    splits skewed shuffle partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session with
    no such setting gets a fresh folder of its own; a cluster session without
    it is an error, because a machine-local folder would not be visible to the
    executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="mentionlens-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/mentionlens/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the shared folder that all runs of a job over the same landed data use.

    A run that was stopped is resumed there by the next one.
    """
    return f"{shared_dir(spark)}/mentionlens/{job}-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cache_now(df: DataFrame) -> DataFrame:
    """Cache the rows and fill the cache at once.

    The branches of a query start together.  If a cached table that they share is
    still empty then, each branch computes its rows again on other executors.
    """
    df = df.cache()
    df.count()
    return df


def store_columns(df: DataFrame, job: str) -> DataFrame:
    """The rows from a Parquet table in the shared folder: like a checkpoint, but later steps read only the columns they use."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
