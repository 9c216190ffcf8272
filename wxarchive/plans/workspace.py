"""Where jobs keep the files they write.

Exports, intermediate tables and streaming progress go under the shared folder
the cluster names in ``spark.checkpoint.dir``, so that every executor sees
them and they survive the loss of any one machine. Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _FALLBACK:
        _FALLBACK[key] = tempfile.mkdtemp(prefix="wxarchive-")
        sc.setCheckpointDir(_FALLBACK[key])
    return _FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``job_path(spark, "exports", "catalog")``."""
    return "/".join([shared_root(spark), "wxarchive", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run's files."""
    return job_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}") if parts else job_path(
        spark, uuid.uuid4().hex[:12]
    )


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a fresh Parquet table under the shared folder and read it back.

    Used where a result feeds several steps: they share one computation, and an
    executor lost later does not bring the earlier steps back. Each run's tables
    have names of their own, so the folder can be expired by age.
    """
    path = fresh_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
