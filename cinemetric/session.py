"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, which every date and hour rule assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, so a
    cluster job never falls back to machine-local disk.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="cinemetric-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job.

    Each run writes to its own folder, so nothing earlier is overwritten or
    removed and a stopped run leaves no partial table behind for a rerun.
    """
    return os.path.join(shared_dir(spark), "cinemetric", f"{name}-{uuid.uuid4().hex[:12]}")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to compressed files in the shared folder.

    Use it for rows that are read several times. Unlike a checkpoint, the result
    carries no constraints of the plan that made it, so rounds that build on one
    another don't take ever longer to plan.
    """
    folder = run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
