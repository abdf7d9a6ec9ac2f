"""Keeping frames that a job reads more than once.

Per-file and per-feed frames (one row per file or feed) are read by several
parts of a job and are joined to the records table.  :func:`keep_now` writes
them to the shared folder.  Their size is then known to the planner: a join
against such a frame becomes a broadcast hash join when it is below
``spark.sql.autoBroadcastJoinThreshold`` and a shuffle join (with adaptive
skew splitting) otherwise.  Plans built on them start anew, so they stay
short however many steps a job has, and lost executors lose nothing.

:func:`keep` holds a frame in executor memory (spilling to disk) instead.
Such frames belong to one job.  Reading the tables for the next job releases
them, so it sees files that arrived in the meantime.  A result of an earlier
job that has not run yet stays valid and computes them again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


_kept: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist a frame; it is computed on first use."""
    _kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return df


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share.

    When it is unset and Spark runs in local mode, a fresh local folder is
    used; on a cluster an unset setting is an error, since machine-local
    folders do not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="snapkeep-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def keep_now(df: DataFrame) -> DataFrame:
    """``df`` computed now, written to the shared folder and read from there."""
    path = f"{shared_folder(df.sparkSession)}/snapkeep-kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_kept(spark: SparkSession) -> None:
    """Drop the frames that earlier jobs of this session kept."""
    mine = [df for df in _kept if df.sparkSession is spark]
    _kept[:] = [df for df in _kept if df.sparkSession is not spark]
    for df in reversed(mine):
        df.unpersist()
