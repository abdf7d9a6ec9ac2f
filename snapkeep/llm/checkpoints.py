"""Cutting a plan's lineage in storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder; a
    cluster session without it is an error, since a folder on one machine
    is lost with that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="snapkeep-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared storage, and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
