"""Session settings for running the jobs on a cluster.

The jobs need a UTC session (times are UTC instants) and adaptive
execution: joins against per-file plans turn into broadcasts when the plan
is small, skewed files are split, and shuffle partitions are coalesced.
``shuffle_partitions`` sizes the post-shuffle partitions for the data
volume so each stays well inside executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Partitions for a shuffle of ``input_bytes``: about 256 MB each, at least 2 per core."""
    return max(2 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))


def recommended_conf(input_bytes: int = 0, cores: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }


def build_session(app_name: str = "snapkeep", input_bytes: int = 0, cores: int = 8, **extra: str) -> SparkSession:
    """A session with :func:`recommended_conf`; ``extra`` settings override it."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**recommended_conf(input_bytes, cores), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
