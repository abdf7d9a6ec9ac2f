"""Prepare a training corpus from raw documents in stages, each written before the next one begins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapkeep.llm import stages
from snapkeep.llm.checkpoints import stage_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.drop_repeated_passages),
    ("source_mix", stages.mix_sources),
    ("tokens", stages.add_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document that the stages keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs
