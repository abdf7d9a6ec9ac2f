"""Corpus jobs: each applies one operator to a whole table and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm import (
    embedding_cells,
    language_profiles,
    neighbour_graph,
    piece_tokens,
    pivot_join,
    quality_rules,
    repeated_passages,
    shingle_join,
    source_mixing,
    warc_archives,
)
from snapkeep.llm.checkpoints import shared_folder, stage_table
from snapkeep.llm.word_text import word_count

MIX_WEIGHTS = (3.0, 1.0, 2.0)
PASSAGE_WORDS = 35
GOOD_SCORE = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, to compare tokenizer versions over a corpus."""
    return piece_tokens.token_digests(table(spark, folder, "documents"), piece_model())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, by source weight."""
    docs = table(spark, folder, "documents")
    sizes = stage_table(
        docs.select(
            "doc_id",
            source_mixing.source_key(docs.source).alias("source_key"),
            source_mixing.document_hash(docs.doc_id, docs.text).alias("place"),
            word_count(docs.text).alias("size"),
        ),
        "sizes",
    )
    plan = source_mixing.source_thresholds(sizes, source_mixing.cycled_weights(sizes, MIX_WEIGHTS))
    taken = source_mixing.copies_taken(F.col("place")) * F.col("size")
    return sizes.join(plan, "source_key").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each page is stored after writing all pages to WARC files and reading the files back."""
    files = warc_archives.write_archives(table(spark, folder, "pages"), shared_folder(spark), "2025-01-01T00:00:00Z")
    return warc_archives.read_archives(files, with_payload=False).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.without_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of training to measure what was learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told from its text."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    prototypes = language_profiles.language_prototypes(docs.filter(~held_out(F.col("doc_id"))))
    return language_profiles.predict_language(docs, prototypes).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def quality_model(statistics: DataFrame, labels: DataFrame) -> tuple[float, list[quality_rules.Rule]]:
    """Rules learned from labelled documents that are not held out."""
    labelled = statistics.filter(~held_out(F.col("doc_id"))).join(labels.select("doc_id", "quality"), "doc_id")
    return quality_rules.learn_rules(stage_table(labelled, "labelled"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document, written so that texts are read once."""
    return stage_table(quality_rules.with_statistics(docs.select("doc_id", "text")).drop("text"), "statistics")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether training would keep it."""
    statistics = text_statistics(table(spark, folder, "documents"))
    score = quality_rules.quality_score(*quality_model(statistics, table(spark, folder, "labels")))
    scores = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label, and the one of each group to keep."""
    return embedding_cells.near_duplicates(table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, a standing sample for search quality."""
    vectors = table(spark, folder, "embeddings")
    return neighbour_graph.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one by exact search, to measure approximate searches against."""
    return pivot_join.nearest_rows(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
