"""Corpus stages: each takes (spark, docs, folder) and returns the documents that go on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm import piece_tokens, quality_rules, repeated_passages, shingle_join, source_mixing
from snapkeep.llm.checkpoints import stage_table
from snapkeep.llm.jobs import GOOD_SCORE, MIX_WEIGHTS, PASSAGE_WORDS, piece_model, quality_model, table, text_statistics
from snapkeep.llm.word_text import word_count


def carried(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): documents with all other columns in one, so that columns of any name pass through a stage."""
    rest = F.struct(*[docs[f"`{c}`"].alias(f"c{k}") for k, c in enumerate(docs.columns) if c != "text"])
    return docs.select("doc_id", "text", rest.alias("rest"))


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Rows of :func:`carried` with the columns of ``docs``, some of them changed."""
    changed = {"text": F.col("text")} | changed
    return rows.select(*[(changed[c] if c in changed else F.col(f"rest.c{k}")).alias(c) for k, c in enumerate(docs.columns)])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    score = quality_rules.quality_score(*quality_model(text_statistics(docs), table(spark, folder, "labels")))
    return restored(quality_rules.with_statistics(carried(docs)).filter(score >= GOOD_SCORE), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Documents are told apart by id and text, so different texts stay even if
    they share an id or have none.
    """
    key = F.xxhash64(docs.doc_id, docs.text)
    groups = stage_table(shingle_join.similar_documents(docs.select(key.alias("doc_id"), "text")), "near_groups")
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_key"))
    return docs.join(kept, key == kept.kept_key, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that others repeat; documents without such passages keep their layout."""
    cut = repeated_passages.without_repeated_passages(carried(docs), PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return restored(cut, docs, text=text, n_chars=F.length(text).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source's words come near its target."""
    key = source_mixing.source_key(F.col(f"rest.c{docs.columns.index('source')}")).alias("source_key")
    place = source_mixing.document_hash(F.col("doc_id"), F.col("text")).alias("place")
    rows = carried(docs).select("text", "rest", key, place)
    sizes = stage_table(rows.select("source_key", "place", word_count(F.col("text")).alias("size")), "sizes")
    plan = source_mixing.source_thresholds(sizes, source_mixing.cycled_weights(sizes, MIX_WEIGHTS))
    # The plan has one row per source.
    taken = rows.join(plan, "source_key").withColumn("taken", source_mixing.copies_taken(F.col("place")))
    repeats = F.sequence(F.lit(1), F.col("taken").cast("int"))
    return restored(taken.filter("taken > 0").select("text", "rest", F.explode(repeats)), docs)


def add_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the token ids that training reads."""
    return piece_tokens.with_token_ids(docs, piece_model())
