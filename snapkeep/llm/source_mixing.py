"""Mix document sources to target weights without sorting documents.

Every document gets a fixed hash.  Word counts are summed by source and hash
range, the range in which a source's budget ends is found from the running
sum of its histogram, and only that range is split again.  What remains is
one hash threshold per source: documents below it are taken once more than
the others.  Budgets are nested: a larger budget takes every document that a
smaller one takes.

Null sources form a source of their own.  Documents without words are taken
like any others and add nothing.  Repeated rows share a hash and are taken or
left together.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapkeep.llm.checkpoints import stage_table

BITS = 12  # hash bits that one histogram splits
LEVELS = 3  # histograms; 36 bits tell apart the documents of any source


def source_key(source: Column) -> Column:
    """A key that is never null: null and empty sources stay apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def document_hash(doc_id: Column, text: Column) -> Column:
    """Position of a document in the mixing order, 36 bits; rows without an id are placed by their text."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), 64 - BITS * LEVELS)


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source_key, weight, source_size).

    ``share`` times all words is split by weight; a target stops at ``most``
    times its source's size and the excess is shared again among the others
    until no target is above its limit.
    """
    limit = most * F.col("source_size")
    level = 0.0
    while True:
        full = limit <= level * F.col("weight")
        left, weight, open_sources = sources.agg(
            F.coalesce(share * F.sum("source_size") - F.sum(F.when(full, limit).otherwise(0.0)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(~full, 1)),
        ).first()
        raised = left / weight if open_sources and weight > 0 else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = raised


def source_thresholds(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: its size, target, whole copies and the hash below which one more copy is taken.

    ``sizes`` has (source_key, place, size) per document, ``weights`` has
    (source_key, weight).  Rows per source are written between steps, so
    Spark knows how small they are and does not shuffle documents by source.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    plan = share_targets(stage_table(totals.join(weights, "source_key"), "mix_sources"), share, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("copies", copies.cast("long")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size")
    )
    bounds = plan.select("source_key", "budget", F.lit(0).cast("long").alias("below"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        cell = F.shiftright("place", shift)
        inside = sizes.join(bounds, "source_key").filter(F.shiftright("place", shift + BITS) == F.col("below"))
        cells = inside.groupBy("source_key", "budget", cell.alias("cell")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source_key").orderBy("cell")
        before = F.sum("words").over(running) - F.col("words")
        # The last range that begins within the budget is the one that holds its end.
        bounds = (
            cells.withColumn("before", before)
            .filter(F.col("before") <= F.col("budget"))
            .groupBy("source_key")
            .agg(F.max_by(F.struct("cell", "budget", "before", "words"), "cell").alias("end"))
            .select(
                "source_key",
                (F.col("end.budget") - F.col("end.before")).alias("budget"),
                F.col("end.cell").alias("below"),
                F.col("end.words").alias("words"),
            )
        )
        bounds = stage_table(bounds if level == LEVELS else bounds.drop("words"), "mix_ends")
    nearer = F.col("left") * 2 >= F.col("words")
    ends = bounds.select("source_key", F.col("budget").alias("left"), "below", "words")
    thresholds = plan.join(ends, "source_key").select(
        "source_key",
        "source_size",
        "target",
        "copies",
        F.when((F.col("left") > 0) & nearer, F.col("below") + 1).otherwise(F.col("below")).alias("threshold"),
    )
    return stage_table(thresholds, "mix_thresholds")


def copies_taken(place: Column) -> Column:
    """Copies of a document that the mix takes, given its source's row of :func:`source_thresholds`."""
    return F.col("copies") + F.when(place < F.col("threshold"), 1).otherwise(0)


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for sources in code-point order, null last, repeating ``cycle``.

    Works on one row per source, not on documents.
    """
    order = Window.orderBy(F.col("source_key") == "", "source_key")
    place = (F.row_number().over(order) - 1) % len(cycle) + 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.select("source_key").distinct().select("source_key", F.element_at(weights, place).alias("weight"))
