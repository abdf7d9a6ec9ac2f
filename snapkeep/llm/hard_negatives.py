"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

A multiway tree over all rows is fitted on a bounded sample.  Its leaves hold
every row, and its distance ranges cover every row, so searches in it are
exact.  A search visits only leaves that the ring between its lowest and its
highest score can reach, and compares whole leaves there in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.llm.checkpoints import stage_table
from snapkeep.llm.point_blocks import (
    ROWS,
    SLACK,
    best_of_block,
    compare_in_blocks,
    lifted,
    matrix,
    measure,
    whole_points,
)
from snapkeep.llm.split_tree import SplitTree

SAMPLE = 20_000  # rows that the tree is fitted on
LEAVES = 512  # roughly; leaves with more rows than a comparison are cut in blocks
QUERY = ["id", "label", "point", "asked", "low", "high"]
LOWEST, HIGHEST = -(2**62), 2**62


def fit_tree(points: DataFrame, count: int, width: int, longest: float) -> SplitTree:
    """A tree whose leaves hold about a comparison's rows each, with the distance ranges of all points."""
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE).select("point").toArrow()
    sample = lifted(matrix(sample["point"], width), longest)
    tree = SplitTree(sample, int(max(len(sample) * ROWS / count, len(sample) / LEAVES)))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.widen(lifted(matrix(batch.column(0), width), longest))
        slots = np.flatnonzero(tree.most >= 0)
        columns = [pa.array(slots), pa.array(tree.least.flat[slots]), pa.array(tree.most.flat[slots])]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "least", "most"])

    seen = points.select("point").mapInArrow(ranges, "slot long, least double, most double")
    seen = seen.groupBy("slot").agg(F.min("least").alias("least"), F.max("most").alias("most")).toPandas()
    np.put(tree.least, seen["slot"], seen["least"])
    np.put(tree.most, seen["slot"], seen["most"])
    return tree


class LeafSearch:
    """Exact searches among the rows (id, label, point) of a table."""

    def __init__(self, points: DataFrame):
        count, self.width, self.longest = measure(points)
        self.label = dict(points.dtypes)["label"]
        self.tree = tree = fit_tree(points, max(count, 1), self.width, self.longest)
        width, longest = self.width, self.longest

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = tree.leaf_of(lifted(matrix(batch.column(2), width), longest))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], ["id", "label", "point", "place"])

        rows = points.select("id", "label", "point")
        self.rows = stage_table(rows.mapInArrow(placed, f"id long, label {self.label}, point array<long>, place int"), "leaves")

    def best(self, asking: DataFrame, same: bool, count: int) -> DataFrame:
        """(id, asked, other, score, rank): for each query (id, asked), the ``count`` highest scores from ``low`` to ``high``.

        Only rows of the same or, without ``same``, of other labels count.
        Ties go to the smaller id.
        """
        tree, width, longest = self.tree, self.width, self.longest
        slack = SLACK * np.sqrt(longest)

        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = lifted(matrix(batch.column(2), width), None)
                squares = (points**2).sum(axis=1) + longest
                low, high = (batch.column(k).to_numpy() for k in (4, 5))
                near, far = (np.sqrt(np.maximum(squares - 2.0 * score, 0)) for score in (high, low))
                row, leaf = tree.reached(points, near - slack, far + slack)
                order = np.argsort(row, kind="stable")
                bounds = pa.array(np.searchsorted(row[order], np.arange(len(points) + 1)), pa.int32())
                places = pa.ListArray.from_arrays(bounds, pa.array(leaf[order], pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, places], [*QUERY, "places"])

        kinds = f"id long, label {self.label}, point array<long>, asked long, low long, high long, places array<int>"
        asking = asking.select(*QUERY).mapInArrow(visits, kinds)
        return self.best_in_leaves(stage_table(asking.select(*QUERY, F.explode("places").alias("place")), "visits"), same, count)

    def best_in_leaves(self, asking: DataFrame, same: bool, count: int) -> DataFrame:
        """:meth:`best` among the rows of the leaf ``place`` of each query."""
        width = self.width

        def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
            own, asked, low, high = (queries[c].to_numpy() for c in ("id", "asked", "low", "high"))
            ids, labels = rows["id"].to_numpy(), [side["label"].to_numpy() for side in (queries, rows)]
            labels = np.unique(np.concatenate(labels), return_inverse=True)[1]
            mine, theirs = labels[: len(own), None], labels[len(own) :]

            def fits(part: slice, scores: np.ndarray) -> np.ndarray:
                related = ((mine[part] == theirs) == same) & (own[part, None] != ids)
                return related & (scores >= low[part, None]) & (scores <= high[part, None])

            query, row, score = best_of_block(matrix(queries["point"], width), matrix(rows["point"], width), ids, fits, count)
            return pa.table({"id": own[query], "asked": asked[query], "other": ids[row], "score": score})

        found = compare_in_blocks(asking, self.rows, compare, "id long, asked long, other long, score long")
        best = Window.partitionBy("id", "asked").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)

    def nearest(self, asking: DataFrame, count: int) -> DataFrame:
        """The ``count`` best rows of each query's own label.

        What its own leaf holds sets a score that the others have to reach,
        which keeps the search out of far leaves.
        """
        asking = asking.withColumn("asked", F.lit(0).cast("long")).withColumn("high", F.lit(HIGHEST))
        home = self.rows.select("id", (F.col("place") + 0).alias("place"))
        start = asking.withColumn("low", F.lit(LOWEST)).join(home, "id")
        least = self.best_in_leaves(start, True, count).filter(F.col("rank") == count).select("id", F.col("score").alias("least"))
        asking = asking.join(least, "id", "left").withColumn("low", F.coalesce("least", F.lit(LOWEST)))
        return self.best(asking, True, count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows where ``is_anchor`` holds.

    An anchor's positives are the rows of its label with the largest inner
    products.  A positive's hard negatives are the best rows of other labels
    that score no more than the positive and at least ``least_percent`` of it.
    Components are rounded down to whole numbers of 1/``steps``, so scores
    are exact; ties go to the smaller id.

    Rows without a label take no part, nor do those that :func:`whole_points`
    leaves out.  Positives with negative scores have no hard negatives.
    """
    anchor = F.coalesce(is_anchor, F.lit(False))
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"), vectors[vector_col].alias("vector"), anchor.alias("asks")
    )
    points = stage_table(whole_points(rows.filter(F.col("label").isNotNull()), steps), "points")
    search = LeafSearch(points)
    anchors = points.filter("asks").drop("asks")
    pairs = stage_table(search.nearest(anchors, positives).select("id", F.col("other").alias("asked"), F.col("score").alias("high")), "positives")
    low = F.expr(f"({least_percent} * high + 99) div 100")
    found = search.best(anchors.join(pairs.filter("high >= 0"), "id").withColumn("low", low), False, negatives)
    return found.join(pairs, ["id", "asked"]).select(
        F.col("id").alias("anchor_id"),
        F.col("asked").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
