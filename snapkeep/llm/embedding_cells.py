"""Group near-duplicate embeddings that carry the same label.

Spherical k-means, fitted on a bounded sample, assigns every vector to a
cell.  A vector also visits each cell that may hold a vector linked with it,
so links across cell borders are not lost.  Within a cell and label, cosines
are computed in blocks of bounded size in double precision.

Equal vectors are compared once.  Vectors that are null, zero or hold null or
non-finite components, and vectors without a label, link with nothing and are
kept.  Repeated ids count as rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapkeep.llm.checkpoints import stage_table
from snapkeep.operators.components import connected_components

SAMPLE = 20_000  # vectors that the cells are fitted on
CELL = 1000  # vectors per cell that are aimed at
CELLS = 2048
BLOCK = 1000  # vectors on either side of a comparison
MARGIN = 1e-6  # of a distance, for rounding


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spherical_means(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def block_groups(rows: pa.Table, least: float) -> pa.Table:
    """Links of one block: their number for home vectors, and a local group for every linked vector."""
    side = rows["side"].to_numpy()
    ids, weights, home = rows["id"].to_numpy(), rows["weight"].to_numpy(), rows["home"].to_numpy()
    units = unit_rows(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    near = (units[left] @ units[right].T >= least) & (ids[left][:, None] != ids[right][None, :])
    links = near @ weights[right]
    label_left, label_right = ids[left].copy(), ids[right].copy()
    most = np.iinfo(np.int64).max
    while near.any():
        before = label_left.copy(), label_right.copy()
        label_left = np.minimum(label_left, np.where(near, label_right[None, :], most).min(axis=1))
        label_right = np.minimum(label_right, np.where(near, label_left[:, None], most).min(axis=0))
        if (before[0] == label_left).all() and (before[1] == label_right).all():
            break
    one, other = near.any(axis=1), near.any(axis=0)
    return pa.table(
        {
            "id": np.concatenate([ids[left][one], ids[right][other]]),
            "links": np.concatenate([np.where(home[left], links, 0)[one], np.zeros(other.sum(), np.int64)]).astype(np.int64),
            "group": np.concatenate([label_left[one], label_right[other]]),
        }
    )


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``."""
    rows = vectors.select(
        vectors[id_col].alias("own"), vectors[label_col].alias("label"), vectors[vector_col].alias("vector")
    )
    whole = rows.filter(usable(F.col("vector")) & F.col("label").isNotNull())
    classes = whole.groupBy("label", "vector").agg(F.min("own").alias("id"), F.count("*").alias("weight"))
    classes = stage_table(classes, "vector_classes")
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    if not len(sample):
        return rows.select(
            F.col("own").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("own").alias("component_id"), F.lit(True).alias("kept")
        )
    cells = int(min(CELLS, len(sample), -(-classes.count() // CELL)))
    centres = spherical_means(unit_rows(np.stack(sample).astype(np.float64)), cells)
    reach = np.sqrt(2 - 2 * least) + MARGIN  # distance of unit vectors that are just linked
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))

    @F.pandas_udf("array<int>")
    def cells_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The vector's own cell and then the cells it visits.

        A linked vector of another cell lies beyond the border to that cell,
        so the border is no farther than a link reaches.
        """
        for batch in batches:
            products = unit_rows(np.stack(batch).astype(np.float64)) @ centres.T
            own = products.argmax(axis=1)
            near = products.max(axis=1, keepdims=True) - products <= reach * gaps[own] + MARGIN
            near[np.arange(len(own)), own] = False
            yield pd.Series([np.append(cell, np.flatnonzero(row)).astype(np.int32) for cell, row in zip(own, near)])

    placed = classes.withColumn("cells", cells_of("vector"))
    placed = placed.select("id", "weight", "vector", "label", F.posexplode("cells").alias("place", "cell"))
    placed = stage_table(placed.withColumn("home", F.col("place") == 0).drop("place"), "vector_cells")
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(sizes, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["label", "cell", "id", "weight", "vector", "home"]
    left = placed.filter("home").select(*columns, F.lit(0).alias("side"), F.col("block").alias("i"), every.alias("j"))
    right = placed.select(*columns, F.lit(1).alias("side"), every.alias("i"), F.col("block").alias("j"))
    found = left.unionByName(right).groupBy("label", "cell", "i", "j")
    found = found.applyInArrow(lambda rows: block_groups(rows, least), "id long, links long, group long")
    found = stage_table(found, "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("group").alias("b")))
    facts = classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    facts = facts.select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    component = F.coalesce("component", "own")
    return rows.join(facts, ["label", "vector"], "left").select(
        F.col("own").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("own")).alias("kept"),
    )
