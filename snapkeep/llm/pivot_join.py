"""Exact nearest neighbours by a join over Voronoi cells.

Pivots divide queries and candidates into cells.  From two summaries, the
radius of each cell of queries and the candidates nearest to each pivot,
follows a distance within which every query of a cell has all its
neighbours.  A candidate is sent only to the groups of queries that may need
it, and each group is solved locally.  The result does not depend on the
pivots; they decide how much is sent.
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
    ASKING,
    SLACK,
    best_of_block,
    compare_in_blocks,
    distances,
    lifted,
    matrix,
    measure,
    whole_points,
)

PIVOTS = 512  # at most; they bound what the summaries bring to Spark's driver
FOUND = "query_id long, id long, score long"


def choose_pivots(points: DataFrame, count: int, width: int, longest: float) -> np.ndarray:
    """Different candidates, about the square root of their number; which ones depends on their ids only."""
    wanted = int(min(PIVOTS, np.ceil(np.sqrt(count))))
    sample = points.orderBy(F.xxhash64("id")).limit(wanted).select("point").toArrow()
    return lifted(np.unique(matrix(sample["point"], width), axis=0), longest)


def in_cells(points: DataFrame, pivots: np.ndarray, width: int, longest: float | None) -> DataFrame:
    """(id, cell, distance): the pivot nearest to each point."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(lifted(matrix(batch.column(1), width), longest), pivots)
            columns = [batch.column(0), pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cell", "distance"])

    return points.select("id", "point").mapInArrow(nearest, "id long, cell int, distance double")


def search_radius(radius: np.ndarray, gaps: np.ndarray, cells: np.ndarray, away: np.ndarray, count: int) -> np.ndarray:
    """For each cell of queries, a distance that holds ``count`` candidates besides the query itself.

    ``cells`` and ``away`` tell the pivot and the distance of the candidates
    nearest to each pivot.
    """
    if len(cells) <= count:
        return np.full(len(radius), np.inf)
    bounds = radius[:, None] + gaps[:, cells] + away
    return np.partition(bounds, count, axis=1)[:, count]


def group_cells(queries: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """A group for each cell: near cells share one until it has enough queries for a comparison."""
    groups, group = np.full(len(queries), -1), 0
    while (groups < 0).any():
        start = int(np.flatnonzero(groups < 0)[0])
        near = np.argsort(gaps[start], kind="stable")
        near = near[groups[near] < 0]
        filled = np.cumsum(queries[near])
        groups[near[: 1 + np.searchsorted(filled, ASKING)]] = group
        group += 1
    return groups


def nearest_rows(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``count`` other rows with the largest inner products, for rows where ``is_query`` holds.

    Components are rounded down to whole numbers of 1/``steps``; scores are
    exact.  Ties go to the smaller id.  See :func:`whole_points` for rows that
    take no part and for repeated ids.
    """
    asks = F.coalesce(is_query, F.lit(False))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"), asks.alias("asks"))
    points = stage_table(whole_points(rows, steps), "points")
    size, width, longest = measure(points)
    asking = points.filter("asks").drop("asks")
    found = points.sparkSession.createDataFrame([], FOUND)
    if size:
        pivots = choose_pivots(points, size, width, longest)
        found = best_in_groups(points.drop("asks"), asking, pivots, width, longest, count)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def best_in_groups(
    points: DataFrame, asking: DataFrame, pivots: np.ndarray, width: int, longest: float, count: int
) -> DataFrame:
    """(query_id, id, score) with the ``count`` best of each query among them."""
    slack = SLACK * np.sqrt(longest)
    gaps = distances(pivots, pivots)
    nearest = Window.partitionBy("cell").orderBy("distance", "id")
    summary = in_cells(points, pivots, width, longest).withColumn("rank", F.row_number().over(nearest))
    summary = summary.filter(F.col("rank") <= count + 1).select("cell", "distance").toPandas()
    asked = in_cells(asking, pivots, width, None).groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
    asked = asked.orderBy("cell").toPandas()
    used, radius = asked["cell"].to_numpy(), asked["radius"].to_numpy()
    reach = slack + search_radius(radius, gaps[used], summary["cell"].to_numpy(), summary["distance"].to_numpy(), count)
    groups = group_cells(asked["n"].to_numpy(), gaps[np.ix_(used, used)])
    group_of = dict(zip(used.tolist(), groups.tolist()))

    everywhere, reach = np.isinf(reach), np.where(np.isinf(reach), 0, reach)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates with the groups that may need them."""
        for batch in batches:
            away = distances(lifted(matrix(batch.column(1), width), longest), pivots)
            # A query lies within its cell's radius, and on its own pivot's side of the border to the candidate's cell.
            home, other = away.argmin(axis=1), away[:, used]
            border = other**2 - away.min(axis=1)[:, None] ** 2
            near = (other <= radius + reach) & (border <= 2 * gaps[home][:, used] * reach + slack * (1 + other))
            near |= everywhere
            places = [np.unique(groups[row]).astype(np.int32) for row in near]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.int32()))], ["id", "point", "places"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = distances(lifted(matrix(batch.column(1), width), None), pivots).argmin(axis=1)
            places = pa.array([group_of[c] for c in cells.tolist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, places], ["id", "point", "place"])

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        own, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
        others = lambda part, scores: own[part][:, None] != ids
        query, row, score = best_of_block(matrix(queries["point"], width), matrix(rows["point"], width), ids, others, count)
        return pa.table({"query_id": own[query], "id": ids[row], "score": score})

    sent = points.select("id", "point").mapInArrow(needed, "id long, point array<long>, places array<int>")
    sent = stage_table(sent.select("id", "point", F.explode("places").alias("place")), "sent")
    asking = asking.select("id", "point").mapInArrow(grouped, "id long, point array<long>, place int")
    return compare_in_blocks(asking, sent, compare, FOUND)
