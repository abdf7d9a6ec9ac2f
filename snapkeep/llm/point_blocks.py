"""Vectors of whole numbers, and their exact comparison in blocks of bounded size.

Searches by largest inner product work on whole numbers, so scores and ties
are the same on every machine.  To search by distance, each candidate gets
one more component that makes all candidates equally long, and each query a
zero there: the largest inner product is then the smallest distance.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASKING = 2048  # queries of a comparison
ROWS = 8192  # candidates of a comparison
STRIP = 256  # queries whose scores are held at a time
SLACK = 1e-6  # rounding of distances, as a share of the longest candidate
EXACT = 2.0**53  # sums of whole numbers below this are exact in floating point


def whole_points(rows: DataFrame, steps: int) -> DataFrame:
    """``rows`` (id, vector, ...) with ``point`` instead of ``vector``: each component in steps of 1/``steps``, rounded down.

    Rows without an id and vectors that are null or hold null or non-finite
    components are left out.  Of rows that share an id, the smallest counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [c for c in rows.columns if c != "id"]
    rows = rows.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.groupBy("id").agg(F.min(F.struct(*others)).alias("row")).select("id", "row.*")
    return rows.withColumn("point", F.transform("vector", lambda x: F.floor(steps * x.cast("double")))).drop("vector")


def measure(points: DataFrame) -> tuple[int, int, float]:
    """How many points there are, the components of the longest list, and the largest squared length."""
    squares = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, width, longest = points.agg(F.count("*"), F.max(F.size("point")), F.max(squares)).first()
    return count, width or 0, longest or 0.0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def lifted(points: np.ndarray, longest: float | None) -> np.ndarray:
    """Candidates with the component that makes them equally long; queries, without ``longest``, with a zero."""
    points = points.astype(np.float64)
    last = np.zeros(len(points)) if longest is None else np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
    return np.column_stack([points, last])


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(squares, 0))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers; in floating point, which is faster, where no sum can round."""
    most = [float(np.abs(side).max(initial=0)) for side in (left, right)]
    if most[0] * most[1] * left.shape[1] < EXACT:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def best_of_block(
    asked: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: Callable[[slice, np.ndarray], np.ndarray], count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``count`` best allowed rows of every query; ties go to the smaller id.

    ``allowed`` gets a range of queries and their scores with all rows.
    """
    found = []
    for start in range(0, len(asked), STRIP):
        part = slice(start, start + STRIP)
        scores = inner_products(asked[part], rows)
        fits = allowed(part, scores)
        least = np.where(fits, scores, np.iinfo(np.int64).min)
        if len(rows) > count:
            fits &= scores >= np.partition(least, len(rows) - count, axis=1)[:, len(rows) - count, None]
        query, row = np.nonzero(fits)
        order = np.lexsort((ids[row], -scores[query, row], query))
        query, row = query[order], row[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < count
        found.append((query[first] + start, row[first], scores[query[first], row[first]]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def compare_in_blocks(asking: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(queries, rows)`` for blocks that together bring each query of a ``place`` to every row there.

    Both sides of a place are cut by their ids, so no task holds a whole
    place, however many rows it has.
    """
    blocks = lambda frame, size, name: frame.groupBy("place").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    sizes = blocks(asking, ASKING, "lefts").join(blocks(rows, ROWS, "rights"), "place")
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asking.join(sizes, "place").withColumn("i", own("lefts")).withColumn("j", every("rights"))
    right = rows.join(sizes, "place").withColumn("j", own("rights")).withColumn("i", every("lefts"))
    keys, spare = ["place", "i", "j"], ["lefts", "rights"]
    return left.drop(*spare).groupBy(*keys).cogroup(right.drop(*spare).groupBy(*keys)).applyInArrow(compare, schema)
