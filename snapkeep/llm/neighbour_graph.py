"""Approximate nearest neighbours by inner product, over graphs of neighbours.

The vectors are dealt into parts that fit a task, and in each part every
vector is linked with its nearest others there.  A search walks the graph of
each part greedily, along links in both directions: it begins at the nearest
of a sample of the part and goes on to the neighbours of the nearest vectors
found, until these have all been visited.  The best of all parts are the result.

The more vectors a graph has, the fewer of a vector's links lead to its true
neighbours.  A search therefore keeps as many vectors as the square root of
their number, and never fewer than BEAM.  As parts stay the same size, a
larger table has more of them, and its searches miss no more than before.

Equal vectors are one node.  Vectors that are null, zero or hold null or
non-finite components take no part, neither as queries nor as results.
Ties go to the smaller id.  Fewer than the asked number of results are
returned only where there are fewer candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapkeep.llm.checkpoints import stage_table
from snapkeep.llm.embedding_cells import usable

NEIGHBOURS = 24
PART = 32_768  # vectors of a graph, about
BEAM = 160  # fewest vectors that a search keeps
ARRIVING = 96  # links that a search follows backwards from one vector
STARTS = 4096  # vectors of a part among which a search finds its start
STARTED = 16  # of them, the nearest, where it begins
VISITED = 16  # vectors whose links are followed at once
ASKING = 8192  # queries of a task, about
STRIP = 128  # queries or vectors compared at a time


def top(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` best-scored rows of each key; Spark drops the others before it shuffles."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "other")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def dealt(rows: DataFrame, key: str, name: str, count: int) -> DataFrame:
    """``rows`` with a number below ``count`` that follows from the key."""
    return rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))


def part_count(nodes: DataFrame) -> int:
    return max(1, -(-nodes.count() // PART))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Short floats that keep the order of products; no product overflows."""
    return (vectors / np.abs(vectors).max(initial=1e-300)).astype(np.float32)


def most(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` highest scores of each row, in no order."""
    if count >= scores.shape[1]:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(scores, scores.shape[1] - count, axis=1)[:, -count:].copy()  # without the rest


def part_links(rows: pa.Table) -> pa.Table:
    """Links of each vector of a part with its nearest others."""
    ids, vectors = rows["id"].to_numpy(), scaled(matrix(rows["vector"]))
    count, nearest = min(NEIGHBOURS, len(ids) - 1), []
    for start in range(0, len(ids) if count else 0, STRIP):
        scores = vectors[start : start + STRIP] @ vectors.T
        own = np.arange(len(scores))
        scores[own, start + own] = -np.inf
        nearest.append(most(scores, count))
    others = np.concatenate(nearest).ravel() if nearest else np.zeros(0, np.int64)
    return pa.table({"id": np.repeat(ids, count), "other": ids[others]})


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """(id, other): up to NEIGHBOURS links of every node (id, vector) within its part."""
    rows = dealt(nodes.select("id", "vector"), "id", "part", part_count(nodes))
    return rows.groupBy("part").applyInArrow(part_links, "id long, other long")


def products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows i of ``left`` and j of ``right``, pair by pair."""
    steps = [slice(k, k + (1 << 15)) for k in range(0, len(i), 1 << 15)]
    return np.concatenate([np.einsum("ij,ij->i", left[i[s]], right[j[s]]) for s in steps] or [np.zeros(0, left.dtype)])


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def both_ways(vectors: np.ndarray, source: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the links of each vector begin in the list of linked vectors, and that list.

    Of the links that lead to a vector, the ARRIVING best are followed backwards.
    """
    order = np.lexsort((-products(vectors, source, vectors, target), target))
    arriving = target[order]
    order = order[np.arange(len(order)) - np.searchsorted(arriving, arriving) < ARRIVING]
    links = np.unique(np.concatenate([source * len(vectors) + target, target[order] * len(vectors) + source[order]]))
    return np.searchsorted(links, np.arange(len(vectors) + 1) * len(vectors)), links % len(vectors)


def walk_part(asked: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the vectors found, best first, and which of these places are filled."""
    beam, size = beam_width(len(vectors)), len(vectors)
    sample = np.unique(np.linspace(0, size - 1, min(size, STARTS)).astype(np.int64))
    node = sample[most(asked @ vectors[sample].T, STARTED)]
    query, node = np.repeat(np.arange(len(asked)), node.shape[1]), node.ravel()
    met = np.zeros(len(asked) * size, np.int32)
    nodes, scores = np.zeros((len(asked), 0), np.int64), np.zeros((len(asked), 0), np.float32)
    waiting = np.zeros(nodes.shape, bool)
    while True:
        place = query * size + node
        place = place[met[place] == 0]
        # Of equal places, the one written last counts.
        mark = np.arange(1, len(place) + 1, dtype=np.int32)
        met[place] = mark
        query, node = np.divmod(place[met[place] == mark], size)
        sizes = np.bincount(query, minlength=len(asked))
        column = stretches(np.zeros(len(asked), np.int64), sizes)
        new_nodes = np.zeros((len(asked), sizes.max(initial=0)), np.int64)
        new_scores = np.full(new_nodes.shape, -np.inf, np.float32)
        new_nodes[query, column], new_scores[query, column] = node, products(asked, query, vectors, node)
        nodes, scores = np.hstack([nodes, new_nodes]), np.hstack([scores, new_scores])
        waiting = np.hstack([waiting, new_scores > -np.inf])
        best = np.argsort(-scores, axis=1)[:, :beam]
        nodes, scores, waiting = (np.take_along_axis(x, best, axis=1) for x in (nodes, scores, waiting))
        visited = waiting & (np.cumsum(waiting, axis=1) <= VISITED)
        if not visited.any():
            return nodes, scores > -np.inf
        waiting &= ~visited
        query, column = np.nonzero(visited)
        node = nodes[query, column]
        sizes = bounds[node + 1] - bounds[node]
        query, node = np.repeat(query, sizes), linked[stretches(bounds[node], sizes)]


def beam_width(count: int) -> int:
    """How many of the nearest vectors found a search among ``count`` vectors keeps."""
    return max(BEAM, math.isqrt(count))


def walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, count: int = BEAM) -> DataFrame:
    """(id, other, score): the ``count`` nearest nodes found in each part from each query node, itself included."""
    parts, blocks = part_count(nodes), max(1, -(-queries.count() // ASKING))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    links = graph.groupBy("id").agg(F.collect_list("other").alias("links"))
    members = dealt(nodes.select("id", "vector").join(links, "id", "left"), "id", "part", parts).withColumn("block", every(blocks))
    asking = dealt(queries.select("id", "vector").toDF("query", "asked"), "query", "block", blocks).withColumn("part", every(parts))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(rows):
            rows = rows.sort_by("id")
            own, ids, exact = asked["query"].to_numpy(), rows["id"].to_numpy(), matrix(rows["vector"])
            lists = rows["links"].combine_chunks()
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            source = np.repeat(np.arange(len(ids)), sizes)
            target = np.searchsorted(ids, lists.flatten().to_numpy(zero_copy_only=False))
            vectors, wanted = scaled(exact), matrix(asked["asked"])
            bounds, linked = both_ways(vectors, source, target)
            for start in range(0, len(own), STRIP):
                few = wanted[start : start + STRIP]
                near, filled = walk_part(scaled(few), vectors, bounds, linked)
                query, column = np.nonzero(filled)
                node = near[query, column]
                score = products(few, query, exact, node)
                order = np.lexsort((ids[node], -score, query))
                order = order[np.arange(len(order)) - np.searchsorted(query, query) < count]
                found.append((own[start + query[order]], ids[node[order]], score[order]))
        return pa.table(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found)))))

    keys = ["part", "block"]
    return asking.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(search, "id long, other long, score double")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``count`` nearest other rows of each row where ``is_query`` holds."""
    rows = vectors.select(vectors[id_col].alias("own"), vectors[vector_col].alias("vector"), is_query.alias("asks"))
    rows = rows.filter(usable(F.col("vector")) & F.col("own").isNotNull())
    nodes = stage_table(rows.groupBy("vector").agg(F.min("own").alias("id")), "nodes")
    # A query needs at most the first ids of each node, one more for its own.
    first = Window.partitionBy("vector").orderBy("own")
    members = rows.select("vector", "own").distinct().withColumn("place", F.row_number().over(first))
    members = members.filter(F.col("place") <= count + 1).join(nodes, "vector")
    members = members.select(F.col("id").alias("other"), F.col("own").alias("member"))
    asking = stage_table(rows.filter("asks").select("own", "vector").distinct().join(nodes, "vector"), "asking")
    # So the best count + 1 nodes are enough, too.
    found = walk(neighbour_graph(nodes), nodes, asking.select("id", "vector").distinct(), count + 1)
    results = asking.select("own", "id").join(found, "id").join(members, "other").filter("own != member")
    results = top(results.select("own", F.col("member").alias("other"), "score"), "own", count)
    return results.select(F.col("own").alias("query_id"), "rank", F.col("other").alias(id_col), "score")
