"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.sources.shared import keep_now

TASK_LINKS = 1 << 20  # links that one task may hold


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes are numbers or strings.  Rows with a null and links of a node to
    itself count for nothing.  Up to ``task_links`` different links are joined
    up in one task.  More links are joined in steps that never gather a
    node's neighbours, so a node may have any number of them.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links = keep_now(links.distinct())
    if links.limit(task_links + 1).count() > task_links:
        return components_by_stars(links)
    kind = links.schema["node"].dataType.simpleString()
    return links.coalesce(1).mapInArrow(joined_up, f"node {kind}, component {kind}")


def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and components of all links of a task."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not rows:
        return
    ends = pa.chunked_array([*rows["node"].chunks, *rows["to"].chunks]).combine_chunks()
    names = ends.unique()
    names = names.take(pc.array_sort_indices(names))
    a, b = np.split(pc.index_in(ends, names).to_numpy(), 2)
    least = np.arange(len(names))
    while True:
        before, low = least.copy(), np.minimum(least[a], least[b])
        # The component's name so far takes the smaller name too, so whole components move at once.
        for ends_of_links in (a, b):
            np.minimum.at(least, before[ends_of_links], low)
        while (least[least] != least).any():
            least = least[least]
        if (least == before).all():
            break
    yield pa.RecordBatch.from_arrays([names, names.take(pa.array(least))], ["node", "component"])


def components_by_stars(links: DataFrame) -> DataFrame:
    """Components of links (node, to) with ``node > to``, in steps over the whole table.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    """
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            centres = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return links.select("node", F.col("to").alias("component")).unionByName(centres)
        seen = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.filter("node != to").distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        links = keep_now(smaller.filter("node != to").distinct())
