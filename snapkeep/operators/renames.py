"""Rename requests: parsing, validation and folding.

A rename request is one run's list of ``old -> new`` pairs, as typed on a
command line.  All pairs apply at once: a swap exchanges two names and a
chain moves each name one step only.  For an old name given twice the higher
``pair_no`` wins.  Names match exactly; white space and case matter.

Requests stay in a table: :func:`request_maps` gives one name map per request.
Only the pairs of one chosen request, a run's own parameters, are read into a
Python dict, by :func:`rename_mapping`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def unique_pairs(requests: DataFrame) -> DataFrame:
    """Requests with copied rows collapsed (one row per request and pair)."""
    return requests.dropDuplicates(["request_id", "pair_no"])


def effective_pairs(requests: DataFrame) -> DataFrame:
    """The pairs that apply: per request and old name, the highest ``pair_no``."""
    pairs = unique_pairs(requests)
    best = F.max_by(F.struct("pair_no", "new_name"), F.col("pair_no"))
    return (
        pairs.groupBy("request_id", "old_name")
        .agg(best.alias("b"))
        .select("request_id", "b.pair_no", "old_name", "b.new_name")
    )


def request_pairs(requests: DataFrame) -> DataFrame:
    """``request_id, pairs``: the old and new names that each request applies."""
    pairs = effective_pairs(requests).where(F.col("old_name").isNotNull())
    return pairs.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("old_name", "new_name"))).alias("pairs")
    )


def request_maps(requests: DataFrame) -> DataFrame:
    """``request_id, renames``: one name map per request."""
    return request_pairs(requests).select("request_id", F.map_from_entries("pairs").alias("renames"))


def rename_mapping(requests: DataFrame, request_id: int) -> dict[str, str]:
    """The names that one request maps; other requests are not read to the caller."""
    pairs = effective_pairs(requests.where(F.col("request_id") == request_id))
    return {r.old_name: r.new_name for r in pairs.collect() if r.old_name is not None}


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A ``map<string,string>`` literal for a rename mapping."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    kv = [F.lit(x) for pair in mapping.items() for x in pair]
    return F.create_map(*kv)


def check_requests(requests: DataFrame, header_names: DataFrame) -> DataFrame:
    """Status of every rename pair before any history is rewritten.

    ``header_names`` holds ``file_id, column_name`` of every history dataset.
    The first status that applies wins: ``overridden``, ``no_op``,
    ``absent``, ``collision``, ``swap``, ``chain``, else ``ok``.  All tests
    are equi-joins on names within a request or against the header names.
    """
    pairs = unique_pairs(requests).select("request_id", "pair_no", "old_name", "new_name")
    top = Window.partitionBy("request_id", "old_name")
    pairs = pairs.withColumn("overridden", F.col("pair_no") < F.max("pair_no").over(top))
    live = pairs.where(~F.col("overridden"))

    same_new = (
        live.groupBy("request_id", "new_name").agg(F.count(F.lit(1)).alias("n_same_new"))
    )
    olds = live.select("request_id", F.col("old_name").alias("new_name")).distinct().withColumn("is_old", F.lit(True))
    swaps = live.select(
        "request_id",
        F.col("old_name").alias("new_name"),
        F.col("new_name").alias("old_name"),
    ).distinct().withColumn("is_swap", F.lit(True))
    names = header_names.select("file_id", "column_name").distinct()
    present = names.select(F.col("column_name").alias("old_name")).distinct().withColumn("present", F.lit(True))
    both = (
        pairs.select("request_id", "pair_no", "old_name", "new_name")
        .join(names.withColumnRenamed("column_name", "old_name"), "old_name")
        .join(names.withColumnRenamed("column_name", "new_name"), ["file_id", "new_name"])
        .select("request_id", "pair_no")
        .distinct()
        .withColumn("together", F.lit(True))
    )
    all_olds = pairs.select("request_id", F.col("old_name").alias("new_name")).distinct().withColumn(
        "new_is_old", F.lit(True)
    )
    j = (
        pairs.join(same_new, ["request_id", "new_name"], "left")
        .join(olds, ["request_id", "new_name"], "left")
        .join(swaps, ["request_id", "new_name", "old_name"], "left")
        .join(present, "old_name", "left")
        .join(both, ["request_id", "pair_no"], "left")
        .join(all_olds, ["request_id", "new_name"], "left")
    )
    # A pair counts itself in n_same_new only when it is live.
    others_same_new = F.coalesce("n_same_new", F.lit(0)) - F.when(~F.col("overridden"), 1).otherwise(0)
    status = (
        F.when(F.col("overridden"), "overridden")
        .when(F.col("new_name") == F.col("old_name"), "no_op")
        .when(F.col("present").isNull(), "absent")
        .when(
            (others_same_new > 0) | (F.col("together").isNotNull() & F.col("new_is_old").isNull()),
            "collision",
        )
        .when(F.col("is_swap").isNotNull(), "swap")
        .when(F.col("is_old").isNotNull(), "chain")
        .otherwise("ok")
    )
    return j.select(
        "request_id", F.col("pair_no").cast("int"), "old_name", "new_name", status.alias("status")
    )


def fold_requests(names: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply requests in increasing id to a whole set of names.

    ``names`` holds one ``original_name`` per column.  A request that would
    leave two equal names in the set is skipped.  The set is folded in one
    ``aggregate`` expression over the requests' maps.  Returns
    ``original_name, final_name, changes``.
    """
    # Collecting skips nulls, so both lists come from one aggregation.
    runs = request_pairs(requests).select(F.struct("request_id", "pairs").alias("run"))
    collected = names.select("original_name").unionByName(runs, allowMissingColumns=True)
    collected = collected.agg(
        F.collect_list("original_name").alias("orig"), F.array_sort(F.collect_list("run")).alias("runs")
    )
    init = F.struct(
        F.col("orig").alias("cur"),
        F.transform("orig", lambda _: F.lit(0)).alias("changes"),
    )

    def step(acc: Column, m: Column) -> Column:
        new = F.transform(acc["cur"], lambda n: F.coalesce(F.try_element_at(m, n), n))
        ok = F.size(F.array_distinct(new)) == F.size(new)
        changed = F.transform(acc["changes"], lambda c, i: c + F.when(ok & (F.get(new, i) != F.get(acc["cur"], i)), 1).otherwise(0))
        return F.struct(F.when(ok, new).otherwise(acc["cur"]).alias("cur"), changed.alias("changes"))

    folded = F.aggregate(F.transform("runs", lambda run: F.map_from_entries(run["pairs"])), init, step)
    out = collected.select("orig", folded.alias("f"))
    cells = F.arrays_zip(
        F.col("orig").alias("original_name"), F.col("f.cur").alias("final_name"), F.col("f.changes").alias("changes")
    )
    return out.select(F.inline(cells)).select(
        "original_name", "final_name", F.col("changes").cast("int").alias("changes")
    )
