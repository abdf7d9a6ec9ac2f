"""Column drift: headers compared with a contract or with a target header.

Names compare exactly (case and white space matter) as string values; no
Spark name resolution is involved, so names with dots, hyphens or leading
digits need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_COLUMN = "enrollment_year"


def contract_maps(contract: DataFrame) -> DataFrame:
    """Per contract: ``renames`` (source -> published map), ``published``
    (published names in position order) and ``entries`` (``array<struct<
    position, name>>`` in position order).

    One group per contract, bounded by the contract's width.
    """
    entry = F.struct(F.col("position").cast("int").alias("position"), F.col("published_name").alias("name"))
    return contract.groupBy("contract_id").agg(
        F.map_from_entries(F.collect_list(F.struct("source_name", "published_name"))).alias("renames"),
        F.array_sort(F.collect_list(entry)).alias("entries"),
        F.collect_list("source_name").alias("sources"),
    ).withColumn("published", F.transform("entries", lambda e: e["name"]))


def rename_names(names: Column, renames: Column) -> Column:
    """Rename all names at once: a name equal to a key takes its value."""
    return F.transform(names, lambda n: F.coalesce(F.try_element_at(renames, n), n))


def stamp_names(names: Column, period_column: str = PERIOD_COLUMN) -> Column:
    """Header after stamping the period: appended when absent, else unchanged."""
    return F.when(F.array_contains(names, period_column), names).otherwise(
        F.concat(names, F.array(F.lit(period_column)))
    )


def missing_entries(entries: Column, names: Column, skip: tuple[str, ...] = ()) -> Column:
    """Contract entries whose published name is absent from ``names``."""

    def absent(e: Column) -> Column:
        cond = ~F.array_contains(names, e["name"])
        if skip:
            cond = cond & ~e["name"].isin(*skip)
        return cond

    return F.filter(entries, absent)


def unexpected_names(header_rows: DataFrame, contract: DataFrame) -> DataFrame:
    """Header cells whose name is not a source name of the row's contract.

    ``header_rows`` carries ``contract_id`` and ``header``; the result keeps
    its other columns plus ``position`` and ``column_name``.  A blank name is
    unexpected, and a repeated unknown name gives a row per position.
    """
    carried = [c for c in header_rows.columns if c != "header"]
    cells = header_rows.select(*carried, F.posexplode("header").alias("position", "column_name"))
    known = contract.select("contract_id", F.col("source_name").alias("column_name"))
    return cells.join(known, ["contract_id", "column_name"], "left_anti").withColumn(
        "position", F.col("position").cast("int")
    )


def target_drift(datasets: DataFrame) -> DataFrame:
    """Per dataset, target names it lacks and names the target lacks.

    ``datasets`` carries ``feed_id, file_id, header`` (null for a file with
    no header) and ``target``.  ``missing`` rows use target positions,
    ``unexpected`` rows dataset positions.
    """
    d = datasets.withColumn("header", F.coalesce(F.col("header"), F.array().cast("array<string>")))
    missing = d.select("feed_id", "file_id", "header", F.posexplode("target").alias("position", "column_name"))
    missing = missing.where(~F.array_contains(F.col("header"), F.col("column_name"))).select(
        "feed_id", "file_id", F.lit("missing").alias("kind"), "position", "column_name"
    )
    extra = d.select("feed_id", "file_id", "target", F.posexplode("header").alias("position", "column_name"))
    extra = extra.where(~F.array_contains(F.col("target"), F.col("column_name"))).select(
        "feed_id", "file_id", F.lit("unexpected").alias("kind"), "position", "column_name"
    )
    return missing.unionByName(extra).withColumn("position", F.col("position").cast("int"))
