"""Header-level operators: catalogs, defects, layouts, lineage, schemas.

These read only the header of each file (one aggregated row per file), so
their cost is one pass over the records plus work proportional to the number
of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.names import year_in_name
from snapkeep.sources.records import header_cells


def header_catalog(files: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per header field of each file: ``file_id, path, position, column_name``.

    ``files`` carries ``file_id`` and ``path``; files without a non-blank
    record have no header and give no rows.  Blank and repeated names appear
    at each position.
    """
    with_header = files.select("file_id", "path").join(headers.select("file_id", "header"), "file_id")
    return header_cells(with_header).select("file_id", "path", "position", "column_name")


def header_defects(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Files whose header cannot be loaded safely.

    ``blank`` (an empty name; white space alone is not blank), ``repeated``
    (a name occurring twice or more, exactly) and ``case_clash`` (two
    different names equal after lower-casing, reported lower-cased).
    """
    cells = header_catalog(files, headers)
    blank = (
        cells.where(F.col("column_name") == "")
        .select("file_id", "path", F.lit("blank").alias("defect"), F.lit("").alias("column_name"))
        .distinct()
    )
    repeated = (
        cells.groupBy("file_id", "path", "column_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("file_id", "path", F.lit("repeated").alias("defect"), "column_name")
    )
    clash = (
        cells.groupBy("file_id", "path", F.lower("column_name").alias("column_name"))
        .agg(F.count_distinct(cells["column_name"]).alias("n"))
        .where(F.col("n") >= 2)
        .select("file_id", "path", F.lit("case_clash").alias("defect"), "column_name")
    )
    return blank.unionByName(repeated).unionByName(clash)


def header_layouts(datasets: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct exact headers among ``datasets`` (``feed_id, file_id``).

    Two datasets share a layout when their headers hold the same names in
    the same order.  Grouping on the header array lets each layout be read
    with one scan.
    """
    return (
        datasets.join(headers.select("file_id", "header"), "file_id")
        .groupBy(F.col("header").alias("columns"))
        .agg(F.count(F.lit(1)).alias("datasets"), F.count_distinct("feed_id").alias("feeds"))
    )


def column_lineage(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per feed and column name, the yearly files whose header holds it.

    ``files`` carries ``feed_id, file_id, name``; only names ending with four
    digits and ``.csv`` count, those digits being the file's year.
    """
    yearly = files.select("feed_id", "file_id", year_in_name(F.col("name")).alias("year")).where(
        F.col("year").isNotNull()
    )
    names = (
        yearly.join(headers.select("file_id", "header"), "file_id")
        .select("feed_id", "file_id", "year", F.explode(F.array_distinct("header")).alias("column_name"))
    )
    return names.groupBy("feed_id", "column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def describe_schema(snapshots: DataFrame) -> DataFrame:
    """A warehouse schema per snapshot header: ``feed_id, file_id, schema_json``.

    One JSON object per header name, in header order, each a nullable text
    field with no description and no children.  Repeated names appear as
    often as they occur.
    """

    def field(n):
        return F.struct(
            n.alias("name"),
            F.lit("NULLABLE").alias("mode"),
            F.lit("STRING").alias("type"),
            F.lit("").alias("description"),
            F.array().cast("array<string>").alias("fields"),
        )

    return snapshots.where(F.col("header").isNotNull()).select(
        "feed_id", "file_id", F.to_json(F.transform("header", field)).alias("schema_json")
    )


def schema_change(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Names added to or removed from a feed's header between two snapshots.

    ``current`` and ``previous`` hold ``feed_id, header``.  ``added`` uses the
    current position, ``removed`` the previous one; reordering alone gives
    nothing.
    """
    pair = current.select("feed_id", F.col("header").alias("cur")).join(
        previous.select("feed_id", F.col("header").alias("prev")), "feed_id"
    )
    pair = pair.where(F.col("cur").isNotNull() & F.col("prev").isNotNull())

    def changes(kind: str, side: str, other: str) -> DataFrame:
        return pair.select("feed_id", F.posexplode(side).alias("position", "column_name"), other).where(
            ~F.array_contains(F.col(other), F.col("column_name"))
        ).select("feed_id", F.lit(kind).alias("change"), F.col("position").cast("int"), "column_name")

    return changes("added", "cur", "prev").unionByName(changes("removed", "prev", "cur"))
