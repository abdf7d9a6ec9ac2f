"""Conforming and renaming history files.

History datasets are each feed's yearly files; their headers drift over the
years.  Both jobs work per dataset at the header level first (one row per
dataset: its header, the target and an index array mapping target positions
to dataset positions), then make one pass over the datasets' records in
which each data row is projected with that index array.  There is one scan
per pass and no per-file loop: a dataset's layout is data, not code.

Values are never retyped: ``00501`` stays ``00501``.  Nulls and missing cells
are written as ``''``, and an absent target column is ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.markers import DEFAULT_MARKERS, blank_nulls, nullify_markers
from snapkeep.functions.names import year_in_name
from snapkeep.operators.drift import PERIOD_COLUMN, rename_names
from snapkeep.sources.layouts import repaired, with_layouts
from snapkeep.sources.records import computed_once, data_rows, header_is_defective, has_long_row
from snapkeep.sources.storage import StoredFiles


def _no_names() -> Column:
    return F.array().cast("array<string>")


def dataset_headers(store: StoredFiles, widths: bool = True) -> DataFrame:
    """Per history dataset: ``feed_id, file_id, path, name, header_no, header,
    columns, data_rows, long_row``; header columns are null for a file without
    a non-blank record.  Without ``widths`` there is no ``long_row`` and only
    header records are split.  ``columns`` has the stored column behind each
    name."""
    datasets = store.history_datasets()
    if not widths:
        heads = store.headers_of(datasets).select("file_id", "header_no", "header", "data_rows")
        return with_layouts(datasets.join(heads, "file_id", "left"), store.layouts)
    heads = store.headers_with_widths(datasets)
    heads = heads.select(
        "file_id", "header_no", "header", "data_rows", has_long_row(heads).alias("long_row")
    )
    return with_layouts(datasets.join(heads, "file_id", "left"), store.layouts)


def with_renamed_headers(datasets: DataFrame, renames: Column) -> DataFrame:
    """Datasets whose headers are renamed all at once by a name map."""
    return datasets.withColumn(
        "header", F.when(F.col("header").isNotNull(), rename_names(F.col("header"), renames))
    )


def align_accepted_feeds(
    store: StoredFiles,
    datasets: DataFrame,
    period: str,
    period_column: str = PERIOD_COLUMN,
) -> DataFrame:
    """Feeds an align run accepts, with their target: ``feed_id, target_file_id, target``.

    A feed is accepted when its snapshot for ``period`` exists with a header
    holding ``period_column`` and none of its datasets has a blank or
    repeated header name or a row longer than its header.
    """
    targets = store.snapshot_headers(period).select(
        "feed_id", F.col("file_id").alias("target_file_id"), F.col("header").alias("target")
    )
    bad = (
        datasets.where(
            F.col("header").isNotNull() & (header_is_defective(F.col("header")) | F.col("long_row"))
        )
        .select("feed_id")
        .distinct()
    )
    return targets.where(F.col("target").isNotNull() & F.array_contains("target", period_column)).join(
        bad, "feed_id", "left_anti"
    )


def align_targets(
    store: StoredFiles,
    datasets: DataFrame,
    period: str,
    period_column: str = PERIOD_COLUMN,
) -> DataFrame:
    """Per dataset of an accepted feed, its target header and index array.

    ``src_idx[i]`` is the stored column behind target name ``i``, or -1.
    """
    return with_indexes(datasets.join(align_accepted_feeds(store, datasets, period, period_column), "feed_id"))


def with_indexes(datasets: DataFrame) -> DataFrame:
    """Datasets with ``src_idx``, the stored column behind each name of ``target``, or -1."""
    header = F.coalesce(F.col("header"), _no_names())
    place = lambda n: (F.array_position(header, n) - 1).cast("int")
    src_idx = F.transform("target", lambda n: F.when(place(n) >= 0, F.get("columns", place(n))).otherwise(-1))
    return datasets.withColumn("src_idx", src_idx)


def aligned_values(markers=DEFAULT_MARKERS) -> Column:
    """One data row's cells in target order; '' for absent columns and nulls."""
    fields = F.col("fields")
    idx = F.col("src_idx")
    return F.transform(
        idx,
        lambda j: F.when(j >= 0, blank_nulls(nullify_markers(F.get(fields, j), markers))).otherwise(F.lit("")),
    )


def present_values(markers=DEFAULT_MARKERS) -> Column:
    """One data row's cells under the present header of its dataset; null for markers and columns without a source."""
    return F.transform("columns", lambda c: F.when(c >= 0, nullify_markers(F.get("fields", c), markers)))


def with_repairs(rows: DataFrame) -> DataFrame:
    """Data rows with their stored ``fields`` repaired as ``repairs`` says."""
    mend = lambda value, i: F.when(nullify_markers(value).isNotNull(), repaired(value, F.get("repairs", i))).otherwise(value)
    fields = F.when(F.col("repairs").isNull(), F.col("raw")).otherwise(F.transform("raw", mend))
    return computed_once(rows.withColumnRenamed("fields", "raw"), fields=fields).drop("raw")


def history_rows(store: StoredFiles, datasets: DataFrame) -> DataFrame:
    """Data rows of history datasets, with what earlier runs repaired."""
    rows = data_rows(store.records, datasets.where(F.col("header_no").isNotNull()))
    return rows if store.layouts is None else with_repairs(rows)


def stored_rows(store: StoredFiles, datasets: DataFrame) -> DataFrame:
    """Data rows as they are stored now: ``file_id, values``.  Until an align conforms them, cells are as they came."""
    rows = history_rows(store, datasets.select("file_id", "header_no", "columns", "conformed", "repairs"))
    return rows.select("file_id", present_cells().alias("values"))


def present_cells() -> Column:
    """One data row's cells as its dataset has them now; markers stay until an align conforms the dataset."""
    return F.when(F.col("conformed"), present_values()).otherwise(F.col("fields"))


def aligned_rows(store: StoredFiles, targets: DataFrame, markers=DEFAULT_MARKERS) -> DataFrame:
    """Rewritten rows: ``feed_id, file_id, record_no, target, values``."""
    rows = history_rows(store, targets.select("file_id", "feed_id", "header_no", "target", "src_idx", "repairs"))
    return rows.select("feed_id", "file_id", "record_no", "target", aligned_values(markers).alias("values"))


def aligned_cells(rows: DataFrame) -> DataFrame:
    """One row per target cell of each rewritten row."""
    cells = F.arrays_zip(F.col("target").alias("column_name"), F.col("values").alias("value"))
    return rows.select("feed_id", "file_id", "record_no", F.posexplode(cells).alias("position", "c")).select(
        "feed_id",
        "file_id",
        "record_no",
        F.col("position").cast("int").alias("position"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.value").alias("value"),
    )


def rewrite_audit(targets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per dataset: rows and columns before and after the rewrite.

    ``rows_after`` is counted from the rewritten rows themselves, so equality
    with ``rows_before`` is a check, not an assumption.
    """
    after = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_after"))
    header = F.coalesce(F.col("header"), _no_names())
    return targets.join(after, "file_id", "left").select(
        "feed_id",
        "file_id",
        "path",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        F.size(header).cast("int").alias("columns_before"),
        F.size("target").cast("int").alias("columns_after"),
        F.size(F.filter("target", lambda n: ~F.array_contains(header, n))).cast("int").alias("added"),
        F.size(F.array_distinct(F.filter(header, lambda n: ~F.array_contains("target", n))))
        .cast("int")
        .alias("dropped"),
    )


def rename_rejected(renamed: DataFrame) -> Column:
    """True for a renamed header that would hold a name twice."""
    h = F.col("header")
    return h.isNotNull() & (F.size(F.array_distinct(h)) < F.size(h))


def period_consistency(store: StoredFiles, datasets: DataFrame, period_column: str = PERIOD_COLUMN) -> DataFrame:
    """Per yearly history dataset: does its period column match its name?

    Cells are compared as raw text: markers are not nulled and nothing is
    trimmed.
    """
    d = datasets.withColumn("year_text", F.regexp_extract("name", r"(?s)([0-9]{4})\.csv$", 1)).where(
        F.col("year_text") != ""
    )
    d = d.withColumn(
        "period_idx",
        F.when(F.col("header").isNotNull(), (F.array_position("header", period_column) - 1).cast("int")),
    )
    with_col = d.where(F.col("period_idx") >= 0).select("file_id", "header_no", "period_idx", "year_text")
    rows = data_rows(store.records, with_col)
    matching = (
        rows.where(F.get("fields", F.col("period_idx")) == F.col("year_text"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("matching_rows"))
    )
    return d.join(matching, "file_id", "left").select(
        "feed_id",
        "file_id",
        year_in_name(F.col("name")).alias("year_in_name"),
        F.coalesce(F.col("period_idx") >= 0, F.lit(False)).alias("has_period"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("matching_rows", F.lit(0)).cast("bigint").alias("matching_rows"),
    )
