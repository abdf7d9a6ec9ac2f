"""Ingest jobs: newest export to the period's published snapshot.

Each function takes a Spark session and the folder holding a deployment's
tables and returns a lazy DataFrame of the job's result.  Publishing the
snapshot files is :func:`snapkeep.plans.publish.publish_snapshots`, which
writes exactly the records these plans compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.functions.markers import nullify_markers
from snapkeep.operators import files as fo
from snapkeep.operators.files import ARCHIVE_SUBFOLDER, is_export_name
from snapkeep.plans import ingest as ip
from snapkeep.sources.records import data_rows, header_is_defective, has_long_row
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables

SNAPSHOT_PERIOD = "2025"


def _store(spark: SparkSession, folder: str) -> StoredFiles:
    return StoredFiles(read_tables(spark, folder))


def ingest_plan(store: StoredFiles, period: str = SNAPSHOT_PERIOD) -> tuple[DataFrame, DataFrame]:
    """The per-feed decisions and the published rows of a load."""
    decisions = ip.ingest_decisions(store)
    return decisions, ip.ingest_rows(store, decisions, period)


def ingest_snapshot(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Each feed's newest export as its snapshot, one row per published cell.

    Cells are text with markers as null, the period stamped (appended, or
    overwritten in place) and names renamed by the feed's contract; extra
    columns are kept.  Feeds with a bad header, a long row, a missing
    contract column, or no data rows when ``reject_empty`` is set give no
    rows.
    """
    _, rows = ingest_plan(_store(spark, folder), period)
    return ip.ingest_cells(rows)


def ingest_snapshot_contract_order(
    spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD
) -> DataFrame:
    """The same load, publishing exactly the contract's columns in contract order."""
    _, rows = ingest_plan(_store(spark, folder), period)
    return ip.contract_order_cells(rows, period)


def ingest_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """For every feed, whether the load succeeds and otherwise why."""
    return ip.ingest_rejections(ip.ingest_decisions(_store(spark, folder)))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Contract columns each feed's newest export lacks after stamping and renaming."""
    s = _store(spark, folder)
    missing, _ = ip.contract_drift(s, ip.ingest_decisions(s))
    return missing


def unexpected_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each feed's newest export that its contract does not know."""
    s = _store(spark, folder)
    _, unexpected = ip.contract_drift(s, ip.ingest_decisions(s))
    return unexpected


def snapshot_csv_records(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """The exact CSV records of each accepted feed's snapshot, with copy counts."""
    decisions, rows = ingest_plan(_store(spark, folder), period)
    return ip.snapshot_records(decisions, rows)


def snapshot_round_trip(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Cells that a CSV write and read-back of each snapshot would change (none)."""
    _, rows = ingest_plan(_store(spark, folder), period)
    return ip.round_trip_differences(rows)


def union_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All of a feed's exports, landing and archive, combined by column name.

    Exports are ordered by modification time (nulls last), then path; the
    union's columns are the names in first-seen order along that order.  A
    cell is null where its export lacks the column.  Files with a bad
    header, a long row or no non-blank record are skipped.
    """
    s = _store(spark, folder)
    f = s.feeds.select(
        "feed_id",
        "report_name",
        F.array(
            F.col("landing_folder"), F.concat(F.col("landing_folder"), F.lit("/" + ARCHIVE_SUBFOLDER))
        ).alias("folders"),
    ).select("feed_id", "report_name", F.explode("folders").alias("folder"))
    exports = s.manifest.join(f, "folder").where(is_export_name("name", "report_name"))
    heads = s.headers_with_widths(exports)
    heads = heads.where(~header_is_defective(F.col("header")) & ~has_long_row(heads)).select(
        "file_id", "header_no", "header"
    )
    exports = exports.select("feed_id", "file_id", "path", "modified_at").join(heads, "file_id")
    # First sighting of each name: (export order, header position), smallest wins.
    order = F.struct(
        F.col("modified_at").isNull().alias("late"),
        F.col("modified_at"),
        F.col("path"),
        F.col("position"),
    )
    seen = (
        exports.select("feed_id", "modified_at", "path", F.posexplode("header").alias("position", "column_name"))
        .groupBy("feed_id", "column_name")
        .agg(F.min(order).alias("first"))
    )
    rank = Window.partitionBy("feed_id").orderBy("first")
    union_cols = (
        seen.withColumn("upos", (F.row_number().over(rank) - 1).cast("int"))
        .groupBy("feed_id")
        .agg(F.array_sort(F.collect_list(F.struct("upos", "column_name"))).alias("u"))
        .select("feed_id", F.transform("u", lambda e: e["column_name"]).alias("union_names"))
    )
    plan = exports.join(union_cols, "feed_id").withColumn(
        "src_idx", F.transform("union_names", lambda n: (F.array_position("header", n) - 1).cast("int"))
    )
    rows = data_rows(s.records, plan.select("file_id", "feed_id", "header_no", "union_names", "src_idx"))
    fields = F.col("fields")
    cells = F.transform(
        "union_names",
        lambda n, i: F.struct(
            i.alias("position"),
            n.alias("column_name"),
            F.when(F.get("src_idx", i) >= 0, nullify_markers(F.get(fields, F.get("src_idx", i)))).alias("value"),
        ),
    )
    return rows.select("feed_id", "file_id", "record_no", F.inline(cells))


def ingest_and_refresh_models(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Load the snapshot, then rebuild the downstream model that reads it.

    The model is the published application table of the period: one row per
    feed and published column with how many rows were loaded and how many
    of its cells are filled, the summary downstream tables are rebuilt from.
    """
    cells = ingest_snapshot(spark, folder, period)
    return cells.groupBy("feed_id", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("filled"),
        F.min("position").cast("int").alias("position"),
    )


def feed_status(
    spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD, as_of=None, settle_seconds: int = 30
) -> DataFrame:
    """One row per feed for a daily check: what a load would do now.

    Columns: ``feed_id``, ``file_id`` (the newest export, null if none),
    ``outcome`` and ``data_rows`` (as the load judges it), ``needs_load``
    (the published snapshot is absent or older than the export, null without
    an export), ``ready`` (the landing folder holds a settled upload as of
    ``as_of``, default the newest listing time) and ``unsettled`` (landing
    files that look unfinished).  Every part is a per-feed frame, so the
    result is joins of one row per feed.
    """
    s = _store(spark, folder)
    decisions = ip.ingest_rejections(ip.ingest_decisions(s)).select("feed_id", "file_id", "outcome", "data_rows")
    stale = fo.stale_snapshots(s.feeds, s.manifest, period).select("feed_id", "needs_load")
    when = as_of if as_of is not None else s.tables.file_listing.agg(F.max("listed_at")).first()[0]
    ready = fo.ready_folders(s.feeds, s.tables.file_listing, when, settle_seconds).select("feed_id", "ready")
    unsettled = (
        fo.unsettled_files(s.feeds, s.tables.file_listing)
        .groupBy("feed_id")
        .agg(F.count_distinct("file_id").alias("unsettled"))
    )
    return (
        decisions.join(stale, "feed_id", "left")
        .join(ready, "feed_id", "left")
        .join(unsettled, "feed_id", "left")
        .select(
            "feed_id", "file_id", "outcome", "data_rows", "needs_load", "ready",
            F.coalesce("unsettled", F.lit(0)).cast("bigint").alias("unsettled"),
        )
    )
