"""Reports over everything in storage: files, headers, cells and counts.

Each function takes a Spark session and the folder holding a deployment's
tables and returns a lazy DataFrame.  Fixed times (``as_of``) are keyword
parameters with the defaults of the standard daily run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.markers import NON_EMPTY_MARKERS
from snapkeep.functions.csv_text import count_fields
from snapkeep.operators import files as fo
from snapkeep.operators import headers as ho
from snapkeep.sources.records import data_rows, header_is_defective, nonblank_lines, row_cells
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
RUN_AS_OF = dt.datetime(2025, 7, 15, tzinfo=UTC)
READY_AS_OF = dt.datetime(2025, 6, 1, tzinfo=UTC)
SNAPSHOT_PERIOD = "2025"


def _store(spark: SparkSession, folder: str) -> StoredFiles:
    return StoredFiles(read_tables(spark, folder))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One current entry per stored file, with folder and name split out."""
    return _store(spark, folder).manifest


def match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the export files in its landing folder matching its report name."""
    s = _store(spark, folder)
    return fo.match_files(s.feeds, s.manifest).select("feed_id", "file_id", "path", "modified_at")


def latest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the newest export in its landing folder: the file a load reads."""
    s = _store(spark, folder)
    return fo.latest_file(s.feeds, s.manifest)


def expired_files(
    spark: SparkSession, folder: str, as_of: dt.datetime = RUN_AS_OF, days: int = fo.DEFAULT_ARCHIVE_DAYS
) -> DataFrame:
    """Stored files modified more than ``days`` before ``as_of``."""
    return fo.expired_files(_store(spark, folder).manifest, as_of, days)


def purge_expired_archive(spark: SparkSession, folder: str, as_of: dt.datetime = RUN_AS_OF) -> DataFrame:
    """Archived exports past each feed's retention, to be deleted."""
    s = _store(spark, folder)
    return fo.purge_expired_archive(s.feeds, s.manifest, as_of)


def archive_previous_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in each landing folder with the archive path it moves to."""
    s = _store(spark, folder)
    return fo.archive_moves(s.feeds, s.manifest)


def ready_folders(
    spark: SparkSession, folder: str, as_of: dt.datetime = READY_AS_OF, settle_seconds: int = 30
) -> DataFrame:
    """Whether each landing folder holds a finished upload at ``as_of``."""
    t = read_tables(spark, folder)
    return fo.ready_folders(t.feeds, t.file_listing, as_of, settle_seconds)


def unsettled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that look unfinished or untrustworthy, with the reason."""
    t = read_tables(spark, folder)
    return fo.unsettled_files(t.feeds, t.file_listing)


def storage_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: files, bytes and newest time in landing, archive, current, history."""
    s = _store(spark, folder)
    return fo.storage_inventory(s.feeds, s.manifest)


def stale_snapshots(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Feeds whose published snapshot is older than their newest export."""
    s = _store(spark, folder)
    return fo.stale_snapshots(s.feeds, s.manifest, period)


def replay_ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """For every ingest run, the export it would load and the snapshot it replaces."""
    t = read_tables(spark, folder)
    return fo.replay_ingest_runs(t.job_runs, t.feeds, t.file_listing)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every CSV file in storage, 0 for empty and header-only files."""
    s = _store(spark, folder)
    heads = s.headers.select("file_id", "data_rows")
    return s.csv_files.join(heads, "file_id", "left").select(
        "file_id", "path", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows")
    )


def load_audit_totals(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Log and return the files and data rows of :func:`load_audit` for this run."""
    totals = load_audit(spark, folder).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("data_rows"), F.lit(0)).alias("rows")
    ).first()
    log.info("load audit: %s CSV files, %s data rows", totals["files"], totals["rows"])
    return int(totals["files"]), int(totals["rows"])


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows that occur more than once within a CSV file, with their count.

    Exports repeat records (the same application listed twice); loads keep
    the repeats, so this report shows how many rows are copies.  One row per
    file and repeated record text (line end removed): ``file_id, record,
    copies``.  Counting combines map-side, so a large file adds no skew.
    """
    s = _store(spark, folder)
    heads = s.csv_files.select("file_id").join(s.headers, "file_id").select("file_id", "header_no")
    lines = nonblank_lines(s.records).join(keep_now(heads), "file_id").where(
        F.col("record_no") > F.col("header_no")
    )
    return (
        lines.groupBy("file_id", F.col("line").alias("record"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def empty_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Matching exports with no data rows, and whether their load must fail."""
    s = _store(spark, folder)
    cands = fo.match_files(s.feeds, s.manifest)
    heads = s.headers_of(cands).select("file_id", "data_rows")
    flags = s.feeds.select("feed_id", F.col("reject_empty").alias("fails"))
    return (
        cands.join(heads, "file_id", "left")
        .where(F.coalesce("data_rows", F.lit(0)) == 0)
        .join(flags, "feed_id")
        .select("feed_id", "file_id", "path", "fails")
    )


def header_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered column names of every CSV file, from each file's own header."""
    s = _store(spark, folder)
    return ho.header_catalog(s.csv_files, s.headers)


def header_defects(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with blank, repeated or case-clashing header names."""
    s = _store(spark, folder)
    return ho.header_defects(s.csv_files, s.headers)


def _loadable_csv(s: StoredFiles) -> DataFrame:
    heads = s.csv_files.select("file_id").join(s.headers, "file_id")
    return heads.where(~header_is_defective(F.col("header"))).select("file_id", "header_no", "header")


def scan_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file read under its own header into raw text cells.

    Files with a blank or repeated header name are skipped.  Values are the
    field text exactly; fields missing from a short row are null and fields
    beyond the header are not output.
    """
    s = _store(spark, folder)
    rows = data_rows(s.records, _loadable_csv(s))
    return row_cells(rows)


def marker_census(spark: SparkSession, folder: str, markers=NON_EMPTY_MARKERS) -> DataFrame:
    """Per file, column and marker, the cells a load will turn into nulls.

    Each row's cells are filtered to marker cells before they are exploded,
    so only matching cells become rows; counting combines map-side, so a
    file holding many of the cells adds no skew.
    """
    s = _store(spark, folder)
    rows = data_rows(s.records, _loadable_csv(s))
    fields = F.col("fields")
    cells = F.transform(
        F.col("header"),
        lambda name, i: F.struct(i.alias("position"), name.alias("column_name"), F.get(fields, i).alias("marker")),
    )
    hits = rows.select("file_id", F.inline(F.filter(cells, lambda c: c["marker"].isin(*markers))))
    return hits.groupBy("file_id", "position", "column_name", "marker").agg(F.count(F.lit(1)).alias("cells"))


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows whose field count differs from their file's header."""
    s = _store(spark, folder)
    heads = s.csv_files.select("file_id").join(s.headers, "file_id").select(
        "file_id", "header_no", F.size("header").cast("int").alias("header_fields")
    )
    lines = nonblank_lines(s.records).join(keep_now(heads), "file_id").where(
        F.col("record_no") > F.col("header_no")
    )
    counted = lines.select("file_id", "record_no", count_fields(F.col("line")).cast("int").alias("fields"), "header_fields")
    return counted.where(F.col("fields") != F.col("header_fields"))
