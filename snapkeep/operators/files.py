"""File-level operators over a manifest: which files a run would touch.

All of these work on file metadata only (paths, sizes, times); no file
content is read.  Feeds are joined to files by exact folder equality, an
equi-join; substring and suffix tests on names are filters after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.functions.names import folder_of, name_of
from snapkeep.sources.manifest import file_manifest, manifest_as_of

DEFAULT_ARCHIVE_DAYS = 60
ARCHIVE_SUBFOLDER = "archive"


def _ts(value: dt.datetime | str):
    return F.lit(value).cast("timestamp")


def is_export_name(name, report_name):
    """A name holds the report name (case-sensitive) and ends with '.csv'."""
    return F.col(name).contains(F.col(report_name)) & F.col(name).endswith(".csv")


def match_files(feeds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per feed, the export files in its landing folder.

    The folder must equal ``landing_folder`` exactly, so the archive
    subfolder is excluded; the name must contain ``report_name``
    (case-sensitive) and end with ``.csv``, which leaves out ``.csv.tmp``
    uploads.  Files with a null ``modified_at`` are kept here.
    """
    f = feeds.select("feed_id", F.col("landing_folder").alias("folder"), "report_name")
    return (
        manifest.join(f, "folder")
        .where(is_export_name("name", "report_name"))
        .select("feed_id", "file_id", "path", "name", "folder", "modified_at", "size_bytes")
    )


def newest_per_feed(drops: DataFrame, key: str = "feed_id") -> DataFrame:
    """The drop with the greatest ``modified_at`` per key; ties to the smaller path.

    A grouped ``min_by`` rather than a window, so a feed with many drops is
    reduced map-side.
    """
    order = F.struct((-F.unix_micros("modified_at")).alias("neg_micros"), F.col("path"))
    best = F.min_by(F.struct("file_id", "path", "modified_at", "size_bytes"), order)
    return drops.groupBy(key).agg(best.alias("d")).select(key, "d.*")


def latest_file(feeds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per feed, the newest export in its landing folder: the file a load reads."""
    drops = match_files(feeds, manifest).where(F.col("modified_at").isNotNull())
    return newest_per_feed(drops)


def expired_files(
    manifest: DataFrame, as_of: dt.datetime | str, days: int = DEFAULT_ARCHIVE_DAYS
) -> DataFrame:
    """Files modified strictly before ``as_of - days``.

    A file modified exactly at the cut-off is kept and a null modification
    time never expires.  Nothing is deleted.
    """
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(days))
    return manifest.where(F.col("modified_at") < cutoff).select("file_id", "path", "modified_at")


def purge_expired_archive(
    feeds: DataFrame, manifest: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Per feed, archived exports older than the feed's retention.

    The cut-off is ``as_of`` minus ``archive_max_days`` days (60 when unset).
    Only the ``<landing_folder>/archive`` folder is considered; retention uses
    the modification time, not the time of archiving.
    """
    days = F.coalesce(F.col("archive_max_days"), F.lit(DEFAULT_ARCHIVE_DAYS))
    f = feeds.select(
        "feed_id",
        F.concat(F.col("landing_folder"), F.lit("/" + ARCHIVE_SUBFOLDER)).alias("folder"),
        (_ts(as_of) - F.make_dt_interval(days)).alias("cutoff"),
    )
    return (
        manifest.join(f, "folder")
        .where(F.col("modified_at") < F.col("cutoff"))
        .select("feed_id", "file_id", "path", "modified_at", "cutoff")
    )


def archive_moves(feeds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every file directly in a landing folder, with the path it is archived to.

    Hidden, temporary and unrelated files move too; files already in the
    archive subfolder are not listed again.
    """
    f = feeds.select("feed_id", F.col("landing_folder").alias("folder"))
    return manifest.join(f, "folder").select(
        "feed_id",
        "file_id",
        F.col("path").alias("from_path"),
        F.concat_ws("/", F.col("folder"), F.lit(ARCHIVE_SUBFOLDER), F.col("name")).alias("to_path"),
    )


def ready_folders(
    feeds: DataFrame,
    listing: DataFrame,
    as_of: dt.datetime | str,
    settle_seconds: int = 30,
) -> DataFrame:
    """Whether each feed's landing folder holds a finished upload at ``as_of``.

    The listing is taken as of ``as_of``.  ``files`` counts files directly in
    the landing folder (the archive subfolder is not a file);
    ``newest_modified_at`` is their greatest modification time.  A folder is
    ready when it has a file and its newest file is at least
    ``settle_seconds`` old; a modification time after ``as_of`` is not.
    """
    state = manifest_as_of(listing, as_of)
    f = feeds.select("feed_id", F.col("landing_folder").alias("folder"))
    per_feed = (
        state.join(f, "folder")
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("newest_modified_at"))
    )
    settled = _ts(as_of) - F.make_dt_interval(secs=F.lit(settle_seconds))
    return (
        feeds.select("feed_id")
        .join(per_feed, "feed_id", "left")
        .select(
            "feed_id",
            F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
            "newest_modified_at",
            (
                (F.coalesce(F.col("files"), F.lit(0)) >= 1)
                & F.col("newest_modified_at").isNotNull()
                & (F.col("newest_modified_at") <= settled)
            ).alias("ready"),
        )
    )


def unsettled_files(feeds: DataFrame, listing: DataFrame) -> DataFrame:
    """Landing-folder files that look unfinished or untrustworthy.

    Reasons: ``temporary_name`` (ends with ``.tmp``), ``size_changed`` (two
    or more distinct sizes across its listing rows), ``zero_size`` (current
    size 0) and ``modified_after_listing`` (a row modified after it was
    listed).  One row per file and reason.
    """
    manifest = file_manifest(listing)
    history = listing.groupBy("file_id").agg(
        F.count_distinct("size_bytes").alias("sizes"),
        F.max((F.col("modified_at") > F.col("listed_at")).cast("int")).alias("late"),
    )
    f = feeds.select("feed_id", F.col("landing_folder").alias("folder"))
    files = manifest.join(f, "folder").join(history, "file_id")
    reasons = F.array(
        F.when(F.col("name").endswith(".tmp"), F.lit("temporary_name")),
        F.when(F.col("sizes") >= 2, F.lit("size_changed")),
        F.when(F.col("size_bytes") == 0, F.lit("zero_size")),
        F.when(F.col("late") == 1, F.lit("modified_after_listing")),
    )
    return files.select(
        "feed_id", "file_id", "path", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")
    )


def feed_locations(feeds: DataFrame) -> DataFrame:
    """The four folders a feed owns: ``feed_id, location, folder``."""
    places = F.array(
        F.struct(F.lit("landing").alias("location"), F.col("landing_folder").alias("folder")),
        F.struct(
            F.lit("archive").alias("location"),
            F.concat(F.col("landing_folder"), F.lit("/" + ARCHIVE_SUBFOLDER)).alias("folder"),
        ),
        F.struct(F.lit("current").alias("location"), F.col("current_folder").alias("folder")),
        F.struct(F.lit("history").alias("location"), F.col("history_folder").alias("folder")),
    )
    return feeds.select("feed_id", F.inline(places))


def storage_inventory(feeds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per feed and location, file count, bytes and newest modification time."""
    return (
        manifest.join(feed_locations(feeds), "folder")
        .groupBy("feed_id", "location")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            F.max("modified_at").alias("newest_modified_at"),
        )
    )


def snapshot_path(current_folder, snapshot_base, period) -> F.Column:
    """``<current_folder>/<snapshot_base>_<period>.csv`` as a column."""
    return F.concat(current_folder, F.lit("/"), snapshot_base, F.lit("_"), period, F.lit(".csv"))


def snapshot_files(feeds: DataFrame, manifest: DataFrame, period: str) -> DataFrame:
    """Per feed, the manifest file of its published snapshot for ``period``."""
    f = feeds.select(
        "feed_id", snapshot_path(F.col("current_folder"), F.col("snapshot_base"), F.lit(period)).alias("path")
    )
    return manifest.join(f, "path").select(
        "feed_id", "file_id", "path", "modified_at", "size_bytes"
    )


def stale_snapshots(feeds: DataFrame, manifest: DataFrame, period: str) -> DataFrame:
    """Feeds whose snapshot for ``period`` is older than their newest export."""
    drops = latest_file(feeds, manifest).select(
        "feed_id", F.col("file_id").alias("drop_file_id"), F.col("modified_at").alias("drop_modified_at")
    )
    snaps = snapshot_files(feeds, manifest, period).select(
        "feed_id",
        F.col("file_id").alias("snapshot_file_id"),
        F.col("modified_at").alias("snapshot_modified_at"),
    )
    out = drops.join(snaps, "feed_id", "left")
    needs = (
        F.col("snapshot_file_id").isNull()
        | F.col("snapshot_modified_at").isNull()
        | (F.col("drop_modified_at") > F.col("snapshot_modified_at"))
    )
    return out.select(
        "feed_id",
        "drop_file_id",
        "drop_modified_at",
        "snapshot_file_id",
        "snapshot_modified_at",
        needs.alias("needs_load"),
    )


INGEST_MODES = ("ingest", "ingest_refresh", "ingest_model_refresh")


def replay_ingest_runs(
    runs: DataFrame, feeds: DataFrame, listing: DataFrame, bucket: str = "month"
) -> DataFrame:
    """For every ingest run, the export it would load as of its start.

    Each file's listing rows cut time into intervals ``[listed_at, next
    listed_at)`` during which that row is the file's state.  Intervals whose
    state is a loadable export of a feed are range-joined to the feed's runs:
    the range is bucketed by ``bucket`` (an interval is repeated in each
    bucket it spans) so the join is an equi-join on ``(feed_id, bucket)``
    followed by the exact ``start <= requested_at < end`` filter.  The newest
    candidate per run wins, ties to the smaller path.  ``snapshot_path`` uses
    the run's ``school_year`` exactly as typed.
    """
    rows = listing.dropDuplicates(["file_id", "listed_at"]).select(
        "file_id",
        "listed_at",
        "path",
        "modified_at",
        "size_bytes",
        folder_of(F.col("path")).alias("folder"),
        name_of(F.col("path")).alias("name"),
    )
    by_file = Window.partitionBy("file_id").orderBy("listed_at")
    intervals = rows.withColumn("until", F.lead("listed_at").over(by_file))
    f = feeds.select("feed_id", F.col("landing_folder").alias("folder"), "report_name")
    active = (
        intervals.join(f, "folder")
        .where(is_export_name("name", "report_name") & F.col("modified_at").isNotNull())
        .select("feed_id", "file_id", "path", "modified_at", "size_bytes", "listed_at", "until")
    )
    run_rows = runs.where(F.col("mode").isin(*INGEST_MODES)).select(
        "run_id", "feed_id", "requested_at", "school_year"
    )
    # An open interval lasts until the feed's last run.
    horizon = run_rows.groupBy("feed_id").agg(F.max("requested_at").alias("horizon"))
    clipped = active.join(horizon, "feed_id").withColumn(
        "stop", F.least(F.coalesce(F.col("until"), F.col("horizon")), F.col("horizon"))
    )
    buckets = clipped.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.date_trunc(bucket, "listed_at"),
                F.greatest(F.date_trunc(bucket, "stop"), F.date_trunc(bucket, "listed_at")),
                F.expr(f"INTERVAL 1 {bucket.upper()}"),
            )
        ),
    ).drop("horizon", "stop")
    run_keys = run_rows.withColumn("bucket", F.date_trunc(bucket, "requested_at"))
    hits = run_keys.join(buckets, ["feed_id", "bucket"]).where(
        (F.col("listed_at") <= F.col("requested_at"))
        & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    )
    best = newest_per_feed(hits, key="run_id").select("run_id", "file_id", "path")
    snap = feeds.select("feed_id", "current_folder", "snapshot_base")
    return (
        run_rows.join(best, "run_id", "left")
        .join(snap, "feed_id")
        .select(
            "run_id",
            "feed_id",
            "file_id",
            "path",
            snapshot_path(F.col("current_folder"), F.col("snapshot_base"), F.col("school_year")).alias(
                "snapshot_path"
            ),
        )
    )
