"""A deployment's stored files, as the frames the jobs share.

``StoredFiles`` bundles the manifest and the per-file header facts.  Both
are small (one row per file) and are read many times by one job, so each is
computed once, on first use, and kept in executor memory (spilling to
disk); a lost executor's blocks are recomputed from their short lineage.
The records table itself is never collected; jobs make one pass over it per
output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.operators.files import snapshot_files, snapshot_path
from snapkeep.sources.layouts import read_layouts
from snapkeep.sources.manifest import file_manifest
from snapkeep.sources.records import file_headers, spread
from snapkeep.sources.shared import keep_now
from snapkeep.sources.tables import Tables


class StoredFiles:
    """Manifest and header facts of one deployment's tables.

    With ``root``, snapshots and history datasets are as earlier runs have
    left them there.
    """

    def __init__(self, tables: Tables, root: str | None = None):
        self.tables = tables
        self.root = root

    @property
    def spark(self):
        return self.tables.spark

    @cached_property
    def records(self) -> DataFrame:
        """The records table, spread for parsing where the session asks for it."""
        return spread(self.tables.export_records)

    @property
    def feeds(self) -> DataFrame:
        return self.tables.feeds

    @cached_property
    def manifest(self) -> DataFrame:
        """One current row per stored file."""
        return keep_now(file_manifest(self.tables.file_listing))

    @cached_property
    def csv_files(self) -> DataFrame:
        """Manifest files whose name ends with ``.csv``."""
        return self.manifest.where(F.col("name").endswith(".csv"))

    def records_of(self, files: DataFrame) -> DataFrame:
        """Records of the files in ``files`` (any frame with ``file_id``) only.

        The least and greatest id are pushed into the scan, where parquet
        statistics skip row groups of other files; the rest is a semi-join
        with one row per file.
        """
        wanted = keep_now(files.select("file_id").distinct())
        least, greatest = wanted.agg(F.min("file_id"), F.max("file_id")).first()
        return self.records.where(F.col("file_id").between(least, greatest)).join(wanted, "file_id", "left_semi")

    def headers_of(self, files: DataFrame) -> DataFrame:
        """Header facts for the files in ``files``; records of other files are not read into them."""
        return keep_now(file_headers(self.records_of(files), widths=False))

    @cached_property
    def headers(self) -> DataFrame:
        """Header facts of every file with a non-blank record, for jobs about all files."""
        return keep_now(file_headers(self.records, widths=False))

    def headers_with_widths(self, files: DataFrame) -> DataFrame:
        """Header facts plus ``max_fields``, which needs every record split, for the files in ``files``."""
        return keep_now(file_headers(self.records_of(files)))

    def history_datasets(self) -> DataFrame:
        """Per feed, its history files: folder equals ``history_folder``, name ends '.csv'.

        ``current_folder`` is a name prefix of ``history_folder``, not a
        parent, so only exact folder equality counts.
        """
        f = self.feeds.select("feed_id", F.col("history_folder").alias("folder"))
        return self.csv_files.join(f, "folder").select("feed_id", "file_id", "path", "name")

    @cached_property
    def layouts(self) -> DataFrame | None:
        """What earlier runs wrote under ``root``, None without any; see :mod:`snapkeep.sources.layouts`."""
        return read_layouts(self.spark, self.root) if self.root else None

    def snapshot_headers(self, period: str) -> DataFrame:
        """Per feed, its published snapshot file for ``period`` and its header.

        ``header`` is null when the file has no non-blank record.
        """
        snaps = snapshot_files(self.feeds, self.manifest, period).select("feed_id", "file_id", "path")
        heads = self.headers_of(snaps).select("file_id", "header")
        stored = snaps.join(heads, "file_id", "left").select("feed_id", "file_id", "path", "header")
        if self.layouts is None:
            return stored
        path = snapshot_path(F.col("current_folder"), F.col("snapshot_base"), F.lit(period))
        written = self.feeds.select("feed_id", path.alias("path")).join(self.layouts, "path")
        written = written.select("feed_id", F.lit(None).cast("long").alias("file_id"), "path", "header")
        return stored.join(written, "path", "left_anti").unionByName(written)
