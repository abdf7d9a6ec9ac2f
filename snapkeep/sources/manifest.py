"""File manifests: the current state of every stored file.

The listing table holds one row per file per listing pass.  Retried passes
repeat rows, passes arrive out of order and a file moved to ``archive`` keeps
its id under a new path.  A manifest keeps, per ``file_id``, the row of the
latest pass (or the latest pass not after a given time), with the folder and
name split out of the path.

The reduction is a grouped ``max_by``: it aggregates map-side before the
shuffle, so a file listed many times, or a hot folder, costs no more than one
row per file per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.names import folder_of, name_of

MANIFEST_COLUMNS = (
    "file_id",
    "area",
    "path",
    "folder",
    "name",
    "size_bytes",
    "modified_at",
    "listed_at",
)


def _latest_rows(listing: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("area", "path", "size_bytes", "modified_at", "listed_at"), F.col("listed_at")
    )
    return listing.groupBy("file_id").agg(latest.alias("r")).select("file_id", "r.*")


def file_manifest(listing: DataFrame) -> DataFrame:
    """One row per stored file: its row from the latest listing pass.

    Rows sharing ``file_id`` and ``listed_at`` are copies, so repeats
    collapse.  Names are kept byte for byte; hidden and non-CSV files stay.
    """
    rows = _latest_rows(listing)
    return rows.select(
        "file_id",
        "area",
        "path",
        folder_of(F.col("path")).alias("folder"),
        name_of(F.col("path")).alias("name"),
        "size_bytes",
        "modified_at",
        "listed_at",
    )


def manifest_as_of(listing: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The manifest a listing would have shown at ``as_of``.

    Only passes with ``listed_at <= as_of`` are used; the filter is pushed
    into the listing scan.
    """
    return file_manifest(listing.where(F.col("listed_at") <= F.lit(as_of).cast("timestamp")))
