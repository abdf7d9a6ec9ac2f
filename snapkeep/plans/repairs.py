"""Undoing the retyping of history columns.

Earlier rewrites read columns of digits as numbers: leading zeros went and
'.0' came.  The feed's current snapshot shows how a column should look.  Two
profiles decide about a column: whether its cells are digits, how long they
are and whether zeros lead.  Profiles are sums and extremes, so they merge
over any number of tasks, and a repaired column has a profile that asks for
no repair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.markers import nullify_markers
from snapkeep.plans import history as hp
from snapkeep.sources.layouts import repaired
from snapkeep.sources.records import computed_once, data_rows
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables

DIGITS = r"\A[0-9]+\z"
RETYPED = r"\A[0-9]+(\.0)?\z"


def digit_columns(store: StoredFiles, targets: DataFrame) -> DataFrame:
    """(feed_id, column_name, width) of target columns whose cells are all digits.

    ``width`` is the length of all cells if zeros lead some of them, else 0.
    A name that a target repeats counts where it comes first.
    """
    files = keep_now(targets.where(F.col("target_file_id").isNotNull()).select("feed_id", F.col("target_file_id").alias("file_id")))
    heads = store.headers_of(files).select("file_id", "header_no", "header")
    rows = data_rows(store.records, files.join(heads, "file_id"))
    cells = F.posexplode(F.transform(F.slice("fields", 1, F.size("header")), lambda v: nullify_markers(v)))
    cells = rows.select("feed_id", cells.alias("position", "value")).where(F.col("value").isNotNull())
    length = F.length("value")
    profiles = cells.groupBy("feed_id", "position").agg(
        F.min(F.col("value").rlike(DIGITS).cast("int")).alias("digits"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.max(F.col("value").startswith("0").cast("int")).alias("zeros"),
    )
    names = files.join(heads, "file_id").select("feed_id", F.posexplode("header").alias("position", "column_name"))
    names = names.groupBy("feed_id", "column_name").agg(F.min("position").alias("position"))
    profiles = names.join(profiles, ["feed_id", "position"])
    padded = (F.col("shortest") == F.col("longest")) & (F.col("zeros") == 1)
    return profiles.where("digits = 1").select("feed_id", "column_name", F.when(padded, F.col("longest")).otherwise(0).alias("width"))


def column_repairs(store: StoredFiles, period: str) -> tuple[DataFrame, DataFrame]:
    """The history datasets of accepted feeds, and (file_id, fixes) with the position and width of each column to repair."""
    datasets = keep_now(hp.dataset_headers(store))
    accepted = hp.align_accepted_feeds(store, datasets, period)
    datasets = keep_now(datasets.join(accepted.select("feed_id"), "feed_id", "left_semi"))
    names = datasets.select("feed_id", "file_id", F.posexplode("header").alias("position", "column_name"))
    judged = names.join(digit_columns(store, accepted), ["feed_id", "column_name"])
    judged = judged.groupBy("file_id").agg(F.collect_list(F.struct("position", "width")).alias("judged"))
    plan = datasets.join(judged, "file_id").select("file_id", "header_no", "columns", "repairs", "judged")
    rows = computed_once(hp.history_rows(store, plan), values=hp.present_values())
    judged = lambda j: F.struct(j["position"].alias("position"), j["width"].alias("width"), F.get("values", j["position"]).alias("value"))
    cells = rows.select("file_id", F.inline(F.transform("judged", judged)))
    digits = F.length(F.regexp_replace("value", r"\.0\z", ""))
    profiles = cells.where(F.col("value").isNotNull()).groupBy("file_id", "position", "width").agg(
        F.min(F.col("value").rlike(RETYPED).cast("int")).alias("retyped"), F.max(digits).alias("longest")
    )
    width = F.when(F.col("longest") <= F.col("width"), F.col("width")).otherwise(0).cast("int")
    fixes = profiles.where("retyped = 1").groupBy("file_id").agg(F.collect_list(F.struct("position", width.alias("width"))).alias("fixes"))
    return datasets, keep_now(fixes)


def changed_cells(store: StoredFiles, period: str) -> DataFrame:
    """Cells that a repair changes, with the text before and after."""
    datasets, fixes = column_repairs(store, period)
    plan = datasets.join(fixes, "file_id").select("feed_id", "file_id", "header_no", "header", "columns", "repairs", "fixes")
    rows = computed_once(hp.history_rows(store, plan), values=hp.present_values())

    def fixed(fix: Column) -> Column:
        stored = F.get("values", fix["position"])
        return F.struct(
            fix["position"].alias("position"),
            F.get("header", fix["position"]).alias("column_name"),
            stored.alias("stored"),
            repaired(stored, fix["width"]).alias("repaired"),
        )

    changes = F.filter(F.transform("fixes", fixed), lambda c: c["stored"] != c["repaired"])
    return rows.select("feed_id", "file_id", "record_no", F.inline(changes))


def repaired_datasets(store: StoredFiles, period: str) -> DataFrame:
    """Datasets that a repair changes, with ``repairs`` for their stored columns."""
    datasets, fixes = column_repairs(store, period)
    changed = changed_cells(store, period).select("file_id").distinct()
    fix = lambda c: F.filter("fixes", lambda f: F.get("columns", f["position"]) == c)
    repairs = F.transform(
        F.sequence(F.lit(0), F.array_max("columns")), lambda c: F.coalesce(F.get(fix(c), F.lit(0))["width"], F.get("repairs", c))
    )
    return datasets.join(fixes, "file_id").join(changed, "file_id", "left_semi").withColumn("repairs", repairs)


def repair_retyped_history(spark: SparkSession, folder: str, period: str = "2025") -> DataFrame:
    """Cells of history columns that lost leading zeros or gained a '.0', with their repaired text."""
    return changed_cells(StoredFiles(read_tables(spark, folder)), period)
