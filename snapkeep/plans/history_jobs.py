"""History jobs: conform, rename, audit and describe yearly files.

Each function takes a Spark session and the folder holding a deployment's
tables and returns a lazy DataFrame of the job's result.  Rewriting the
datasets in storage is :func:`snapkeep.plans.publish.rewrite_datasets`,
which stages every rewrite and swaps only after all counts check out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.functions.markers import nullify_markers
from snapkeep.operators import headers as ho
from snapkeep.operators.drift import PERIOD_COLUMN, target_drift
from snapkeep.operators.renames import check_requests, fold_requests, map_literal, rename_mapping, request_maps
from snapkeep.plans import history as hp
from snapkeep.plans import ingest as ip
from snapkeep.sources.records import data_rows, header_cells
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables

SNAPSHOT_PERIOD = "2025"
PREVIOUS_PERIOD = "2024"
OLDER_NAMES_REQUEST = 9


def _store(spark: SparkSession, folder: str) -> StoredFiles:
    return StoredFiles(read_tables(spark, folder))


def align_plan(store: StoredFiles, period: str = SNAPSHOT_PERIOD, renames=None):
    """Targets per dataset and the rewritten rows of an align run.

    ``renames`` (a map column) renames dataset headers first, so renamed
    columns keep their values.
    """
    datasets = hp.dataset_headers(store)
    if renames is not None:
        datasets = hp.with_renamed_headers(datasets, renames)
    targets = hp.align_targets(store, datasets, period)
    return targets, hp.aligned_rows(store, targets)


def align_history(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Every history dataset conformed to the current snapshot's header, as cells."""
    _, rows = align_plan(_store(spark, folder), period)
    return hp.aligned_cells(rows)


def history_rewrite_audit(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Per history dataset: rows and columns before and after an align run."""
    targets, rows = align_plan(_store(spark, folder), period)
    return hp.rewrite_audit(targets, rows)


def rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rename request applied to every history dataset's header.

    Each request is its own run.  A request that would give any dataset a
    repeated name is rejected and gives no rows; otherwise one row per
    request, dataset and header position with the old and new name.
    """
    s = _store(spark, folder)
    datasets = hp.dataset_headers(s, widths=False).where(F.col("header").isNotNull())
    # Every request runs on every dataset: that product is the result, one row of headers for each.
    per_run = datasets.select("feed_id", "file_id", "header").crossJoin(request_maps(s.tables.rename_requests)).select(
        "feed_id",
        "file_id",
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("header").alias("old"),
        F.transform("header", lambda n: F.coalesce(F.try_element_at(F.col("renames"), n), n)).alias("new"),
    )
    rejected = (
        per_run.where(F.size(F.array_distinct("new")) < F.size("new")).select("request_id").distinct()
    )
    ok = per_run.join(rejected, "request_id", "left_anti")
    cells = F.arrays_zip(F.col("old").alias("old_name"), F.col("new").alias("new_name"))
    return ok.select("request_id", "feed_id", "file_id", F.posexplode(cells).alias("position", "c")).select(
        "request_id",
        "feed_id",
        "file_id",
        F.col("position").cast("int").alias("position"),
        F.col("c.old_name").alias("old_name"),
        F.col("c.new_name").alias("new_name"),
    )


def rename_then_align_history(
    spark: SparkSession, folder: str, request_id: int = OLDER_NAMES_REQUEST, period: str = SNAPSHOT_PERIOD
) -> DataFrame:
    """Rename history by one request, then align it, so renamed columns keep values.

    A rejected request (some renamed header would repeat a name) gives no
    rows and leaves history untouched.
    """
    s = _store(spark, folder)
    renames = map_literal(rename_mapping(s.tables.rename_requests, request_id))
    datasets = hp.with_renamed_headers(hp.dataset_headers(s), renames)
    rejected = datasets.where(hp.rename_rejected(datasets)).select(F.lit(1).alias("r")).limit(1)
    targets = hp.align_targets(s, datasets, period)
    # A rejection anywhere voids the whole run: anti-join on a constant key
    # against the (at most one-row) rejection marker.
    targets = targets.withColumn("r", F.lit(1)).join(rejected, "r", "left_anti").drop("r")
    return hp.aligned_cells(hp.aligned_rows(s, targets))


def rename_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every rename pair: overridden, no_op, absent, collision, swap, chain or ok."""
    s = _store(spark, folder)
    names = header_cells(hp.dataset_headers(s, widths=False).where(F.col("header").isNotNull()).select("file_id", "header"))
    return check_requests(s.tables.rename_requests, names)


def cumulative_rename_map(spark: SparkSession, folder: str, contract_id: int = 1) -> DataFrame:
    """What each column of a contract is called after all rename requests, in order."""
    t = read_tables(spark, folder)
    names = t.column_contract.where(F.col("contract_id") == contract_id).select(
        F.col("published_name").alias("original_name")
    )
    return fold_requests(names, t.rename_requests)


def history_drift_report(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Per history dataset, target columns it lacks and columns the target lacks."""
    s = _store(spark, folder)
    targets = s.snapshot_headers(period).where(F.col("header").isNotNull()).select(
        "feed_id", F.col("header").alias("target")
    )
    datasets = hp.dataset_headers(s, widths=False).join(targets, "feed_id")
    return target_drift(datasets)


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact headers of all history datasets, with dataset and feed counts."""
    s = _store(spark, folder)
    d = s.history_datasets()
    return ho.header_layouts(d, s.headers_of(d))


def column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and column name, the yearly files holding it and their year range."""
    s = _store(spark, folder)
    f = s.feeds.select(
        "feed_id", F.explode(F.array_distinct(F.array("history_folder", "current_folder"))).alias("folder")
    )
    files = s.csv_files.join(f, "folder").select("feed_id", "file_id", "name")
    return ho.column_lineage(files, s.headers_of(files))


def period_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly history dataset, whether its period cells match its file name."""
    s = _store(spark, folder)
    return hp.period_consistency(s, hp.dataset_headers(s, widths=False))


def describe_schema(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Each feed's current snapshot described as a warehouse table schema (JSON)."""
    return ho.describe_schema(_store(spark, folder).snapshot_headers(period))


def schema_change_report(
    spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD, previous: str = PREVIOUS_PERIOD
) -> DataFrame:
    """Columns each feed's snapshot added or removed against the previous period's."""
    s = _store(spark, folder)
    return ho.schema_change(s.snapshot_headers(period), s.snapshot_headers(previous))


def accepted_by_both(store: StoredFiles, period: str = SNAPSHOT_PERIOD) -> tuple[DataFrame, DataFrame]:
    """Load decisions and align targets of the feeds that a load and an align run both accept."""
    loaded = ip.ingest_decisions(store).where(F.col("outcome") == "loaded")
    datasets = hp.dataset_headers(store)
    aligned = hp.align_accepted_feeds(store, datasets, period)
    decisions = keep_now(loaded.join(aligned, "feed_id", "left_semi"))
    both = aligned.join(decisions, "feed_id", "left_semi")
    return decisions, hp.with_indexes(datasets.join(both, "feed_id"))


def published_applications(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Each feed's application table across years: the snapshot plus aligned history.

    Only feeds accepted by both the load and the align run are included;
    values are as each job produced them (nulls from the load, blanks from
    history).
    """
    s = _store(spark, folder)
    decisions, targets = accepted_by_both(s, period)
    snap = ip.ingest_cells(ip.ingest_rows(s, decisions, period))
    hist = hp.aligned_cells(hp.aligned_rows(s, targets))
    cols = ["feed_id", "file_id", "record_no", "column_name", "value"]
    return snap.select(*cols).unionByName(hist.select(*cols))


def snapshot_history_counts(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Rows of :func:`published_applications` per feed and school year, from the snapshot and from history.

    Snapshot rows all carry the period, so the decisions already have their
    number; of history only the period cell is read.
    """
    s = _store(spark, folder)
    decisions, targets = accepted_by_both(s, period)
    counted = decisions.where(F.col("data_rows") > 0)
    snapshot = counted.select("feed_id", F.lit(period).alias("enrollment_year"), F.col("data_rows").alias("snapshot_rows"))
    source = F.get("src_idx", (F.array_position("target", PERIOD_COLUMN) - 1).cast("int"))
    rows = data_rows(s.records, targets.where(F.col("header_no").isNotNull()).select("feed_id", "file_id", "header_no", source.alias("source")))
    year = F.when(F.col("source") >= 0, nullify_markers(F.get("fields", F.col("source"))))
    history = rows.groupBy("feed_id", F.coalesce(year, F.lit("")).alias("enrollment_year")).agg(F.count("*").alias("history_rows"))
    both = snapshot.unionByName(history, allowMissingColumns=True).groupBy("feed_id", "enrollment_year")
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("snapshot_rows", "history_rows")])


def find_renamed_columns(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """History columns that the target lacks, each with the target column that holds the same values.

    Distinct values are joined by feed and value; a value brings together no
    more names than headers have.  A pair is reported if each is the other's
    most similar one, and no dataset has both.
    """
    s = _store(spark, folder)
    datasets = keep_now(hp.dataset_headers(s))
    accepted = keep_now(hp.align_accepted_feeds(s, datasets, period))
    known = accepted.select("feed_id", F.explode("target").alias("column_name")).distinct()
    files = accepted.select("feed_id", F.col("target_file_id").alias("file_id"), F.lit(True).alias("is_target"))
    own = datasets.join(accepted, "feed_id", "left_semi").select("feed_id", "file_id", F.lit(False).alias("is_target"))
    files = keep_now(files.unionByName(own))
    heads = s.headers_of(files).select("file_id", "header_no", "header")
    cells = F.arrays_zip(F.col("header").alias("column_name"), F.transform("fields", lambda v: nullify_markers(v)).alias("value"))
    rows = data_rows(s.records, files.join(heads, "file_id"))
    values = rows.select("feed_id", "is_target", F.inline(cells)).where("column_name is not null and value is not null").distinct()
    old = values.where("not is_target").join(known, ["feed_id", "column_name"], "left_anti")
    values = keep_now(values.where("is_target").unionByName(old))
    sizes = values.groupBy("feed_id", "is_target", "column_name").agg(F.count("*").alias("size"))
    side = lambda frame, target, name: frame.where("is_target" if target else "not is_target").drop("is_target").withColumnRenamed("column_name", name)
    pairs = side(values, False, "old_name").join(side(values, True, "new_name"), ["feed_id", "value"])
    pairs = pairs.groupBy("feed_id", "old_name", "new_name").agg(F.count("*").alias("shared_values"))
    headers = datasets.select("feed_id", F.col("header").alias("names"))
    together = headers.select("feed_id", "names", F.explode("names").alias("old_name")).select("feed_id", "old_name", F.explode("names").alias("new_name"))
    pairs = pairs.join(together.distinct(), ["feed_id", "old_name", "new_name"], "left_anti")
    for target, name in ((False, "old_name"), (True, "new_name")):
        pairs = pairs.join(side(sizes, target, name).withColumnRenamed("size", f"{name}_size"), ["feed_id", name])
    either = F.col("old_name_size") + F.col("new_name_size") - F.col("shared_values")
    pairs = pairs.withColumn("similarity", F.col("shared_values") / either)
    for name in ("old_name", "new_name"):
        order = Window.partitionBy("feed_id", name).orderBy(F.desc("similarity"), "old_name", "new_name")
        pairs = pairs.withColumn(f"{name}_rank", F.row_number().over(order))
    best = pairs.where("old_name_rank = 1 and new_name_rank = 1")
    return best.select("feed_id", "old_name", "new_name", "shared_values", "similarity")
