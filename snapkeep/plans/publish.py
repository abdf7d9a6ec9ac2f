"""Writing snapshots and rewritten history to storage.

A published dataset is a directory named like the file it replaces
(``<folder>/<base>_<period>.csv``) holding CSV part files; every part starts
with the header record, so any CSV reader that takes a header per file reads
it back.  Records are exactly those the plans compute (see
:func:`snapkeep.plans.ingest.snapshot_records`): fields quoted only when they
hold a comma, quote, CR or LF, nulls as empty fields.

Every run stages first and swaps last:

1. all rewritten rows are written once, as parquet partitioned by
   ``file_id`` under ``<root>/_staging/<run>/rows`` (one distributed job, so
   a file holding a large share of the rows is written by many tasks);
2. the staged row counts are checked against the expected counts; on any
   mismatch nothing in storage changes;
3. all datasets are rendered in one job into
   ``<root>/_staging/<run>/out/key=<key>``, with the header at the top of
   every part;
4. only then is each target swapped in: the current dataset, if any, is
   moved aside to ``<root>/_replaced/<run>/<path>`` (kept, never deleted)
   and the staged one is moved into place, the layouts that later runs build
   on last.

All moves are listed in ``<root>/_journal`` before the first one.  When one
fails, those before it are undone; when the process dies, the next run
finishes them.  One run at a time may write to a root.

Folders this module creates for a run are removed by it when the run fails
before the swap; it never deletes a path it did not create in that run.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.csv_text import format_line
from snapkeep.plans import history as hp
from snapkeep.plans import ingest as ip
from snapkeep.plans.ingest_jobs import ingest_and_refresh_models
from snapkeep.plans.repairs import repaired_datasets
from snapkeep.plans.replay import Replay
from snapkeep.operators.files import snapshot_path
from snapkeep.operators.headers import describe_schema
from snapkeep.operators.renames import map_literal
from snapkeep.sources.layouts import LAYOUTS, SCHEMA as LAYOUT_SCHEMA
from snapkeep.sources.records import data_rows
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles

log = logging.getLogger(__name__)

JOURNAL = "_journal"


class LoadRejected(Exception):
    """Raised after a run for the feeds whose load was rejected."""

    def __init__(self, rejected: dict[int, str]):
        self.rejected = rejected
        super().__init__("; ".join(f"feed {k}: {v}" for k, v in sorted(rejected.items())))


class VerificationFailed(Exception):
    """Staged output does not match the expected row counts; nothing was replaced."""


class Storage:
    """File operations on a storage root through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def full(self, relative: str) -> str:
        return f"{self.root}/{relative.lstrip('/')}"

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def move(self, src: str, dst: str) -> None:
        parent = self._Path(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        if self.exists(dst):
            raise FileExistsError(dst)
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def names(self, folder: str) -> list[str]:
        """Names in a folder, none if it does not exist."""
        return [f.getPath().getName() for f in self._fs.listStatus(self._Path(folder))] if self.exists(folder) else []

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that is either whole or absent."""
        stream = self._fs.create(self._Path(path + ".part"))
        stream.write(bytearray(text.encode()))
        stream.close()
        self.move(path + ".part", path)

    def read_text(self, path: str) -> str:
        return self.spark.read.text(path, wholetext=True).first()[0]

    def remove_own(self, path: str) -> None:
        """Remove a folder or file that this run created."""
        self._fs.delete(self._Path(path), True)


def _with_header_rows(batches):
    """Put a header row before the first data row of each dataset in a task.

    Runs once per task over Arrow batches (``key, is_data, record,
    header``); only the first sighting of each key in the task adds a row,
    found with vectorised ``unique``/``index``.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    seen: set[int] = set()
    for batch in batches:
        keys = batch.column("key")
        data = pc.equal(batch.column("is_data"), 1)
        fresh = [k for k in pc.unique(pc.filter(keys, data)).to_pylist() if k not in seen]
        if fresh:
            first = [pc.index(pc.if_else(data, keys, None), k).as_py() for k in fresh]
            heads = batch.take(pa.array(first))
            seen.update(fresh)
            yield pa.RecordBatch.from_arrays(
                [heads.column("key"), pa.array([0] * len(first), pa.int32()), heads.column("header")],
                names=["key", "is_data", "record"],
            )
        yield pa.RecordBatch.from_arrays(
            [keys, batch.column("is_data"), batch.column("record")], names=["key", "is_data", "record"]
        )


def render(staged: DataFrame, targets: DataFrame, dest: str) -> None:
    """Write every dataset's records as text parts under ``dest/key=<key>``.

    One job for all datasets.  Each task emits a header row before its first
    row of each dataset, rows are sorted by ``(key, is_data)`` within the
    task (so the header comes first and the partitioned writer needs no
    other sort), and the writer starts one file per task and dataset.
    Datasets without rows get a header-only file.
    """
    heads = keep_now(targets.select("key", "header"))
    data = staged.select("key", F.lit(1).alias("is_data"), "record").join(heads, "key")
    marked = data.mapInArrow(_with_header_rows, "key bigint, is_data int, record string")
    empty = targets.where(F.col("rows") == 0).select("key", F.lit(0).alias("is_data"), F.col("header").alias("record"))
    rows = marked.unionByName(empty).sortWithinPartitions("key", "is_data").select("key", "record")
    rows.write.option("maxRecordsPerFile", 0).partitionBy("key").text(dest)


def publish(
    spark: SparkSession, root: str, rows: DataFrame, targets: DataFrame, layouts: DataFrame | None = None
) -> dict[str, int]:
    """Stage, verify and swap in a set of datasets.

    ``rows`` holds ``key`` (the dataset's key) and ``record`` (one CSV
    record per data row); ``targets`` holds ``key, path, header, rows``
    (the final path relative to ``root``, the header record and the
    expected row count).  ``layouts`` is what later runs need to build on
    these datasets (see :mod:`snapkeep.sources.layouts`).  Only keys, paths
    and counts reach the driver.
    Returns the rows written per final path.
    """
    store = Storage(spark, root)
    finish_moves(store)
    run = uuid.uuid4().hex
    staging = store.full(f"_staging/{run}")
    aside = store.full(f"_replaced/{run}")
    targets = keep_now(targets.select(F.col("key").cast("bigint"), "path", "header", F.col("rows").cast("bigint")))
    plan = {r["key"]: (r["path"], r["rows"]) for r in targets.select("key", "path", "rows").collect()}
    if not plan:
        return {}
    try:
        rows.select(F.col("key").cast("bigint"), "record").write.partitionBy("key").parquet(f"{staging}/rows")
        if store.exists(f"{staging}/rows"):
            staged = spark.read.schema("record string, key bigint").parquet(f"{staging}/rows")
        else:
            staged = spark.createDataFrame([], "record string, key bigint")
        counts = {r["key"]: r["n"] for r in staged.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
        wrong = {path: (n, counts.get(k, 0)) for k, (path, n) in plan.items() if counts.get(k, 0) != n}
        if wrong:
            raise VerificationFailed(f"staged rows differ from expected for {len(wrong)} datasets: {wrong}")
        render(staged, targets, f"{staging}/out")
        if layouts is not None:
            columns = [c.split()[0] for c in LAYOUT_SCHEMA.split(", ")]
            layouts.withColumn("written_at", F.lit(time.time_ns())).select(*columns).write.parquet(f"{staging}/layouts")
    except Exception:
        store.remove_own(staging)
        raise
    moves = []
    for key, (path, _) in plan.items():
        final = store.full(path)
        if store.exists(final):
            moves.append((final, f"{aside}/{path}"))
        moves.append((f"{staging}/out/key={key}", final))
    if layouts is not None:
        moves.append((f"{staging}/layouts", store.full(f"{LAYOUTS}/{run}")))
    move_all(store, moves, store.full(f"{JOURNAL}/{run}"))
    store.remove_own(staging)
    log.info("published %d datasets (%d rows); replaced versions kept under %s",
             len(plan), sum(n for _, n in plan.values()), aside)
    return {path: n for path, n in plan.values()}


def move_all(store, moves: list[tuple[str, str]], journal: str) -> None:
    """Make all moves (from, to) in order; if one fails, undo those before it and raise its error."""
    done = []
    store.write_text(journal, json.dumps(moves))
    try:
        for source, target in moves:
            store.move(source, target)
            done.append((source, target))
    except Exception:
        for source, target in reversed(done):
            store.move(target, source)
        store.remove_own(journal)
        raise
    store.remove_own(journal)


def finish_moves(store: Storage) -> None:
    """Finish the moves of a run whose process died among them; its journal is kept with what it replaced.

    Everything that a journal names was staged whole, and a move whose target
    exists was made.
    """
    for name in store.names(store.full(JOURNAL)):
        if name.endswith(".part"):
            continue
        journal = store.full(f"{JOURNAL}/{name}")
        for source, target in json.loads(store.read_text(journal)):
            if not store.exists(target):
                store.move(source, target)
        store.move(journal, store.full(f"_replaced/{name}/journal"))
        log.warning("finished the moves of run %s", name)


def publish_snapshots(
    store: StoredFiles,
    root: str,
    period: str = "2025",
    raise_on_reject: bool = True,
    contract_order: bool = False,
) -> dict[str, int]:
    """Load each feed's newest export and publish it as the period's snapshot.

    Accepted feeds get ``<current_folder>/<snapshot_base>_<period>.csv``,
    replaced wholly, also when it has no data rows.  With
    ``contract_order`` the snapshot holds exactly the contract's columns in
    contract order, and the dropped extra columns are logged.  A rejected
    feed's snapshot is left untouched; after publishing the others,
    :class:`LoadRejected` names each rejected feed and why.
    """
    written, outcomes = publish_exports(store, root, ip.ingest_decisions(store), period, contract_order)
    rejected = {feed: outcome for feed, outcome in outcomes.items() if outcome != "loaded"}
    if rejected and raise_on_reject:
        raise LoadRejected(rejected)
    return written


def publish_exports(
    store: StoredFiles, root: str, decisions: DataFrame, period: str, contract_order: bool = False
) -> tuple[dict[str, int], dict[int, str]]:
    """Publish the accepted exports of ``decisions``; returns rows by path and the outcome of each feed."""
    rows = ip.ingest_rows(store, decisions, period)
    if contract_order:
        for r in ip.dropped_extras(decisions).collect():
            log.info("feed %s: export %s, extra columns dropped: %s", r["feed_id"], r["file_id"], r["dropped"])
        decisions = decisions.withColumn("published", F.transform("entries", lambda e: e["name"]))
        rows = rows.withColumn("values", F.transform(ip.contract_order_values(period), lambda c: c["value"]))
    feeds = store.feeds.select("feed_id", "current_folder", "snapshot_base")
    plan = keep_now(
        decisions.join(feeds, "feed_id").select(
            F.col("feed_id").alias("key"),
            "file_id",
            "outcome",
            snapshot_path(F.col("current_folder"), F.col("snapshot_base"), F.lit(period)).alias("path"),
            F.col("published").alias("names"),
            F.coalesce(F.col("data_rows"), F.lit(0)).alias("rows"),
        )
    )
    outcomes = plan.select("key", "file_id", "rows", "outcome").collect()
    for r in outcomes:
        log.info("feed %s: export %s, %s data rows, %s", r["key"], r["file_id"], r["rows"], r["outcome"])
    accepted = plan.where(F.col("outcome") == "loaded")
    records = rows.select(F.col("feed_id").alias("key"), format_line(F.col("values")).alias("record"))
    own = F.transform("names", lambda _, i: i)
    layouts = accepted.select("path", F.col("names").alias("header"), own.alias("columns"), F.lit(True).alias("conformed"), F.lit(None).cast("array<int>").alias("repairs"))
    written = publish(store.spark, root, records, with_header_line(accepted), layouts)
    return written, {int(r["key"]): r["outcome"] for r in outcomes}


def with_header_line(datasets: DataFrame) -> DataFrame:
    """Targets of :func:`publish` for datasets (key, path, names, rows)."""
    return datasets.select("key", "path", format_line(F.col("names")).alias("header"), "rows")


def rewrite_history(
    store: StoredFiles,
    root: str,
    period: str = "2025",
    renames: dict[str, str] | None = None,
) -> dict[str, int]:
    """Conform every history dataset of each accepted feed to its target header.

    ``renames`` (old -> new) is applied to dataset headers first, so renamed
    columns keep their values.  Every dataset is rewritten under its own
    name, even when unchanged.  Added and dropped columns are logged per
    dataset.  Feeds whose target lacks the period column are refused.
    """
    store = StoredFiles(store.tables, root)
    datasets = hp.dataset_headers(store)
    if renames:
        datasets = hp.with_renamed_headers(datasets, map_literal(renames))
        if datasets.where(hp.rename_rejected(datasets)).limit(1).count():
            raise ValueError("the renames would give a dataset a repeated column name; nothing was changed")
    targets = keep_now(hp.align_targets(store, datasets, period))
    changes = targets.select(
        "path", F.array_except("target", F.coalesce("header", F.array())).alias("added"), F.array_except("header", "target").alias("dropped")
    )
    for r in changes.collect():
        log.info("dataset %s: columns added: %s, dropped: %s", r["path"], r["added"], r["dropped"])
    rows = hp.aligned_rows(store, targets).select("file_id", "values")
    plan = targets.drop("columns", "conformed").select(
        "file_id", "path", "data_rows", F.col("target").alias("names"), F.col("src_idx").alias("columns"), F.lit(True).alias("conformed"), "repairs"
    )
    return publish_history(store, root, rows, plan)


def publish_history(store: StoredFiles, root: str, rows: DataFrame, datasets: DataFrame) -> dict[str, int]:
    """Publish history ``datasets`` (file_id, path, names, columns, conformed, repairs, data_rows) with ``rows`` (file_id, values)."""
    datasets = datasets.withColumn("key", F.col("file_id")).withColumn("rows", F.coalesce("data_rows", F.lit(0)))
    records = rows.select(F.col("file_id").alias("key"), format_line(F.col("values")).alias("record"))
    layouts = datasets.select("path", F.col("names").alias("header"), "columns", "conformed", "repairs")
    written = publish(store.spark, root, records, with_header_line(datasets), layouts)
    log.info("rewrote %d history datasets", len(written))
    return written


def rename_history(store: StoredFiles, root: str, mapping: dict[str, str]) -> dict[str, int]:
    """Rename columns of every history dataset, keeping layout and cells as they are.

    The request is rejected, and nothing changes, when any renamed header
    would hold a name twice.  Current snapshots and contracts are not
    touched.
    """
    store = StoredFiles(store.tables, root)
    datasets = hp.dataset_headers(store).where(F.col("header").isNotNull())
    renamed = hp.with_renamed_headers(datasets, map_literal(mapping))
    if renamed.where(hp.rename_rejected(renamed)).limit(1).count():
        raise ValueError("the rename would give a dataset a repeated column name; nothing was changed")
    renamed = keep_now(renamed)
    return publish_history(store, root, hp.stored_rows(store, renamed), renamed.withColumn("names", F.col("header")))


def replay_runs(store: StoredFiles, root: str) -> dict[str, int]:
    """Carry out all requested runs in time order and publish the history datasets that they leave."""
    replay = Replay(store)
    for r in replay.outcomes().groupBy("mode", "outcome").count().collect():
        log.info("%s runs: %s %s", r["mode"], r["count"], r["outcome"])
    datasets = keep_now(replay.layouts().where(F.col("header").isNotNull()))
    return publish_history(store, root, hp.stored_rows(store, datasets), datasets.withColumn("names", F.col("header")))


def repair_history(store: StoredFiles, root: str, period: str = "2025") -> dict[str, int]:
    """Undo the retyping of history columns, rewriting only datasets that change; see :mod:`snapkeep.plans.repairs`."""
    store = StoredFiles(store.tables, root)
    datasets = keep_now(repaired_datasets(store, period))
    rows = hp.with_repairs(data_rows(store.records, datasets.select("file_id", "header_no", "columns", "conformed", "repairs")))
    rows = rows.select("file_id", hp.present_cells().alias("values"))
    return publish_history(store, root, rows, datasets.withColumn("names", F.col("header")))


def write_schema_documents(store: StoredFiles, root: str, period: str = "2025") -> dict[str, int]:
    """Write each feed's snapshot schema description as a JSON document.

    The document goes to ``<current_folder>/<snapshot_base>_<period>.schema.json``
    beside the snapshot, staged and swapped like every other write.
    """
    snaps = store.snapshot_headers(period)
    docs = describe_schema(snaps).join(store.feeds.select("feed_id", "current_folder", "snapshot_base"), "feed_id")
    targets = docs.select(
        F.col("feed_id").alias("key"),
        F.concat("current_folder", F.lit("/"), "snapshot_base", F.lit(f"_{period}.schema.json")).alias("path"),
        F.col("schema_json").alias("header"),
        F.lit(0).alias("rows"),
    )
    empty = store.spark.createDataFrame([], "key bigint, record string")
    return publish(store.spark, root, empty, targets)


def ingest_and_refresh(store: StoredFiles, root: str, period: str = "2025") -> dict[str, int]:
    """Publish the period's snapshots, then rebuild the model tables that read them.

    The model is ``<root>/models/snapshot_columns/period=<period>``: per feed
    and published column, the loaded rows, filled cells and position
    (parquet), staged and swapped like the snapshots.  Rejected feeds are
    reported as :func:`publish_snapshots` does, after the model is rebuilt
    from the accepted ones.
    """
    written, outcomes = publish_exports(store, root, ip.ingest_decisions(store), period)
    rejected = {feed: outcome for feed, outcome in outcomes.items() if outcome != "loaded"}
    storage = Storage(store.spark, root)
    run = uuid.uuid4().hex
    staging = storage.full(f"_staging/{run}")
    final = storage.full(f"models/snapshot_columns/period={period}")
    model = ingest_and_refresh_models(store.spark, store.tables.folder, period)
    moves = [(f"{staging}/model", final)]
    if storage.exists(final):
        # A rejected feed's snapshot stays as it was, and so does its part of the model.
        before = store.spark.read.parquet(final).where(F.col("feed_id").isin(list(rejected)))
        model = model.unionByName(before)
        moves.insert(0, (final, storage.full(f"_replaced/{run}/models/snapshot_columns/period={period}")))
    try:
        model.write.parquet(f"{staging}/model")
        move_all(storage, moves, storage.full(f"{JOURNAL}/{run}"))
    finally:
        storage.remove_own(staging)
    log.info("rebuilt model %s", final)
    if rejected:
        raise LoadRejected(rejected)
    return written


def move_to_archive(spark: SparkSession, root: str, moves: Iterable[tuple[str, str]]) -> int:
    """Move landing files to their archive paths (``from_path, to_path`` pairs).

    Nothing is overwritten or deleted: an existing target is an error.
    """
    store = Storage(spark, root)
    n = 0
    for src, dst in moves:
        store.move(store.full(src), store.full(dst))
        n += 1
    log.info("archived %d landing files", n)
    return n
