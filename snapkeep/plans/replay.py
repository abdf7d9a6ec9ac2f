"""Carrying out all requested runs in time order, each on what earlier runs left in storage.

Runs change three things: loads replace a snapshot, aligns conform a feed's
history datasets to a snapshot's header, and renames change header names.
None of them changes the order or number of data rows.  So a dataset's final
form is its header and, for each column, the column of the stored file that
its cells come from.  These layouts are folded run by run from headers alone;
cells are read once, at the end.

Which header an align run finds in its snapshot follows from the last load of
that snapshot before it, a window over the runs of one snapshot path.  What
is left for the fold are aligns and renames, a small share of all runs.  They
stream through it in order, so a feed may have any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.operators.drift import PERIOD_COLUMN
from snapkeep.operators.files import replay_ingest_runs, snapshot_path
from snapkeep.operators.renames import request_pairs
from snapkeep.plans import history as hp
from snapkeep.plans.ingest import load_decisions
from snapkeep.sources.records import data_rows
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables

STEP = "feed_id long, requested_at timestamp, run_id long, file_id long, names array<string>, new_names array<string>, long_row boolean"
LAYOUT = "feed_id long, run_id long, outcome string, file_id long, header array<string>, columns array<int>, conformed boolean"


class History:
    """Headers of one feed's datasets, and the stored column behind each name (-1: none)."""

    def __init__(self, feed_id: int):
        self.feed_id = feed_id
        self.datasets: dict[int, tuple[list[str] | None, list[int]]] = {}
        self.ragged: set[int] = set()
        self.conformed = False

    def add(self, file_id: int, header: list[str] | None, long_row: bool) -> None:
        self.datasets[file_id] = (header, list(range(len(header or []))))
        if long_row:
            self.ragged.add(file_id)

    def align(self, target: list[str] | None) -> str:
        """Give every dataset the header ``target``; nothing changes unless all of them allow it."""
        headers = [header for header, _ in self.datasets.values() if header is not None]
        if target is None or PERIOD_COLUMN not in target:
            return "no_target"
        if self.ragged or any("" in header or len(set(header)) < len(header) for header in headers):
            return "bad_dataset"
        for file_id, (header, columns) in self.datasets.items():
            source = dict(zip(header or [], columns))
            self.datasets[file_id] = (target, [source.get(name, -1) for name in target])
        self.conformed = True
        return "aligned"

    def rename(self, old: list[str] | None, new: list[str] | None) -> str:
        """Rename all headers at once, unless one of them would hold a name twice."""
        if old is None:
            return "no_request"
        names = dict(zip(old, new))
        renamed = {k: [names.get(n, n) for n in header] for k, (header, _) in self.datasets.items() if header is not None}
        if any(len(set(header)) < len(header) for header in renamed.values()):
            return "collision"
        for file_id, header in renamed.items():
            self.datasets[file_id] = (header, self.datasets[file_id][1])
        return "renamed"

    def rows(self) -> list[dict]:
        return [
            {"feed_id": self.feed_id, "file_id": file_id, "header": header, "columns": columns, "conformed": self.conformed}
            for file_id, (header, columns) in self.datasets.items()
        ]


def fold_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of runs and final layouts of datasets, from steps sorted by feed and time, datasets first."""
    names = ["feed_id", "run_id", "outcome", "file_id", "header", "columns", "conformed"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.bool_()]
    schema, history = pa.schema(list(zip(names, kinds))), None
    for batch in batches:
        out = []
        for step in batch.to_pylist():
            if history is None or history.feed_id != step["feed_id"]:
                out += history.rows() if history else []
                history = History(step["feed_id"])
            if step["run_id"] is None:
                history.add(step["file_id"], step["names"], step["long_row"])
                continue
            renames = step["long_row"] is None
            outcome = history.rename(step["names"], step["new_names"]) if renames else history.align(step["names"])
            out.append({"feed_id": step["feed_id"], "run_id": step["run_id"], "outcome": outcome})
        yield pa.RecordBatch.from_pylist(out, schema)
    if history:
        yield pa.RecordBatch.from_pylist(history.rows(), schema)


def loads(store: StoredFiles) -> DataFrame:
    """Each load run with the export it reads and its outcome: ``run_id, feed_id, requested_at, path, file_id, outcome, published``."""
    found = replay_ingest_runs(store.tables.job_runs, store.feeds, store.tables.file_listing)
    found = keep_now(found.select("run_id", "feed_id", "file_id", F.col("snapshot_path").alias("path")))
    exports = found.where(F.col("file_id").isNotNull()).select("feed_id", "file_id").distinct()
    decisions = load_decisions(store, exports).select("feed_id", "file_id", "outcome", "published")
    times = store.tables.job_runs.select("run_id", "requested_at")
    judged = found.join(decisions, ["feed_id", "file_id"], "left").join(times, "run_id")
    return judged.withColumn("outcome", F.coalesce("outcome", F.lit("no_file")))


def align_steps(store: StoredFiles, loaded: DataFrame) -> DataFrame:
    """Align runs with the header that their snapshot has when they start, null without one."""
    folders = store.feeds.select("feed_id", "current_folder", "snapshot_base")
    runs = store.tables.job_runs.where(F.col("mode") == "align").join(folders, "feed_id")
    path = snapshot_path(F.col("current_folder"), F.col("snapshot_base"), F.col("school_year"))
    runs = keep_now(runs.select("feed_id", path.alias("path"), "requested_at", "run_id"))
    wanted = runs.select("feed_id", "path").distinct()
    stored = keep_now(store.manifest.select("path", "file_id").join(wanted, "path"))
    written = loaded.where(F.col("outcome") == "loaded").join(wanted, ["feed_id", "path"], "left_semi")
    events = (
        stored.select("feed_id", "path", F.struct(F.lit(False).alias("loaded"), "file_id").alias("source"))
        .unionByName(
            written.select(
                "feed_id", "path", "requested_at", "run_id", F.struct(F.lit(True).alias("loaded"), "file_id").alias("source")
            ),
            allowMissingColumns=True,
        )
        .unionByName(runs.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    )
    before = Window.partitionBy("feed_id", "path").orderBy(F.asc_nulls_first("requested_at"), F.asc_nulls_first("run_id"))
    found = events.withColumn("source", F.last("source", ignorenulls=True).over(before)).where("asks")
    headers = store.headers_of(stored).select(F.lit(False).alias("loaded"), "file_id", F.col("header").alias("names"))
    headers = stored.select("feed_id", "file_id").join(headers, "file_id")
    published = written.select(F.lit(True).alias("loaded"), "feed_id", "file_id", F.col("published").alias("names"))
    headers = headers.unionByName(published.dropDuplicates(["feed_id", "file_id"]))
    return found.select("feed_id", "requested_at", "run_id", "source.*").join(headers, ["feed_id", "loaded", "file_id"], "left").select(
        "feed_id", "requested_at", "run_id", "names", F.lit(False).alias("long_row")
    )


def rename_steps(store: StoredFiles) -> DataFrame:
    """Rename runs with the names that their request maps, null for an unknown request."""
    runs = store.tables.job_runs.where(F.col("mode") == "rename")
    pairs = request_pairs(store.tables.rename_requests).withColumnRenamed("request_id", "rename_request_id")
    return runs.join(pairs, "rename_request_id", "left").select(
        "feed_id",
        "requested_at",
        "run_id",
        F.col("pairs.old_name").alias("names"),
        F.col("pairs.new_name").alias("new_names"),
    )


class Replay:
    """All runs of a deployment: what became of each, and the layouts they leave."""

    def __init__(self, store: StoredFiles):
        self.store = store
        self.loads = keep_now(loads(store))
        self.datasets = keep_now(hp.dataset_headers(store))
        first = self.datasets.select(
            "feed_id", "file_id", F.col("header").alias("names"), F.coalesce("long_row", F.lit(False)).alias("long_row")
        )
        steps = first.unionByName(align_steps(store, self.loads), allowMissingColumns=True)
        steps = steps.unionByName(rename_steps(store), allowMissingColumns=True)
        columns = [c.split()[0] for c in STEP.split(", ")]
        order = ["feed_id", F.asc_nulls_first("requested_at"), F.asc_nulls_first("run_id")]
        steps = steps.select(*columns).repartition("feed_id").sortWithinPartitions(*order)
        self.folded = keep_now(steps.mapInArrow(fold_steps, LAYOUT))

    def outcomes(self) -> DataFrame:
        """One row per run: ``run_id, feed_id, mode, outcome``."""
        done = self.loads.select("run_id", "outcome")
        done = done.unionByName(self.folded.where(F.col("run_id").isNotNull()).select("run_id", "outcome"))
        runs = self.store.tables.job_runs.select("run_id", "feed_id", "mode")
        return runs.join(done, "run_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("unchanged")))

    def layouts(self) -> DataFrame:
        """Final history datasets: ``feed_id, file_id, path, header_no, data_rows, repairs, header, columns, conformed``."""
        final = self.folded.where(F.col("run_id").isNull()).select("file_id", "header", "columns", "conformed")
        return self.datasets.select("feed_id", "file_id", "path", "header_no", "data_rows", "repairs").join(final, "file_id")

    def rows(self) -> DataFrame:
        """Data rows of the final datasets as a load reads them: ``feed_id, file_id, record_no, header, values``."""
        rows = data_rows(self.store.records, self.layouts().where(F.col("header_no").isNotNull()))
        return rows.select("feed_id", "file_id", "record_no", "header", hp.present_values().alias("values"))


def replay_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every history dataset as all requested runs leave it, one row per cell, missing values as null."""
    rows = Replay(StoredFiles(read_tables(spark, folder))).rows()
    return hp.aligned_cells(rows.withColumnRenamed("header", "target"))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every requested run, given what the runs before it left in storage."""
    return Replay(StoredFiles(read_tables(spark, folder))).outcomes()
