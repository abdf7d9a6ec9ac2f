"""Processing new exports as the file listing grows.

The listing is a stream: every listing pass appends its rows, in any order.
A file is judged by its first row (the lowest ``listed_at``); later rows of
the same file (repeats, archive moves) never reprocess it.  A *drop* is a
file whose first row lies directly in a feed's landing folder, has a name
holding the feed's report name and ending ``.csv``, and a modification time.

Each micro-batch

1. keeps the rows that are earlier than any seen before of their file,
2. judges the drops among them with the load's rules, each file once,
3. publishes the newest accepted export of each feed where it has changed.

A row that arrives late may turn a file into a drop or end its being one, so
what is kept are first rows and judgements; which drops were published
follows from them.  The result does not depend on the order of rows, nor on
how the stream is split.

State is written by batch id and read from smaller ids only, so a batch
replayed after a failure leaves the same state.  With the same state folder a
stream resumes where it stopped.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.functions.names import folder_of, name_of
from snapkeep.operators.drift import PERIOD_COLUMN, missing_entries, rename_names, unexpected_names
from snapkeep.operators.files import is_export_name
from snapkeep.plans.ingest import load_decisions
from snapkeep.plans.publish import publish_exports
from snapkeep.sources.shared import shared_folder
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import Tables, read_tables

log = logging.getLogger(__name__)

FIRST_ROWS = "file_id bigint, path string, modified_at timestamp, first_listed_at timestamp"
JUDGED = "feed_id bigint, file_id bigint, accepted boolean, data_rows bigint"
ALERTS = "feed_id bigint, file_id bigint, kind string, position int, column_name string"
PUBLISHED = "feed_id bigint, file_id bigint"


def first_rows(listing: DataFrame) -> DataFrame:
    """Each file's first listing row (lowest ``listed_at``)."""
    first = F.min_by(F.struct("path", "modified_at", "listed_at"), F.col("listed_at"))
    return listing.groupBy("file_id").agg(first.alias("r")).select(
        "file_id", "r.path", "r.modified_at", F.col("r.listed_at").alias("first_listed_at")
    )


def drops_among(feeds: DataFrame, firsts: DataFrame) -> DataFrame:
    """First rows that are drops of some feed: ``feed_id`` and the columns of ``firsts``."""
    f = feeds.select("feed_id", F.col("landing_folder").alias("folder"), "report_name")
    rows = firsts.select("*", folder_of(F.col("path")).alias("folder"), name_of(F.col("path")).alias("name"))
    rows = rows.join(f, "folder").where(is_export_name("name", "report_name") & F.col("modified_at").isNotNull())
    return rows.select("feed_id", *firsts.columns)


def with_publication(drops: DataFrame) -> DataFrame:
    """Drops with ``published``: accepted and newer than every earlier published drop of the feed.

    Publishing only raises a feed's newest published time, so that time is
    the running maximum over accepted drops.
    """
    before = Window.partitionBy("feed_id").orderBy("first_listed_at", "path").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max(F.when(F.col("accepted"), F.col("modified_at"))).over(before)
    return drops.withColumn("published", F.col("accepted") & (newest.isNull() | (F.col("modified_at") > newest)))


def judge(store: StoredFiles, drops: DataFrame) -> DataFrame:
    """The load's decision about each drop, with ``accepted``; see :func:`load_decisions`."""
    decisions = load_decisions(store, drops.select("feed_id", "file_id"))
    return decisions.withColumn("accepted", F.col("outcome") == "loaded")


def drift_alerts(store: StoredFiles, judged: DataFrame, period_column: str = PERIOD_COLUMN) -> DataFrame:
    """Per drop: header names its contract lacks, and contract names it lacks.

    ``missing`` compares the contract's published names, other than the
    period column, with the header renamed from source to published names
    (no period stamp).
    """
    seen = judged.where(F.col("header").isNotNull())
    renamed = rename_names(F.col("header"), F.col("renames"))
    missing = seen.select(
        "feed_id", "file_id", F.inline(missing_entries(F.col("entries"), renamed, skip=(period_column,)))
    ).select("feed_id", "file_id", F.lit("missing").alias("kind"), "position", F.col("name").alias("column_name"))
    unexpected = unexpected_names(
        seen.select("feed_id", "file_id", "contract_id", "header"), store.tables.column_contract
    ).select("feed_id", "file_id", F.lit("unexpected").alias("kind"), "position", "column_name")
    return missing.unionByName(unexpected)


class DropStream:
    """The state of a drop stream in ``folder``, and the work on each micro-batch.

    With ``root``, every feed's newest accepted export is published there as
    the period's snapshot.
    """

    def __init__(self, tables: Tables, folder: str, root: str | None = None, period: str = "2025"):
        self.tables, self.spark = tables, tables.spark
        self.folder, self.root, self.period = folder.rstrip("/"), root, period

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        seen = self.first_rows(epoch).select("file_id", F.col("first_listed_at").alias("seen_at"))
        rows = first_rows(batch).join(seen, "file_id", "left")
        self._write("first_rows", epoch, rows.where(F.col("seen_at").isNull() | (F.col("first_listed_at") < F.col("seen_at"))).drop("seen_at"))
        # Read the records anew, so that files added since the stream began are found.
        store = StoredFiles(Tables(self.spark, self.tables.folder))
        fresh = drops_among(store.feeds, self._read("first_rows", FIRST_ROWS, epoch, epoch))
        fresh = fresh.join(self._read("judged", JUDGED, epoch - 1), ["feed_id", "file_id"], "left_anti")
        judged = judge(store, fresh).persist()
        self._write("judged", epoch, judged.select("feed_id", "file_id", "accepted", F.when(F.col("accepted"), F.col("data_rows")).alias("data_rows")))
        self._write("alerts", epoch, drift_alerts(store, judged))
        judged.unpersist()
        if self.root:
            self._publish(store, epoch)
        log.info("batch %s processed", epoch)

    def _publish(self, store: StoredFiles, epoch: int) -> None:
        """Publish the feeds whose newest published drop is another than before this batch.

        What was published is recorded afterwards.  A batch that was stopped in
        between publishes the same exports again.
        """
        newest = self.drops(epoch).where("published").groupBy("feed_id").agg(F.max_by("file_id", "modified_at").alias("file_id"))
        before = self._read("published", PUBLISHED + ", epoch bigint", epoch - 1)
        before = before.groupBy("feed_id").agg(F.max_by("file_id", "epoch").alias("file_id"))
        changed = newest.join(before, ["feed_id", "file_id"], "left_anti").persist()
        if not changed.isEmpty():
            publish_exports(store, self.root, load_decisions(store, changed), self.period)
        self._write("published", epoch, changed)
        changed.unpersist()

    def _write(self, name: str, epoch: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/epoch={epoch}")

    def _read(self, name: str, schema: str, last: int, first: int = 0) -> DataFrame:
        """Rows of the batches ``first`` to ``last``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], schema)
        full = schema if "epoch" in schema else schema + ", epoch bigint"
        rows = self.spark.read.schema(full).parquet(f"{self.folder}/{name}").where(F.col("epoch").between(first, last))
        return rows if full == schema else rows.drop("epoch")

    def first_rows(self, before: int) -> DataFrame:
        """Each file's first row among the batches before ``before``."""
        rows = self._read("first_rows", FIRST_ROWS, before - 1).withColumnRenamed("first_listed_at", "listed_at")
        return first_rows(rows)

    def drops(self, last: int = 2**62) -> DataFrame:
        """All drops up to batch ``last`` with what became of them."""
        drops = drops_among(self.tables.feeds, self.first_rows(last + 1))
        return with_publication(drops.join(self._read("judged", JUDGED, last), ["feed_id", "file_id"])).select(
            "feed_id", "file_id", "path", "modified_at", "first_listed_at", "data_rows", "accepted", "published"
        )

    def alerts(self) -> DataFrame:
        """Drift of all drops."""
        drops = self.drops().select("feed_id", "file_id")
        return self._read("alerts", ALERTS, 2**62).join(drops, ["feed_id", "file_id"], "left_semi")

    def run(self, listing: str, files_per_batch: int | None = None) -> DropStream:
        """Process all files of ``listing`` that earlier runs in the same folder have not."""
        reader = self.spark.readStream.schema(self.tables.file_listing.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        query = (
            reader.parquet(listing)
            .writeStream.foreachBatch(self)
            .option("checkpointLocation", f"{self.folder}/stream")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self


def _stream(spark: SparkSession, folder: str, state: str | None, root: str | None) -> DropStream:
    tables = read_tables(spark, folder)
    state = state or f"{shared_folder(spark)}/snapkeep-drops-{uuid.uuid4().hex}"
    # A stream reads a table that is one file only through a pattern.
    listing = f"{tables.folder}/{{file_listing}}.parquet"
    return DropStream(tables, state, root and root.format(state=state)).run(listing)


def ingest_new_drops(spark: SparkSession, folder: str, state: str | None = None, root: str = "{state}/storage") -> DataFrame:
    """Stream the listing, load each new export once and publish it when newer than its feed's snapshot.

    ``state`` is the folder that a later call resumes from, a fresh one by
    default; snapshots go to ``root``.
    """
    return _stream(spark, folder, state, root).drops().drop("accepted")


def drift_alerts_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the listing and report each new export's drift against its contract once."""
    return _stream(spark, folder, state, None).alerts()
