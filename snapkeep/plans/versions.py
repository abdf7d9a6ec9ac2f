"""Applications over the successive loads of a feed.

A feed's states are the exports that its drop stream publishes, in order.
Each state is loaded by the load's own rules.  Comparing successive states of
one application tells when it appeared, changed, moved or went away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapkeep.plans import ingest as ip
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables
from snapkeep.streaming.drops import drops_among, first_rows, judge, with_publication

APPLICATION_ID = "App_Record_ID"
TRACKED = {"campus": "Campus_Requested", "grade": "Grade_Requested", "status": "Record_Status"}


def feed_states(store: StoredFiles) -> DataFrame:
    """Load decisions of the published exports, with ``state`` (from 1 in each feed) and ``loaded_at``."""
    drops = keep_now(drops_among(store.feeds, first_rows(store.tables.file_listing)))
    decisions = judge(store, drops)
    drops = with_publication(drops.join(decisions.select("feed_id", "file_id", "accepted"), ["feed_id", "file_id"])).where("published")
    order = Window.partitionBy("feed_id").orderBy("first_listed_at", "path")
    states = drops.select("feed_id", "file_id", F.row_number().over(order).alias("state"), F.col("modified_at").alias("loaded_at"))
    return keep_now(states.join(decisions, ["feed_id", "file_id"]))


def cell(name: str) -> Column:
    """A published cell of a loaded row by its column's name; null without that column."""
    place = F.array_position("published", name)
    return F.when(place > 0, F.get("values", (place - 1).cast("int")))


def applications(store: StoredFiles, states: DataFrame, period: str, **columns: Column) -> DataFrame:
    """Each state's applications: ``feed_id, state, application_id`` and ``columns`` of the loaded row.

    Of several rows with one id, the greatest ``record_no`` counts.  One
    shuffle by application serves this choice and all comparisons of states.
    """
    rows = ip.ingest_rows(store, states, period).withColumn("application_id", cell(APPLICATION_ID))
    rows = rows.where(F.col("application_id").isNotNull()).select("file_id", "record_no", "application_id", *[c.alias(n) for n, c in columns.items()])
    rows = rows.join(states.select("feed_id", "file_id", "state"), "file_id")
    later = F.lead("state").over(over_time("record_no"))
    last = rows.withColumn("later", later).where(F.col("later").isNull() | (F.col("later") != F.col("state")))
    return last.select("feed_id", "state", "application_id", *columns)


def over_time(*more: str):
    return Window.partitionBy("feed_id", "application_id").orderBy("state", *more)


def continues(offset: int, columns: list[str]) -> Column:
    """Whether the state ``offset`` away has the same application with equal ``columns``."""
    other = lambda name: F.lag(name, -offset).over(over_time())
    same = other("state").eqNullSafe(F.col("state") + offset)
    for name in columns:
        same = same & F.col(name).eqNullSafe(other(name))
    return same


def application_versions(spark: SparkSession, folder: str, period: str = "2025") -> DataFrame:
    """Every application as dated versions: one row for each time that it appeared or changed.

    ``content`` has its cells in the order of the feed's contract.  Versions
    without ``valid_to`` are the applications of the feed's last state.
    """
    store = StoredFiles(read_tables(spark, folder))
    states = feed_states(store)
    content = F.transform(ip.contract_order_values(period), lambda c: c["value"])
    rows = applications(store, states, period, content=content)
    rows = rows.select("*", (~continues(-1, ["content"])).alias("starts"), (~continues(1, ["content"])).alias("stops"))
    ahead = over_time().rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("last", F.min(F.when(F.col("stops"), F.col("state"))).over(ahead)).where("starts")
    rows = rows.withColumn("version", F.row_number().over(over_time()))
    started = states.select("feed_id", "state", "file_id", F.col("loaded_at").alias("valid_from"))
    ended = states.select("feed_id", (F.col("state") - 1).alias("last"), F.col("loaded_at").alias("valid_to"))
    return rows.join(started, ["feed_id", "state"]).join(ended, ["feed_id", "last"], "left").select(
        "feed_id", "application_id", "version", "file_id", "valid_from", "valid_to", "content"
    )


def enrollment_tracker(spark: SparkSession, folder: str, period: str = "2025") -> DataFrame:
    """After each load, the applications of each campus, grade and status, and how many came and went.

    A group is listed when it has an application now or had one in the state
    before.
    """
    store = StoredFiles(read_tables(spark, folder))
    states = feed_states(store)
    plain = {name: F.coalesce(F.lower(F.trim(cell(column))), F.lit("")) for name, column in TRACKED.items()}
    groups = list(TRACKED)
    rows = applications(store, states, period, **plain)
    rows = rows.select("*", (~continues(-1, groups)).cast("int").alias("entered"), (~continues(1, groups)).cast("int").alias("leaves"))
    now = F.struct("state", F.lit(1).alias("applications"), "entered", F.lit(0).alias("departed"))
    after = F.struct(
        (F.col("state") + 1).alias("state"), F.lit(0).alias("applications"), F.lit(0).alias("entered"), F.lit(1).alias("departed")
    )
    events = F.when(F.col("leaves") == 1, F.array(now, after)).otherwise(F.array(now))
    events = rows.select("feed_id", *groups, F.inline(events))
    counts = events.groupBy("feed_id", "state", *groups).agg(*[F.sum(c).alias(c) for c in ("applications", "entered", "departed")])
    # What leaves the last state has no later one to be counted in.
    return counts.join(states.select("feed_id", "state", "file_id", "loaded_at"), ["feed_id", "state"]).select(
        "feed_id", "file_id", "loaded_at", *groups, "applications", "entered", "departed"
    )
