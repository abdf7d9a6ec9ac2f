"""Which applications belong to the same learner, across feeds and years.

Two applications have the same learner if they share the learner's number, or
first name, last name and birth date together; so do applications that a chain
of such pairs connects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.markers import nullify_markers
from snapkeep.operators.components import connected_components
from snapkeep.plans.history_jobs import SNAPSHOT_PERIOD, accepted_by_both
from snapkeep.sources.records import data_rows
from snapkeep.sources.shared import keep_now
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables

LEARNER_COLUMNS = ("Portal_Learner_ID", "Learner_First", "Learner_Last", "Learner_DOB")


def whole_number(value: Column) -> Column:
    """Digits without leading zeros and an added ``.0``; null for anything else."""
    return F.nullif(F.regexp_extract(value, r"\A0*([0-9]+?)(?:\.0)?\z", 1), F.lit(""))


def plain_name(value: Column) -> Column:
    """A name in lower case without outer spaces; null if nothing is left."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def birth_date(value: Column) -> Column:
    """A valid date written YYYY-MM-DD or MM/DD/YYYY, as YYYY-MM-DD; null for anything else."""
    iso = F.regexp_replace(value, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & iso.try_cast("date").isNotNull(), iso)


def learner_keys(number: Column, first: Column, last: Column, born: Column) -> tuple[Column, Column]:
    """What tells a learner: a key of the number and one of names and birth date, of fixed length, null if incomplete."""
    first, last, born = plain_name(first), plain_name(last), birth_date(born)
    person = F.concat(F.lit("person "), F.length(first).cast("string"), F.lit(" "), first, last, born)
    return F.md5(F.concat(F.lit("number "), whole_number(number)).cast("binary")), F.md5(person.cast("binary"))


def same_learners(rows: DataFrame) -> DataFrame:
    """``rows`` (feed_id, file_id, record_no, number_key, person_key) with each learner's first application.

    Keys are grouped, not applications: however many applications share a
    key, it is one node, and one link for each different partner.
    """
    groups = connected_components(rows.select(F.col("number_key").alias("a"), F.col("person_key").alias("b")))
    rows = rows.select("feed_id", "file_id", "record_no", F.coalesce("number_key", "person_key").alias("key"))
    own = F.struct("file_id", "record_no")
    keys = rows.where("key is not null").groupBy("key").agg(F.min(own).alias("first"))
    keys = keep_now(keys.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("learner", F.coalesce("component", "key")))
    first = keys.groupBy("learner").agg(F.min("first").alias("first"))
    known = rows.join(keys.select("key", "learner").join(first, "learner"), "key")
    unknown = rows.where("key is null").withColumn("first", own)
    columns = ["feed_id", "file_id", "record_no", F.col("first.file_id").alias("first_file_id"), F.col("first.record_no").alias("first_record_no")]
    return known.select(*columns).unionByName(unknown.select(*columns))


def match_learners(spark: SparkSession, folder: str, period: str = SNAPSHOT_PERIOD) -> DataFrame:
    """Every application of the published tables with the first application of the same learner.

    An application without usable values, or that matches no other, names
    itself.  Only the four columns that tell learners apart are read from the
    records, in one pass over snapshots and history.
    """
    store = StoredFiles(read_tables(spark, folder))
    decisions, targets = accepted_by_both(store, period)
    place = lambda names, name: F.nullif(F.array_position(names, name).cast("int"), F.lit(0)) - 1
    loaded = F.array(*[place("published", name) for name in LEARNER_COLUMNS])
    aligned = F.array(*[F.get("src_idx", place("target", name)) for name in LEARNER_COLUMNS])
    files = decisions.where("outcome = 'loaded'").select("feed_id", "file_id", "header_no", loaded.alias("places"))
    files = files.unionByName(targets.select("feed_id", "file_id", "header_no", aligned.alias("places")))
    rows = data_rows(store.records, files.where("header_no is not null"))
    # A place of -1 or null has no cell.
    values = F.transform("places", lambda k: nullify_markers(F.get("fields", k)))
    rows = rows.select("feed_id", "file_id", "record_no", values.alias("values"))
    number_key, person_key = learner_keys(*[F.get("values", F.lit(k)) for k in range(len(LEARNER_COLUMNS))])
    return same_learners(keep_now(rows.select("feed_id", "file_id", "record_no", number_key.alias("number_key"), person_key.alias("person_key"))))
