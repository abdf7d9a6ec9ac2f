"""What runs have written to a storage root: the layout of every dataset there.

A run changes the header of a dataset, which stored column fills each of its
columns, and how retyped columns are repaired, never the order of rows.  Each
run records these, so the next one builds on it without parsing the written
files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS = "_layouts"
SCHEMA = "path string, header array<string>, columns array<int>, conformed boolean, repairs array<int>, written_at bigint"


def read_layouts(spark: SparkSession, root: str) -> DataFrame | None:
    """The last layout of each path under ``root``; None before the first run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{LAYOUTS}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    rows = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(folder.toString())
    last = F.max_by(F.struct("header", "columns", "conformed", "repairs"), F.col("written_at"))
    return rows.groupBy("path").agg(last.alias("layout")).select("path", "layout.*")


def with_layouts(datasets: DataFrame, layouts: DataFrame | None) -> DataFrame:
    """Datasets with their present header, ``columns`` (the stored column behind each name, or -1),
    ``conformed`` (rows are as long as the header) and ``repairs`` (see :func:`repaired`)."""
    own = F.transform("header", lambda _, i: i)
    if layouts is None:
        return datasets.select("*", own.alias("columns"), F.lit(False).alias("conformed"), F.lit(None).cast("array<int>").alias("repairs"))
    written = layouts.select("path", F.struct("header", "columns", "conformed", "repairs").alias("written"))
    found = datasets.join(written, "path", "left").withColumn("columns", F.coalesce("written.columns", own))
    if "long_row" in datasets.columns:
        # A conformed dataset has rows as long as its header.
        found = found.withColumn("long_row", F.col("long_row") & ~F.coalesce("written.conformed", F.lit(False)))
    found = found.withColumn("header", F.coalesce("written.header", "header"))
    return found.select("*", F.coalesce("written.conformed", F.lit(False)).alias("conformed"), "written.repairs").drop("written")


def repaired(value: Column, repair: Column) -> Column:
    """A retyped cell of digits as it was: without a final '.0', and with leading zeros up to ``repair`` digits.

    A null ``repair`` leaves the cell alone, 0 asks for no leading zeros.
    """
    digits = F.regexp_replace(value, r"\.0\z", "")
    return F.when(repair.isNull(), value).otherwise(F.lpad(digits, F.greatest(repair, F.length(digits)), F.lit("0")))
