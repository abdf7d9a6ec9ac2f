"""CSV files and folders read and written directly with Spark's CSV source.

For exports that sit in a folder as files (rather than in the records
table).  The options are the ones that keep the text exact: every column is
a string (no inference), doubled quotes are the escape, quoted fields may
span lines, nothing is trimmed, and an empty field is ``''`` until markers
are nulled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.markers import DEFAULT_MARKERS
from snapkeep.functions.names import quote_name
from snapkeep.operators.columns import nullify_markers

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

SPARE_COLUMN = "_snapkeep_spare"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "lineSep": "\n",
}


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def read_export(spark: SparkSession, path: str | Sequence[str], markers: Sequence[str] | None = DEFAULT_MARKERS) -> DataFrame:
    """Read one CSV export (a file or a folder of parts) with every column as text.

    A missing path, a file without columns, a blank or repeated header name,
    or a row with more fields than the header is an error; short rows are
    padded with nulls.  Long rows are found by reading one spare column and
    checking that it stays empty.  Cells equal to a marker become null
    unless ``markers`` is None.
    """
    for p in [path] if isinstance(path, str) else path:
        if not _exists(spark, p):
            raise FileNotFoundError(p)
    opts = dict(READ_OPTIONS, header="false")
    first = spark.read.options(**opts).csv(path).first()
    if first is None:
        raise ValueError(f"{path} has no columns")
    names = ["" if v is None else v for v in first]
    if names and names[0].startswith("\ufeff"):
        names[0] = names[0][1:]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"{path} has a blank or repeated header name: {names}")
    schema = ", ".join(f"{quote_name(n)} string" for n in [*names, SPARE_COLUMN])
    df = spark.read.options(**READ_OPTIONS).option("enforceSchema", "true").schema(schema).csv(path)
    if df.where(F.col(SPARE_COLUMN).isNotNull()).limit(1).count():
        raise ValueError(f"{path} has a row with more fields than its header")
    df = df.drop(SPARE_COLUMN)
    return nullify_markers(df, markers) if markers is not None else df


def write_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV parts that :func:`read_export` reads back unchanged."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def folder_listing(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """A manifest of the files under ``root``: ``path, folder, name, size_bytes, modified_at``.

    File contents are never read (only the listing columns are selected).
    Names starting with ``_`` or ``.`` are hidden by Spark's file listing.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(root).select("path", "length", "modificationTime")
    return files.select(
        F.col("path"),
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def file_headers_of(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """The first line (header text) of each CSV file, in one scan.

    Lines are read as text with their file; within a file's task lines keep
    file order, so the smallest generated row id per file is its first line.
    Only one line per file reaches the driver.
    """
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"), "value"
    )
    first = lines.groupBy("file").agg(F.min_by("value", "row").alias("header"))
    return {r["file"]: (r["header"] or "").lstrip("\ufeff").rstrip("\r") for r in first.collect()}


def read_history(spark: SparkSession, paths: Sequence[str], markers: Sequence[str] | None = DEFAULT_MARKERS) -> DataFrame:
    """Read many CSV files, each under its own header, as one table by column name.

    Files are grouped by exact header text, each group is read with one
    scan, and the groups are combined by name (gaps null).  ``_file`` holds
    each row's source file.
    """
    from snapkeep.operators.columns import union_exports

    headers = file_headers_of(spark, paths)
    groups: dict[str, list[str]] = {}
    for file, header in headers.items():
        groups.setdefault(header, []).append(file)
    parts = []
    for files in groups.values():
        df = read_export(spark, files[0] if len(files) == 1 else files, markers)
        parts.append(df.withColumn("_file", F.col("_metadata.file_path")))
    return union_exports(parts)
