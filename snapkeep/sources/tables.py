"""The stored inputs of a deployment, as DataFrames.

A deployment keeps six tables side by side in one folder, one parquet
dataset each:

* ``feeds`` - one row per vendor feed: landing folder, report name, snapshot
  folders, contract and retention settings.
* ``file_listing`` - every listing pass over the landing server and the
  object store, one row per file seen per pass.
* ``export_records`` - the bytes of every stored file, one CSV record per row
  in ``record_no`` order.
* ``column_contract`` - per contract, the ordered source and published names.
* ``rename_requests`` - rename pairs, one request per command line.
* ``job_runs`` - requested runs, for replaying what a run would have done.

Reading is lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapkeep.sources.shared import release_kept

# Column layout of each table; reading with it skips footer-based inference.
SCHEMAS = {
    "feeds": (
        "feed_id bigint, feed_code string, landing_folder string, report_name string, "
        "current_folder string, history_folder string, snapshot_base string, contract_id int, "
        "archive_max_days int, reject_empty boolean"
    ),
    "file_listing": (
        "file_id bigint, listed_at timestamp, area string, path string, size_bytes bigint, modified_at timestamp"
    ),
    "export_records": "file_id bigint, record_no bigint, record string",
    "column_contract": (
        "entry_id int, contract_id int, position int, source_name string, published_name string"
    ),
    "rename_requests": "request_id bigint, pair_no int, old_name string, new_name string",
    "job_runs": (
        "run_id bigint, requested_at timestamp, feed_id bigint, mode string, school_year string, "
        "rename_request_id bigint"
    ),
}
TABLE_NAMES = tuple(SCHEMAS)


class Tables:
    """Inputs of one deployment, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def feeds(self) -> DataFrame:
        return self._read("feeds")

    @cached_property
    def file_listing(self) -> DataFrame:
        return self._read("file_listing")

    @cached_property
    def export_records(self) -> DataFrame:
        return self._read("export_records")

    @cached_property
    def column_contract(self) -> DataFrame:
        return self._read("column_contract")

    @cached_property
    def rename_requests(self) -> DataFrame:
        return self._read("rename_requests")

    @cached_property
    def job_runs(self) -> DataFrame:
        return self._read("job_runs")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, ``<folder>/<name>.parquet``, with its known layout."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """The six tables of a deployment in ``folder``, read lazily, for a new job."""
    release_kept(spark)
    return Tables(spark, folder)
