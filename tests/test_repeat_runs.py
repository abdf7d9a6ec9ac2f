"""Jobs that run again in one session see what changed, and run parameters of other requests do not matter."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import scale_folder
from snapkeep.plans import history_jobs, storage_reports
from snapkeep.sources.tables import TABLE_NAMES


def copy_tables(spark, source: str, dest: str) -> None:
    for name in TABLE_NAMES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(os.path.join(dest, f"{name}.parquet"))


def test_a_file_that_arrives_between_runs_is_seen(spark, scratch_dir):
    copy_tables(spark, scale_folder("sf0.001"), scratch_dir)
    before = {r.file_id for r in storage_reports.file_manifest(spark, scratch_dir).collect()}
    newest = {r.feed_id: r for r in storage_reports.latest_file(spark, scratch_dir).collect()}
    # Made up for this test: a later export of one feed, written without Spark.
    folder = os.path.join(scratch_dir, "file_listing.parquet")
    listing = pq.read_table(folder)
    rows = listing.to_pylist()
    old = next(r for r in rows if r["file_id"] in {n.file_id for n in newest.values()})
    late = timedelta(days=400)
    new = dict(old, file_id=max(before) + 1, modified_at=old["modified_at"] + late, listed_at=max(r["listed_at"] for r in rows) + late)
    new["path"] = old["path"].removesuffix(".csv") + "x.csv"
    pq.write_table(pa.Table.from_pylist([new], schema=listing.schema), os.path.join(folder, "late.parquet"), coerce_timestamps="us")
    after = {r.file_id for r in storage_reports.file_manifest(spark, scratch_dir).collect()}
    assert after == before | {new["file_id"]}
    assert new["file_id"] in {r.file_id for r in storage_reports.latest_file(spark, scratch_dir).collect()}


def test_pairs_of_other_requests_do_not_hinder_a_rename(spark, scratch_dir):
    source = scale_folder("sf0.001")
    copy_tables(spark, source, scratch_dir)
    requests = spark.read.parquet(f"{source}/rename_requests.parquet")
    # Made up for this test: one more request with very many pairs.
    made = {"request_id": F.lit(1000), "pair_no": F.col("id"), "old_name": F.concat(F.lit("a"), "id"), "new_name": F.concat(F.lit("b"), "id")}
    more = spark.range(150_000).select(
        *[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in requests.schema]
    )
    more.write.mode("append").parquet(os.path.join(scratch_dir, "rename_requests.parquet"))
    expected = history_jobs.rename_then_align_history(spark, source).count()
    assert expected > 0
    assert history_jobs.rename_then_align_history(spark, scratch_dir).count() == expected
