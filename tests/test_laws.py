"""Laws the jobs keep: idempotent align, invertible renames, no drift after align, lossless CSV round trip."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from conftest import scale_folder
from snapkeep.functions.csv_text import format_record
from snapkeep.operators.renames import map_literal
from snapkeep.plans import history as hp
from snapkeep.plans import history_jobs as hj
from snapkeep.plans import ingest as ip
from snapkeep.plans import ingest_jobs as ij
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import TABLE_NAMES, read_tables


def aligned_tables(spark, source: str, dest: str) -> None:
    """Copy a deployment, replacing each history file's records by its aligned rows."""
    store = StoredFiles(read_tables(spark, source))
    targets = hp.align_targets(store, hp.dataset_headers(store), "2025")
    rows = hp.aligned_rows(store, targets).select(
        "file_id", "record_no", format_record(F.col("values")).alias("record")
    )
    headers = targets.select("file_id", F.col("header_no").alias("record_no"), format_record(F.col("target")).alias("record"))
    rewritten = targets.select("file_id")
    records = read_tables(spark, source).export_records
    kept = records.join(rewritten, "file_id", "left_anti")
    new_records = kept.unionByName(rows).unionByName(headers.where(F.col("record_no").isNotNull()))
    for name in TABLE_NAMES:
        df = new_records if name == "export_records" else spark.read.parquet(f"{source}/{name}.parquet")
        df.write.parquet(os.path.join(dest, f"{name}.parquet"))


def cells(df):
    return Counter(tuple(r) for r in df.collect())


def test_align_is_idempotent(spark, scratch_dir):
    source = scale_folder("sf0.001")
    aligned_tables(spark, source, scratch_dir)
    assert cells(hj.align_history(spark, scratch_dir)) == cells(hj.align_history(spark, source))


def test_no_drift_after_align(spark, scratch_dir):
    source = scale_folder("sf0.001")
    aligned_tables(spark, source, scratch_dir)
    drift = hj.history_drift_report(spark, scratch_dir)
    accepted = {r["feed_id"] for r in hj.history_rewrite_audit(spark, source).select("feed_id").distinct().collect()}
    assert drift.where(F.col("feed_id").isin(list(accepted))).count() == 0


def test_rename_then_inverse_restores_headers(spark):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    datasets = hp.dataset_headers(store).where(F.col("header").isNotNull())
    # A swap plus a rename to a name no dataset uses: accepted for every dataset.
    swap = {"Home_Street_1": "Home_Street_2", "Home_Street_2": "Home_Street_1", "Learner_Sex": "learner_sex_as_typed"}
    inverse = {v: k for k, v in swap.items()}
    there = hp.with_renamed_headers(datasets, map_literal(swap))
    assert there.where(hp.rename_rejected(there)).count() == 0
    back = hp.with_renamed_headers(there, map_literal(inverse))
    original = {r["file_id"]: r["header"] for r in datasets.collect()}
    restored = {r["file_id"]: r["header"] for r in back.collect()}
    changed = {r["file_id"]: r["header"] for r in there.collect()}
    assert restored == original
    assert any(changed[k] != original[k] for k in original)


def test_snapshot_round_trip_changes_nothing(spark):
    for scale in ("sf0.001", "odd"):
        assert ij.snapshot_round_trip(spark, scale_folder(scale)).count() == 0


def test_round_trip_keeps_awkward_text(spark):
    # Made-up cells for the test: commas, quotes, line breaks, edge spaces, zeros, a marker-like ' NA'.
    published = ["id", "note, with comma", 'quote"d', "enrollment_year"]
    values = [
        ["00501", 'say "hi", then go', "line one\nline two", "2025"],
        [" NA", "  leading and trailing  ", None, "2025"],
        ["x" * 5000, "\r\n", '""', "2025"],
    ]
    rows = spark.createDataFrame(
        [(1, i, published, v) for i, v in enumerate(values)],
        "feed_id bigint, record_no bigint, published array<string>, values array<string>",
    )
    assert ip.round_trip_differences(rows).count() == 0


def test_round_trip_reports_a_cell_that_reads_back_as_null(spark):
    rows = spark.createDataFrame(
        [(1, 0, ["id", "flag"], ["7", "NA"])],
        "feed_id bigint, record_no bigint, published array<string>, values array<string>",
    )
    got = [tuple(r) for r in ip.round_trip_differences(rows).collect()]
    assert got == [(1, 0, 1, "NA", None)]
