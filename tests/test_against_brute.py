"""Every job's Spark plan against its plain-Python version.

Runs on the small scale, on the copy with nulls, repeated rows and repeated
keys, and on the next scale up for the jobs that read every record.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from functools import lru_cache

import pytest

import brute
from conftest import scale_folder
from snapkeep.plans import history_jobs as hj
from snapkeep.plans import ingest_jobs as ij
from snapkeep.plans import learners, repairs, versions
from snapkeep.plans import storage_reports as sr

NEEDS_FILES = {
    "load_audit", "empty_exports", "header_catalog", "header_defects", "scan_export", "marker_census",
    "ragged_records", "ingest_snapshot", "ingest_snapshot_contract_order", "ingest_rejections",
    "missing_columns", "unexpected_columns", "snapshot_csv_records", "union_exports", "align_history",
    "history_rewrite_audit", "rename_history", "rename_then_align_history", "rename_request_check",
    "history_drift_report", "header_layouts", "column_lineage", "period_consistency", "describe_schema",
    "schema_change_report", "published_applications", "repeated_rows", "ingest_and_refresh_models", "feed_status",
    "application_versions", "enrollment_tracker", "repair_retyped_history", "snapshot_history_counts",
    "find_renamed_columns", "match_learners",
}

JOBS = {
    "file_manifest": sr.file_manifest,
    "match_files": sr.match_files,
    "latest_file": sr.latest_file,
    "expired_files": sr.expired_files,
    "purge_expired_archive": sr.purge_expired_archive,
    "archive_previous_drops": sr.archive_previous_drops,
    "ready_folders": sr.ready_folders,
    "unsettled_files": sr.unsettled_files,
    "storage_inventory": sr.storage_inventory,
    "stale_snapshots": sr.stale_snapshots,
    "replay_ingest_runs": sr.replay_ingest_runs,
    "load_audit": sr.load_audit,
    "empty_exports": sr.empty_exports,
    "header_catalog": sr.header_catalog,
    "header_defects": sr.header_defects,
    "scan_export": sr.scan_export,
    "marker_census": sr.marker_census,
    "ragged_records": sr.ragged_records,
    "ingest_snapshot": ij.ingest_snapshot,
    "ingest_snapshot_contract_order": ij.ingest_snapshot_contract_order,
    "ingest_rejections": ij.ingest_rejections,
    "missing_columns": ij.missing_columns,
    "unexpected_columns": ij.unexpected_columns,
    "snapshot_csv_records": ij.snapshot_csv_records,
    "union_exports": ij.union_exports,
    "align_history": hj.align_history,
    "history_rewrite_audit": hj.history_rewrite_audit,
    "rename_history": hj.rename_history,
    "rename_then_align_history": hj.rename_then_align_history,
    "rename_request_check": hj.rename_request_check,
    "cumulative_rename_map": hj.cumulative_rename_map,
    "history_drift_report": hj.history_drift_report,
    "header_layouts": hj.header_layouts,
    "column_lineage": hj.column_lineage,
    "period_consistency": hj.period_consistency,
    "describe_schema": hj.describe_schema,
    "schema_change_report": hj.schema_change_report,
    "published_applications": hj.published_applications,
    "repeated_rows": sr.repeated_rows,
    "ingest_and_refresh_models": ij.ingest_and_refresh_models,
    "feed_status": ij.feed_status,
    "application_versions": versions.application_versions,
    "enrollment_tracker": versions.enrollment_tracker,
    "repair_retyped_history": repairs.repair_retyped_history,
    "snapshot_history_counts": hj.snapshot_history_counts,
    "find_renamed_columns": hj.find_renamed_columns,
    "match_learners": learners.match_learners,
}

HEAVY = [
    "scan_export", "ingest_snapshot", "ingest_snapshot_contract_order", "snapshot_csv_records",
    "union_exports", "align_history", "rename_then_align_history", "published_applications",
    "marker_census", "ragged_records", "history_rewrite_audit",
]


@lru_cache(maxsize=4)
def tables(scale: str):
    t = brute.load(scale_folder(scale))
    return t, brute.Files(t["export_records"])


def normal(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    return v


def spark_rows(df, name):
    rows = [tuple(normal(v) for v in r) for r in df.collect()]
    if name == "describe_schema":
        rows = [(a, b, json.dumps(json.loads(c), sort_keys=True)) for a, b, c in rows]
    return Counter(rows)


def brute_rows(name, scale):
    t, files = tables(scale)
    fn = getattr(brute, name)
    rows = fn(t, files) if name in NEEDS_FILES else fn(t)
    rows = [tuple(normal(v) for v in r) for r in rows]
    if name == "describe_schema":
        rows = [(a, b, json.dumps(json.loads(c), sort_keys=True)) for a, b, c in rows]
    return Counter(rows)


def check(spark, name, scale):
    got = spark_rows(JOBS[name](spark, scale_folder(scale)), name)
    want = brute_rows(name, scale)
    extra = got - want
    lacking = want - got
    assert not extra and not lacking, (
        f"{name}@{scale}: {sum(extra.values())} unexpected rows, e.g. {list(extra)[:2]}; "
        f"{sum(lacking.values())} missing rows, e.g. {list(lacking)[:2]}"
    )


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_brute_force(spark, name, scale):
    check(spark, name, scale)


@pytest.mark.parametrize("name", HEAVY)
def test_matches_brute_force_sf001(spark, name):
    check(spark, name, "sf0.01")
