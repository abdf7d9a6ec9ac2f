"""Replayed runs against running each one in turn on the text that earlier runs left."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

import brute
from conftest import scale_folder
from snapkeep.plans import publish, replay
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables
from test_against_brute import tables
from test_publish import read_dataset


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_running_each_run(spark, scale):
    cells, outcomes = brute.replay_all_runs(*tables(scale))
    assert Counter(map(tuple, replay.replay_all_runs(spark, scale_folder(scale)).collect())) == Counter(cells)
    assert Counter(map(tuple, replay.run_outcomes(spark, scale_folder(scale)).collect())) == Counter(outcomes)


@pytest.fixture()
def busy_folder(spark, scratch_dir):
    """The small tables with runs made up for the test: renames, loads and aligns that build on each other."""
    deployment = read_tables(spark, scale_folder("sf0.001"))
    feeds = sorted(r.feed_id for r in deployment.feeds.collect())
    modes = [("rename", "2025", 9), ("align", "2025", None), ("rename", "", 3), ("ingest", "2030", None), ("align", "2030", None)]
    modes += [("rename", "2025", 99), ("rename", "2025", 5), ("align", "2025", None), ("describe", "2025", None)]
    start = dt.datetime(2025, 7, 15, tzinfo=dt.timezone.utc)
    runs = [
        (1000 * feed + k, start + dt.timedelta(hours=k // 2), feed, mode, year, request)
        for feed in feeds for k, (mode, year, request) in enumerate(modes)
    ]
    runs = spark.createDataFrame(runs[::-1], deployment.job_runs.schema)
    for name in os.listdir(scale_folder("sf0.001")):
        if name != "job_runs.parquet":
            os.symlink(os.path.join(scale_folder("sf0.001"), name), os.path.join(scratch_dir, name))
    runs.write.parquet(os.path.join(scratch_dir, "job_runs.parquet"))
    return scratch_dir


def test_runs_build_on_earlier_runs(spark, busy_folder):
    t = brute.load(busy_folder)
    files = brute.Files(t["export_records"])
    cells, outcomes = brute.replay_all_runs(t, files)
    assert {"aligned", "renamed", "collision", "no_request", "unchanged"} <= {o[-1] for o in outcomes}
    assert Counter(map(tuple, replay.run_outcomes(spark, busy_folder).collect())) == Counter(outcomes)
    assert Counter(map(tuple, replay.replay_all_runs(spark, busy_folder).collect())) == Counter(cells)
    root = os.path.join(busy_folder, "storage")
    written = publish.replay_runs(StoredFiles(read_tables(spark, busy_folder)), root)
    paths = {r["file_id"]: r["path"] for r in brute.manifest_rows(t["file_listing"]).values()}
    stored = Counter((paths[file_id], name, value or "") for _, file_id, _, _, name, value in cells)
    found = Counter()
    for path in written:
        header, rows = read_dataset(os.path.join(root, path))
        found += Counter((path, name, brute.nullify(v) or "") for row in rows for name, v in zip(header, row + [""] * len(header)))
    assert found == stored


def test_repairing_twice_changes_nothing(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    changed = {r[1] for r in brute.repair_retyped_history(*tables("sf0.001"))}
    assert len(publish.repair_history(store, scratch_dir)) == len(changed) > 0
    assert publish.repair_history(store, scratch_dir) == {}
    # A later align keeps the repaired cells.
    for path in publish.rewrite_history(store, scratch_dir):
        header, rows = read_dataset(os.path.join(scratch_dir, path))
        assert not any(v.endswith(".0") for row in rows for n, v in zip(header, row) if n == "App_Record_ID")
