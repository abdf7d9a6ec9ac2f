"""The drop streams: results, order of arrival, restarts and what they publish."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import scale_folder
from snapkeep.sources.tables import read_tables
from snapkeep.streaming import drops
from test_against_brute import normal, tables
from test_publish import read_dataset


def rows(df):
    return Counter(tuple(normal(v) for v in r) for r in df.collect())


def expected(scale, job=brute.ingest_new_drops):
    return Counter(tuple(normal(v) for v in r) for r in job(*tables(scale)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_new_drops_matches_brute_force(spark, scale):
    assert rows(drops.ingest_new_drops(spark, scale_folder(scale))) == expected(scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drift_alerts_stream_matches_brute_force(spark, scale):
    assert rows(drops.drift_alerts_stream(spark, scale_folder(scale))) == expected(scale, brute.drift_alerts_stream)


def published_snapshots(scale):
    """Path, header and rows of each feed's newest published drop."""
    t, files = tables(scale)
    feeds, contracts, newest = {f["feed_id"]: f for f in t["feeds"]}, brute._contracts(t), {}
    for feed, file_id, _, modified, _, _, published in brute.ingest_new_drops(t, files):
        if published and modified > newest.get(feed, (modified.min, None))[0]:
            newest[feed] = (modified, file_id)
    for feed, (_, file_id) in newest.items():
        info = files.get(file_id)
        judged = brute._renamed(info["header"], contracts[feeds[feed]["contract_id"]])
        cells = Counter(tuple(v or "" for v in brute._ingest_values(judged, f, "2025")) for _, f in info["rows"])
        yield brute._snapshot_path(feeds[feed], "2025"), judged["published"], cells


def check_storage(root, scale):
    snapshots = list(published_snapshots(scale))
    assert snapshots
    for path, header, cells in snapshots:
        found, got = read_dataset(os.path.join(root, path))
        assert found == header and Counter(map(tuple, got)) == cells


def test_rows_may_arrive_in_any_order_over_restarts(spark, scratch_dir):
    """Newest rows first, a few files at a time, with a new process for each half."""
    deployment = read_tables(spark, scale_folder("sf0.001"))
    listing = deployment.file_listing.orderBy(F.desc("listed_at")).collect()
    half = len(listing) // 2
    for part in (listing[:half], listing[half:]):
        frame = spark.createDataFrame(part, deployment.file_listing.schema)
        frame.repartition(2).write.mode("append").parquet(f"{scratch_dir}/listing")
        stream = drops.DropStream(deployment, f"{scratch_dir}/state", f"{scratch_dir}/storage")
        stream.run(f"{scratch_dir}/listing", files_per_batch=1)
    assert rows(stream.drops().drop("accepted")) == expected("sf0.001")
    assert rows(stream.alerts()) == expected("sf0.001", brute.drift_alerts_stream)
    judged = spark.read.parquet(f"{scratch_dir}/state/judged")
    assert judged.count() == judged.select("feed_id", "file_id").distinct().count()
    check_storage(f"{scratch_dir}/storage", "sf0.001")


def test_a_stop_before_the_commit_leaves_the_right_snapshots(spark, scratch_dir):
    class Stopping(drops.DropStream):
        def _write(self, name, epoch, rows):
            if name == "published":
                raise OSError("made up for the test")
            super()._write(name, epoch, rows)

    deployment = read_tables(spark, scale_folder("sf0.001"))
    deployment.file_listing.write.parquet(f"{scratch_dir}/listing")
    state = (deployment, f"{scratch_dir}/state", f"{scratch_dir}/storage")
    with pytest.raises(Exception, match="made up for the test"):
        Stopping(*state).run(f"{scratch_dir}/listing")
    stream = drops.DropStream(*state).run(f"{scratch_dir}/listing")
    assert rows(stream.drops().drop("accepted")) == expected("sf0.001")
    check_storage(f"{scratch_dir}/storage", "sf0.001")
