"""Publishing snapshots and rewriting history in a storage folder."""

from __future__ import annotations

import csv
import glob
import os
from collections import Counter

import pytest

import brute
from conftest import scale_folder
from snapkeep.plans import publish as pub
from snapkeep.sources.storage import StoredFiles
from snapkeep.sources.tables import read_tables
from test_against_brute import tables


def read_dataset(path):
    """Parse every part of a written dataset with the standard csv module."""
    parts = sorted(p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0)
    assert parts, f"no parts in {path}"
    header, rows = None, []
    for p in parts:
        with open(p, newline="", encoding="utf-8") as fh:
            recs = list(csv.reader(fh))
        assert header is None or recs[0] == header, "every part starts with the same header"
        header = recs[0]
        rows += recs[1:]
    return header, rows


def test_publish_snapshots_writes_what_the_load_computes(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    store = StoredFiles(read_tables(spark, folder))
    with pytest.raises(pub.LoadRejected) as err:
        pub.publish_snapshots(store, scratch_dir)
    t, files = tables("sf0.001")
    judged = brute.ingest_judgement(t, files)
    assert set(err.value.rejected) == {k for k, j in judged.items() if j["outcome"] != "loaded"}
    feeds = {f["feed_id"]: f for f in t["feeds"]}
    for feed, j in judged.items():
        path = os.path.join(scratch_dir, f"{feeds[feed]['current_folder']}/{feeds[feed]['snapshot_base']}_2025.csv")
        if j["outcome"] != "loaded":
            assert not os.path.exists(path)
            continue
        header, rows = read_dataset(path)
        assert header == j["published"]
        want = Counter(
            tuple("" if v is None else v for v in brute._ingest_values(j, fields, "2025"))
            for _, fields in j["info"]["rows"]
        )
        assert Counter(tuple(r) for r in rows) == want


def test_republish_keeps_the_replaced_version(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    first = pub.publish_snapshots(store, scratch_dir, raise_on_reject=False)
    second = pub.publish_snapshots(store, scratch_dir, raise_on_reject=False)
    assert first == second
    kept = glob.glob(os.path.join(scratch_dir, "_replaced", "*"))
    assert len(kept) == 1
    assert not os.listdir(os.path.join(scratch_dir, "_staging"))


def test_rewrite_history_conforms_every_dataset(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    written = pub.rewrite_history(store, scratch_dir)
    t, files = tables("sf0.001")
    accepted = brute.align(t, files)
    expected = {r["path"]: (target, info) for target, sets in accepted.values() for _, r, info in sets}
    assert set(written) == set(expected)
    for path, (target, info) in expected.items():
        header, rows = read_dataset(os.path.join(scratch_dir, path))
        assert header == target
        assert len(rows) == (len(info["rows"]) if info else 0)


def test_failed_verification_changes_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a,b"), (1, "c,d")], "key int, record string")
    targets = spark.createDataFrame([(1, "store/x/file_2024.csv", "h1,h2", 3)], "key int, path string, header string, rows int")
    with pytest.raises(pub.VerificationFailed):
        pub.publish(spark, scratch_dir, rows, targets)
    assert not os.path.exists(os.path.join(scratch_dir, "store"))
    assert not os.listdir(os.path.join(scratch_dir, "_staging"))


def test_rejected_rename_changes_nothing(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    with pytest.raises(ValueError):
        # Renaming a column onto one every dataset already has collides.
        pub.rename_history(store, scratch_dir, {"App_Record_ID": "Portal_Learner_ID"})
    assert os.listdir(scratch_dir) == []


def test_every_part_of_a_large_dataset_starts_with_the_header(spark, scratch_dir):
    rows = spark.range(0, 50000, numPartitions=12).selectExpr("CAST(id % 3 AS INT) AS key", "CAST(id AS STRING) AS record")
    targets = spark.createDataFrame(
        [(k, f"store/z/d{k}_2025.csv", "n", n) for k, n in [(0, 16667), (1, 16667), (2, 16666)]],
        "key int, path string, header string, rows int",
    )
    pub.publish(spark, scratch_dir, rows, targets)
    for k in range(3):
        parts = [p for p in glob.glob(os.path.join(scratch_dir, f"store/z/d{k}_2025.csv", "part-*")) if os.path.getsize(p) > 0]
        assert len(parts) > 1
        header, data = read_dataset(os.path.join(scratch_dir, f"store/z/d{k}_2025.csv"))
        assert header == ["n"] and len(data) == (16667 if k < 2 else 16666)


def test_empty_dataset_gets_a_header_only_file(spark, scratch_dir):
    rows = spark.createDataFrame([], "key int, record string")
    targets = spark.createDataFrame([(7, "store/y/empty_2025.csv", "a,b", 0)], "key int, path string, header string, rows int")
    pub.publish(spark, scratch_dir, rows, targets)
    header, data = read_dataset(os.path.join(scratch_dir, "store/y/empty_2025.csv"))
    assert header == ["a", "b"] and data == []


def test_contract_order_snapshot_has_contract_columns(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    written = pub.publish_snapshots(store, scratch_dir, raise_on_reject=False, contract_order=True)
    t, files = tables("sf0.001")
    contracts = brute._contracts(t)
    feeds = {f["feed_id"]: f for f in t["feeds"]}
    want = Counter(r[:3] for r in brute.ingest_snapshot_contract_order(t, files))
    for feed, j in brute.ingest_judgement(t, files).items():
        if j["outcome"] != "loaded":
            continue
        f = feeds[feed]
        header, rows = read_dataset(os.path.join(scratch_dir, f"{f['current_folder']}/{f['snapshot_base']}_2025.csv"))
        assert header == [e["published_name"] for e in contracts[f["contract_id"]]]
        assert all(len(r) == len(header) for r in rows)
    assert sum(written.values()) == sum(1 for _ in {k[:3] for k in want})


def test_schema_documents(spark, scratch_dir):
    import json

    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    written = pub.write_schema_documents(store, scratch_dir)
    t, files = tables("sf0.001")
    want = {row[1]: json.loads(row[2]) for row in brute.describe_schema(t, files)}
    assert len(written) == len(want)
    for path in written:
        parts = [p for p in glob.glob(os.path.join(scratch_dir, path, "part-*")) if os.path.getsize(p) > 0]
        doc = json.loads(open(parts[0], encoding="utf-8").read())
        assert all(d["mode"] == "NULLABLE" and d["type"] == "STRING" for d in doc)
        assert doc in want.values()


def test_ingest_and_refresh_rebuilds_the_model(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    with pytest.raises(pub.LoadRejected):
        pub.ingest_and_refresh(store, scratch_dir)
    model = spark.read.parquet(os.path.join(scratch_dir, "models/snapshot_columns/period=2025"))
    t, files = tables("sf0.001")
    want = Counter(brute.ingest_and_refresh_models(t, files))
    assert Counter(tuple(r) for r in model.collect()) == want


def test_move_to_archive_moves_without_overwriting(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "sftp/x"))
    for name in ("Export 1.csv", "_transfer.lock"):
        with open(os.path.join(scratch_dir, "sftp/x", name), "w") as fh:
            fh.write("a\n")
    moves = [("sftp/x/Export 1.csv", "sftp/x/archive/Export 1.csv"), ("sftp/x/_transfer.lock", "sftp/x/archive/_transfer.lock")]
    assert pub.move_to_archive(spark, scratch_dir, moves) == 2
    assert sorted(os.listdir(os.path.join(scratch_dir, "sftp/x/archive"))) == ["Export 1.csv", "_transfer.lock"]
    with open(os.path.join(scratch_dir, "sftp/x", "Export 1.csv"), "w") as fh:
        fh.write("b\n")
    with pytest.raises(FileExistsError):
        pub.move_to_archive(spark, scratch_dir, moves[:1])


def test_recommended_settings():
    from snapkeep.session import recommended_conf, shuffle_partitions

    assert shuffle_partitions(0, 8) == 16
    assert shuffle_partitions(100 * 1024**4, 8) == 409600
    assert recommended_conf()["spark.sql.session.timeZone"] == "UTC"


@pytest.mark.parametrize("failing", range(4))
def test_failed_move_restores_every_dataset(failing):
    class Store:
        """Paths with their content; one move fails."""

        def __init__(self):
            self.files, self.calls = {"a": "old a", "b": "old b", "new/a": "new a", "new/b": "new b"}, 0

        def move(self, source, target):
            self.calls += 1
            if self.calls == failing + 1:
                raise OSError("storage is not reachable")
            self.files[target] = self.files.pop(source)

        def write_text(self, path, text):
            self.files[path] = text

        def remove_own(self, path):
            del self.files[path]

    store = Store()
    before = dict(store.files)
    with pytest.raises(OSError):
        pub.move_all(store, [("a", "aside/a"), ("new/a", "a"), ("b", "aside/b"), ("new/b", "b")], "journal")
    assert store.files == before


def test_later_runs_build_on_earlier_ones(spark, scratch_dir):
    """A rename and an align in two calls keep the values of the renamed column."""
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    t, files = tables("sf0.001")
    old, new = "Guardian1_Mobile", "Guardian1_Cell"
    pub.rename_history(store, scratch_dir, {old: new})
    written = pub.rewrite_history(store, scratch_dir)
    renamed = 0
    for target, sets in brute.align(t, files, {old: new}).values():
        for _, r, info in sets:
            header, rows = read_dataset(os.path.join(scratch_dir, r["path"]))
            assert header == target and written[r["path"]] == len(rows)
            before = files.get(r["file_id"])
            if before and old in before["header"]:
                at = before["header"].index(old)
                want = Counter(brute.nullify(f[at]) or "" for _, f in before["rows"])
                assert Counter(row[header.index(new)] for row in rows) == want
                renamed += any(want)
    assert renamed
    # Aligning once more changes nothing.
    again = pub.rewrite_history(store, scratch_dir)
    assert again == written and read_dataset(os.path.join(scratch_dir, r["path"])) == (header, rows)


def test_align_follows_the_snapshot_that_was_published(spark, scratch_dir):
    store = StoredFiles(read_tables(spark, scale_folder("sf0.001")))
    pub.publish_snapshots(store, scratch_dir, raise_on_reject=False)
    t, files = tables("sf0.001")
    published = {feed: j["published"] for feed, j in brute.ingest_judgement(t, files).items() if j["outcome"] == "loaded"}
    written = pub.rewrite_history(store, scratch_dir)
    checked = 0
    for feed, sets in brute.history_datasets(t, files).items():
        for _, r, _ in sets:
            if feed in published and r["path"] in written:
                assert read_dataset(os.path.join(scratch_dir, r["path"]))[0] == published[feed]
                checked += 1
    assert checked


def test_rows_with_one_empty_cell_stay(spark, scratch_dir):
    from snapkeep.functions.csv_text import format_line
    from pyspark.sql import functions as F

    cells = spark.createDataFrame([(1, ["x"]), (1, [""]), (1, [None]), (1, ["x"])], "key long, values array<string>")
    targets = spark.createDataFrame([(1, "store/one_2024.csv", "name", 4)], "key long, path string, header string, rows long")
    pub.publish(spark, scratch_dir, cells.select("key", format_line(F.col("values")).alias("record")), targets)
    header, rows = read_dataset(os.path.join(scratch_dir, "store/one_2024.csv"))
    assert header == ["name"] and sorted(rows) == [[""], [""], ["x"], ["x"]]


@pytest.mark.parametrize("done", range(5))
def test_a_killed_run_is_finished_by_the_next(spark, scratch_dir, done):
    """The process dies after each of the moves; the next run finds old data aside and new data in place."""

    class Killed(BaseException):
        pass

    class Dying(pub.Storage):
        def move(self, source, target):
            if not source.endswith(".part"):
                if self.left == 0:
                    raise Killed
                self.left -= 1
            super().move(source, target)

    for name in ("a", "b", "new/a", "new/b"):
        os.makedirs(os.path.join(scratch_dir, name))
        with open(os.path.join(scratch_dir, name, "part-0"), "w") as fh:
            fh.write("old" if len(name) == 1 else "new")
    store = Dying(spark, scratch_dir)
    store.left = done
    moves = [("a", "aside/a"), ("new/a", "a"), ("b", "aside/b"), ("new/b", "b")]
    try:
        pub.move_all(store, [(store.full(s), store.full(d)) for s, d in moves], store.full(f"{pub.JOURNAL}/run"))
    except Killed:
        assert done < 4
    pub.finish_moves(pub.Storage(spark, scratch_dir))
    for name, text in (("a", "new"), ("b", "new"), ("aside/a", "old"), ("aside/b", "old")):
        assert open(os.path.join(scratch_dir, name, "part-0")).read() == text
    assert not [n for n in os.listdir(os.path.join(scratch_dir, pub.JOURNAL)) if not n.startswith(".")]
