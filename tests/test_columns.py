"""Wide-table column operators and the CSV file source."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import scale_folder
from snapkeep.operators import columns as co
from snapkeep.sources.csv_files import folder_listing, read_export, write_export


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(text)
    return path


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_quoting_markers_short_rows(spark, scratch_dir):
    q = read_export(spark, write(scratch_dir, "q.csv", 'a,b\n1,"x ""q"", y"\n2,"l1\nl2"\n'))
    assert sorted(rows(q)) == [("1", 'x "q", y'), ("2", "l1\nl2")]
    m = read_export(spark, write(scratch_dir, "m.csv", 'a,b,c,d\nNA,"None",""," NA"\n'))
    assert rows(m) == [(None, None, None, " NA")]
    s = read_export(spark, write(scratch_dir, "s.csv", "a,b,c\n1,2\n"))
    assert rows(s) == [("1", "2", None)]
    b = read_export(spark, write(scratch_dir, "b.csv", "﻿a,b\n\n1,2\n\n"))
    assert b.columns == ["a", "b"] and rows(b) == [("1", "2")]


@pytest.mark.parametrize(
    "text", ["a,b\n1,2\n3,4,5\n", "a,a\n1,2\n", "a,,b\n1,2,3\n", ""]
)
def test_unloadable_files_raise(spark, scratch_dir, text):
    with pytest.raises(ValueError):
        read_export(spark, write(scratch_dir, "x.csv", text))


def test_missing_path_raises(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_export(spark, os.path.join(scratch_dir, "nope.csv"))


def test_header_only_file_has_no_rows(spark, scratch_dir):
    df = read_export(spark, write(scratch_dir, "h.csv", "a,b\n"))
    assert df.columns == ["a", "b"] and df.count() == 0


def test_swapped_files_union_by_name(spark, scratch_dir):
    one = read_export(spark, write(scratch_dir, "1.csv", "a,b\nA1,B1\n"))
    two = read_export(spark, write(scratch_dir, "2.csv", "b,a\nB2,A2\n"))
    u = co.union_exports([one, two])
    assert u.columns == ["a", "b"] and sorted(rows(u)) == [("A1", "B1"), ("A2", "B2")]
    with pytest.raises(ValueError):
        co.union_exports([])


def test_renames_are_simultaneous(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    assert co.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    assert co.rename_columns(df, {"a": "b", "b": "c"}).columns == ["b", "c"]
    with pytest.raises(ValueError):
        co.rename_columns(df, {"a": "b"})
    assert co.rename_columns(df, {"zz": "q"}).columns == ["a", "b"]


def test_period_stamp(spark):
    df = spark.createDataFrame([("2019", "x")], "enrollment_year string, a string")
    out = co.stamp_period(df, "2025")
    assert out.columns == ["enrollment_year", "a"] and rows(out) == [("2025", "x")]
    out = co.stamp_period(df.select("a"), "2025")
    assert out.columns == ["a", "enrollment_year"]


def test_select_add_drop_move(spark):
    df = spark.createDataFrame([("1", "2", "3")], "`b` string, `x.y` string, `2nd-col` string")
    assert co.select_columns(df, ["2nd-col", "b"]).columns == ["2nd-col", "b"]
    with pytest.raises(ValueError):
        co.select_columns(df, ["a"])
    added = co.add_missing_columns(df, ["a", "b", "c"])
    assert added.columns == ["b", "x.y", "2nd-col", "a", "c"] and rows(added)[0][3:] == ("", "")
    assert co.drop_extra_columns(df, ["b", "2nd-col"]).columns == ["b", "2nd-col"]
    assert co.move_column_last(df, "b").columns == ["x.y", "2nd-col", "b"]
    with pytest.raises(ValueError):
        co.move_column_last(df, "zz")
    conformed = co.conform(df, ["a", "2nd-col", "x.y"])
    assert conformed.columns == ["a", "2nd-col", "x.y"] and rows(conformed) == [("", "3", "2")]


def test_blank_nulls_turns_everything_into_text(spark):
    df = spark.createDataFrame([(None, 5, None)], "a string, n int, d double")
    assert rows(co.blank_nulls(df)) == [("", "5", "")]


def test_case_clash_is_rejected(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    with pytest.raises(ValueError):
        co.rename_columns(df, {"b": "A"})


def test_documents_round_trip_through_csv(spark, scratch_dir):
    docs = spark.read.parquet(os.path.join(scale_folder("sf0.001"), "documents.parquet")).select(
        F.col("doc_id").cast("string").alias("doc_id"), "text"
    )
    out = os.path.join(scratch_dir, "docs")
    write_export(docs, out)
    back = read_export(spark, out, markers=None)
    want = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = {r["doc_id"]: r["text"] for r in back.collect()}
    assert got.keys() == want.keys()
    differing = [k for k in want if (want[k] or None) != (got[k] or None) and want[k].replace("\r\n", "\n") != got[k]]
    assert not differing


def test_folder_listing(spark, scratch_dir):
    write(scratch_dir, "f 2023+x.csv", "a\n1\n")
    write(scratch_dir, "_hidden.lock", "")
    listed = rows(folder_listing(spark, scratch_dir).select("name", "size_bytes"))
    assert listed == [("f 2023+x.csv", 4)]


def test_read_history_groups_files_by_header(spark, scratch_dir):
    from snapkeep.sources.csv_files import read_history

    a = write(scratch_dir, "h_2019.csv", "a,b\nA1,B1\n")
    b = write(scratch_dir, "h_2020.csv", "b,a,c\nB2,A2,C2\n")
    c = write(scratch_dir, "h_2021.csv", "a,b\nA3,B3\n")
    df = read_history(spark, [a, b, c])
    got = sorted((r["a"], r["b"], r["c"], os.path.basename(r["_file"])) for r in df.collect())
    assert got == [("A1", "B1", None, "h_2019.csv"), ("A2", "B2", "C2", "h_2020.csv"), ("A3", "B3", None, "h_2021.csv")]
