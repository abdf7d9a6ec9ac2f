"""CSV record parsing and rendering, on literal cases and generated text."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapkeep.functions.csv_text import count_fields, format_record, split_record, strip_bom, strip_line_end
from snapkeep.functions.markers import DEFAULT_MARKERS, nullify_markers


def parse_all(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    out = df.select("i", split_record(strip_line_end(F.col("s"))).alias("f"), count_fields(strip_line_end(F.col("s"))).alias("n"))
    return {r["i"]: (r["f"], r["n"]) for r in out.collect()}


CASES = [
    ("a,b", ["a", "b"]),
    (',a', ["", "a"]),
    ('a,', ["a", ""]),
    ('"x ""q"", y",2', ['x "q", y', "2"]),
    ('"l1\nl2",3', ["l1\nl2", "3"]),
    ('"ab"c"d",x', ['abc"d"', "x"]),
    ('a"b,c', ['a"b', "c"]),
    ('a,b\r', ["a", "b"]),
    ('"with\r\ncrlf",z\r', ["with\r\ncrlf", "z"]),
    (' NA, None ', [" NA", " None "]),
    ('""', [""]),
    ('"",""', ["", ""]),
    ('00501,1.50,true', ["00501", "1.50", "true"]),
    ('"abc,def', ["abc,def"]),
    ('a,"b""c', ["a", 'b"c']),
    ('"', [""]),
]


def test_literal_cases(spark):
    got = parse_all(spark, [c for c, _ in CASES])
    for i, (text, want) in enumerate(CASES):
        assert got[i][0] == want, text
        assert got[i][1] == len(want), text


def test_long_field_does_not_overflow(spark):
    # A quoted field of 200 KB with many doubled quotes and line breaks.
    big = '"' + ('x""y,\n' * 40000) + '"'
    got = parse_all(spark, [big + ",tail"])
    assert got[0][0] == [('x"y,\n' * 40000), "tail"]


def test_bom_is_removed_from_headers(spark):
    df = spark.createDataFrame([("﻿a,b",)], "s string")
    assert df.select(split_record(strip_bom(F.col("s")))).first()[0] == ["a", "b"]


def test_markers_exact_match(spark):
    vals = ["NA", "None", "", " NA", "na", "N/A ", "nan", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(nullify_markers(F.col("v"))).collect()]
    assert got == [None, None, None, " NA", "na", "N/A ", None, "x"]
    assert len(DEFAULT_MARKERS) == 19


cell = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\néz0')), max_size=12))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(cell, min_size=1, max_size=6), min_size=1, max_size=8))
def test_render_then_parse_round_trips(spark, rows):
    width = max(len(r) for r in rows)
    rows = [r + [None] * (width - len(r)) for r in rows]
    schema = ", ".join(f"c{i} string" for i in range(width))
    df = spark.createDataFrame(rows, schema)
    arr = F.array(*[F.col(f"c{i}") for i in range(width)])
    rec = df.select(format_record(arr).alias("r"), arr.alias("a"))
    back = rec.select("a", split_record(F.col("r")).alias("b"), "r").collect()
    for r in back:
        want = ["" if v is None else v for v in r["a"]]
        assert r["b"] == want
        # The standard csv module reads the same fields.
        assert next(csv.reader(io.StringIO(r["r"], newline=""))) == want if r["r"] else want == [""]
