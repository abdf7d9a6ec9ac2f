"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from conftest import scale_folder
from snapkeep.plans import history_jobs as hj
from snapkeep.plans import ingest_jobs as ij
from snapkeep.plans import storage_reports as sr
from snapkeep.plans.oracle_sql import SQL_FILES, read_sql

TABLES = ("feeds", "file_listing", "export_records", "column_contract", "rename_requests", "job_runs")


def normal(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def duck_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(normal(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(SQL_FILES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_job_matches_sql(spark, name, scale):
    folder = scale_folder(scale)
    df = getattr(sr, name, None) or getattr(hj, name, None) or getattr(ij, name)
    df = df(spark, folder)
    got = Counter(tuple(normal(v) for v in r) for r in df.collect())
    want = duck_rows(read_sql(SQL_FILES[name]), folder)
    assert got == want, f"{name}: extra {list((got - want))[:2]}, lacking {list((want - got))[:2]}"
