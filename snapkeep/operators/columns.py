"""Column operators on wide tables (one column per CSV column, all text).

These serve exports read straight from CSV files with
:func:`snapkeep.sources.csv_files.read_export`.  Every operator is one
``select`` (a single projection, fused by Catalyst), names are compared
exactly as Python strings and every name reaching Spark is backtick-quoted,
so names with dots, hyphens, spaces or a leading digit are safe.  Because
Spark's resolver ignores case by default, tables whose names differ only in
case are rejected unless ``spark.sql.caseSensitive`` is on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.markers import DEFAULT_MARKERS, blank_nulls as blank_cell, nullify_markers as null_cell
from snapkeep.functions.names import col


def _check_case(df: DataFrame, names: Iterable[str]) -> None:
    if df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true":
        return
    seen: dict[str, str] = {}
    for n in names:
        other = seen.setdefault(n.lower(), n)
        if other != n:
            raise ValueError(f"columns {other!r} and {n!r} differ only in case; enable spark.sql.caseSensitive")


def _by_position(df: DataFrame) -> list:
    """Backtick-quoted references to every column, in order."""
    return [col(n) for n in df.columns]


def stamp_period(df: DataFrame, period: str, column: str = "enrollment_year") -> DataFrame:
    """Set the period column to a constant: overwritten where it stands, else appended last."""
    if column in df.columns:
        cols = [F.lit(period).alias(column) if n == column else c.alias(n) for n, c in zip(df.columns, _by_position(df))]
        return df.select(*cols)
    return df.select(*[c.alias(n) for n, c in zip(df.columns, _by_position(df))], F.lit(period).alias(column))


def renamed_columns(columns: Sequence[str], mapping: Mapping[str, str]) -> list[str]:
    """Names after renaming all at once; absent sources are ignored."""
    return [mapping.get(n, n) for n in columns]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once (a swap exchanges names); order and other columns kept.

    Unlike ``withColumnsRenamed``, renames are simultaneous.  A rename that
    would give two columns the same name is an error.
    """
    new = renamed_columns(df.columns, mapping)
    if len(set(new)) < len(new):
        raise ValueError(f"renaming would repeat a column name: {sorted({n for n in new if new.count(n) > 1})}")
    _check_case(df, new)
    return df.toDF(*new)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly the listed columns in the listed order; an absent one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[col(c) for c in columns])


def add_missing_columns(df: DataFrame, columns: Sequence[str], fill: str = "") -> DataFrame:
    """Append each absent target column, in target order, filled with ``fill``."""
    extra = [F.lit(fill).alias(c) for c in columns if c not in df.columns]
    return df.select(*[c.alias(n) for n, c in zip(df.columns, _by_position(df))], *extra)


def drop_extra_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop each column that is not in the target."""
    keep = set(columns)
    return df.select(*[c.alias(n) for n, c in zip(df.columns, _by_position(df)) if n in keep])


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move one column to the end; an error when it is absent."""
    if column not in df.columns:
        raise ValueError(f"column {column!r} not in the table")
    pairs = list(zip(df.columns, _by_position(df)))
    return df.select(*[c.alias(n) for n, c in pairs if n != column], *[c.alias(n) for n, c in pairs if n == column])


def conform(df: DataFrame, target: Sequence[str], fill: str = "") -> DataFrame:
    """Add, drop and reorder in one projection: the target's columns in its order."""
    present = set(df.columns)
    return df.select(*[col(c) if c in present else F.lit(fill).alias(c) for c in target])


def nullify_markers(df: DataFrame, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """Null every cell that equals a missing-value marker exactly."""
    return df.select(*[null_cell(c, markers).alias(n) for n, c in zip(df.columns, _by_position(df))])


def blank_nulls(df: DataFrame) -> DataFrame:
    """Every column as text with nulls as ``''`` (non-string columns included)."""
    return df.select(*[blank_cell(c).alias(n) for n, c in zip(df.columns, _by_position(df))])


def union_exports(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name: first-seen column order, gaps null, duplicates kept.

    An empty list is an error.
    """
    if not dfs:
        raise ValueError("no exports to combine")
    for d in dfs:
        _check_case(d, d.columns)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
