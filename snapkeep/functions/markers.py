"""Missing-value markers.

A load turns a cell into null when its text is exactly one of these markers.
Case matters, quoting does not protect a cell, and any leading or trailing
space prevents a match.  Real answers such as ``None`` or ``N/A`` therefore
become missing; callers who need them pass their own list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text values that a load reads as missing: the empty string followed by
# the eighteen non-empty markers, in code-point order.
DEFAULT_MARKERS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NON_EMPTY_MARKERS: tuple[str, ...] = tuple(m for m in DEFAULT_MARKERS if m)


def nullify_markers(value: Column, markers: Sequence[str] = DEFAULT_MARKERS) -> Column:
    """Null for a cell that equals a marker exactly, else the cell."""
    return F.when(value.isin(*markers), F.lit(None).cast("string")).otherwise(value)


def blank_nulls(value: Column) -> Column:
    """Text of a cell with nulls as ``''``, as history rewrites store them."""
    return F.coalesce(value.cast("string"), F.lit(""))
