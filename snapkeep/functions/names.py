"""Column-name helpers.

Published names may start with a digit, hold hyphens, dots or spaces, and
differ only in case from other names.  Every name that reaches a Spark
expression is backtick-quoted, and name comparisons are done exactly (case
included) on string values rather than by Spark's resolver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference by exact name, immune to dots and odd characters."""
    return F.col(quote_name(name))


def folder_of(path: Column) -> Column:
    """Path before its last '/' ('' when there is none)."""
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)).otherwise(
        F.lit("")
    )


def name_of(path: Column) -> Column:
    """Path after its last '/'."""
    return F.regexp_extract(path, r"(?s)([^/]*)$", 1)


def year_in_name(name: Column) -> Column:
    """Four digits right before a final '.csv', as int; null otherwise."""
    digits = F.regexp_extract(name, r"(?s)([0-9]{4})\.csv$", 1)
    return F.when(digits != "", digits.cast("int"))
