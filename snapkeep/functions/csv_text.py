"""CSV record text as Spark column expressions.

A stored file is a sequence of CSV records (one per row of the records
table).  Everything here is a built-in expression, so parsing and formatting
run inside the JVM, fused into the surrounding projection.

Dialect: fields are separated by commas; a field that starts with a double
quote is quoted, a doubled quote inside it stands for one quote, and commas,
CR and LF inside quotes are data.  Text after a closing quote up to the next
comma is kept as is, a quote inside an unquoted field is literal, and a
quote that is never closed runs to the end of the record.  A
record that ends in CR comes from a file with CRLF line ends: the CR is part
of the line end, not of the last field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, matched together with the comma that precedes it.  The text is
# prefixed with a comma so that every field, including an empty first or
# last one, is exactly one non-empty match.  Possessive quantifiers keep the
# JVM regex engine linear on fields of many kilobytes.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A quote that is never closed runs to the end of the record, commas included.
_OPEN_TO_END = r'"[^"]*+(?:""[^"]*+)*+\z'
FIELD_PATTERN = r"(?s),(" + _QUOTED + r"[^,]*+|" + _OPEN_TO_END + r"|[^,]*+)"
_QUOTED_HEAD = r"(?s)^" + _QUOTED
_QUOTED_INNER = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"'
_QUOTED_TAIL = r"(?s)^" + _QUOTED + r"(.*)$"

BOM = "﻿"

# Characters that force a field to be quoted when a record is written.
_NEEDS_QUOTES = r'[,"\r\n]'


def strip_line_end(record: Column) -> Column:
    """Drop one trailing CR, which belongs to a CRLF line end."""
    return F.regexp_replace(record, r"\r\z", "")


def strip_bom(text: Column) -> Column:
    """Drop a leading byte-order mark (U+FEFF) from a header line."""
    return F.regexp_replace(text, "^" + BOM, "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _QUOTED_INNER, 1)
    tail = F.regexp_extract(field, _QUOTED_TAIL, 1)
    unclosed = F.substring(field, 2, 1 << 30)
    return (
        F.when(
            field.startswith('"') & field.rlike(_QUOTED_HEAD),
            F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail),
        )
        .when(field.startswith('"'), F.replace(unclosed, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def split_record(line: Column) -> Column:
    """Split one CSV line (line end already removed) into its field texts.

    Returns ``array<string>`` with quotes resolved.  Fields are never trimmed
    or retyped; an empty field is ``''``.  A line always has at least one
    field.  Lines without a double quote, the most by far, are cut at their
    commas.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ",", -1))


def count_fields(line: Column) -> Column:
    """Number of fields in a CSV line, without materialising them."""
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    fields = F.regexp_count(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN))
    return F.when(line.contains('"'), fields).otherwise(commas + 1)


def format_field(value: Column) -> Column:
    """Render one cell for a CSV record.

    A null becomes an empty unquoted field.  A value is quoted only when it
    holds a comma, a double quote, CR or LF, and inner quotes are doubled.
    Nothing is trimmed or escaped otherwise.
    """
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(value.isNull(), F.lit(""))
        .when(value.rlike(_NEEDS_QUOTES), quoted)
        .otherwise(value)
    )


def format_record(values: Column) -> Column:
    """Join an ``array<string>`` of cells into one CSV record (no line end)."""
    return F.array_join(F.transform(values, format_field), ",")


def format_line(values: Column) -> Column:
    """A record as it is written to files: like :func:`format_record`, but never empty.

    Readers skip blank lines, so the only cell of a one-column row is quoted
    when it is empty.
    """
    record = format_record(values)
    return F.when(record == "", F.lit('""')).otherwise(record)
