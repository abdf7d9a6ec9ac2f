"""Reading stored CSV files from the records table.

A stored file is its records in ``record_no`` order.  Reading follows one set
of rules everywhere:

* a trailing CR is a line end; a record that is empty after it is a blank
  line and is skipped;
* the first non-blank record is the header, without a leading U+FEFF;
* every later non-blank record is a data row, split with CSV quoting.

Per-file facts (header, data-row count, widest row) come from one grouped
aggregation that combines map-side, so a file holding a large share of all
records is reduced in parallel before the shuffle.  Data rows are then
matched to their file's header with an equi-join on ``file_id``; adaptive
execution broadcasts the header side when its measured size is small and
splits a skewed file's partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.csv_text import count_fields, split_record, strip_bom, strip_line_end
from snapkeep.sources.shared import keep, keep_now


PARTITIONS_SETTING = "snapkeep.records.partitions"


def spread(records: DataFrame) -> DataFrame:
    """Records in as many partitions as the session setting ``snapkeep.records.partitions`` names.

    Parsing is the costly step, so a table stored as a few large row groups
    is worth one shuffle and a kept copy.  Without the setting the table is
    read as it is stored.
    """
    partitions = records.sparkSession.conf.get(PARTITIONS_SETTING, None)
    if partitions is None:
        return records
    return keep(records.repartition(int(partitions), "file_id", "record_no"))


def file_lines(records: DataFrame) -> DataFrame:
    """Records with the line end removed: ``file_id, record_no, line``."""
    return records.select("file_id", "record_no", strip_line_end(F.col("record")).alias("line"))


def nonblank_lines(records: DataFrame) -> DataFrame:
    """Non-blank records only."""
    return file_lines(records).where(F.col("line") != "")


def file_headers(records: DataFrame, measure: bool = True, widths: bool = True) -> DataFrame:
    """One row per file that has a non-blank record.

    Columns: ``file_id``, ``header_no`` (record number of the header),
    ``header`` (``array<string>`` of names), ``data_rows`` (non-blank records
    after the header) and, with ``widths``, ``max_fields`` (field count of
    the widest non-blank record, header included).  A data row is longer than the header
    exactly when ``max_fields > size(header)``.

    The per-file numbers come from a hash aggregation of fixed-width values
    (partial aggregation before the shuffle), kept and measured unless
    ``measure`` is false (then adaptive execution sizes the join at run
    time); the header text is then fetched by an equi-join on
    ``(file_id, record_no)``, a broadcast join while the per-file table is
    small.
    """
    lines = nonblank_lines(records)
    facts = [F.min("record_no").alias("header_no"), (F.count(F.lit(1)) - 1).alias("data_rows")]
    if widths:
        facts.append(F.max(count_fields(F.col("line"))).cast("int").alias("max_fields"))
    per_file = lines.groupBy("file_id").agg(*facts)
    if measure:
        per_file = keep_now(per_file)
    head = lines.withColumnRenamed("record_no", "header_no").join(per_file, ["file_id", "header_no"])
    return head.select(
        "file_id",
        "header_no",
        split_record(strip_bom(F.col("line"))).alias("header"),
        "data_rows",
        *(["max_fields"] if widths else []),
    )


def header_is_defective(header: Column) -> Column:
    """True when a header has a blank name or a name twice (exact match)."""
    return F.array_contains(header, "") | (F.size(F.array_distinct(header)) < F.size(header))


def has_long_row(headers: DataFrame) -> Column:
    """True when some data row of the file has more fields than its header."""
    return headers["max_fields"] > F.size(headers["header"])


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, each evaluated once a row.

    Spark puts the expression of a column in place of each mention of it.
    Inside a lambda over the cells of a row that would split the record anew
    for every cell; what a generator returns is not moved.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def data_rows(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Data rows of the files in ``headers``, with fields split.

    ``headers`` is any frame with ``file_id`` and ``header_no`` (typically a
    filtered :func:`file_headers`); its other columns are carried along.  It
    is kept and measured first, so the join broadcasts it when it is small
    and the records are not shuffled.  The least and greatest of its ids are
    pushed into the records scan, where parquet statistics skip row groups
    outside that range.  The result has ``file_id, record_no, fields`` plus
    those columns.
    """
    plan = keep_now(headers)
    least, greatest = plan.agg(F.min("file_id"), F.max("file_id")).first()
    lines = nonblank_lines(records.where(F.col("file_id").between(least, greatest)))
    joined = lines.join(plan, "file_id").where(F.col("record_no") > F.col("header_no"))
    return computed_once(joined, fields=split_record(F.col("line"))).drop("line")


def header_cells(headers: DataFrame) -> DataFrame:
    """One row per header field: ``file_id, position, column_name`` (+ carried)."""
    carried = [c for c in headers.columns if c != "header"]
    return headers.select(*carried, F.posexplode("header").alias("position", "column_name")).select(
        *carried, F.col("position").cast("int").alias("position"), "column_name"
    )


def row_cells(
    rows: DataFrame,
    names: str = "header",
    value: "callable | None" = None,
    keep: tuple[str, ...] = ("file_id", "record_no"),
) -> DataFrame:
    """Explode data rows into one row per header position.

    ``value(fields, i)`` gives the cell at position ``i``; by default the
    parsed field, null beyond the end of a short row.  Fields past the last
    name are not output.
    """
    cell = value or (lambda fields, i: F.get(fields, i))
    fields = F.col("fields")
    cells = F.transform(
        F.col(names),
        lambda name, i: F.struct(
            i.alias("position"), name.alias("column_name"), cell(fields, i).alias("value")
        ),
    )
    return rows.select(*keep, F.inline(cells))
