"""Loading each feed's newest export as that period's snapshot.

The load is split into a small per-feed decision (which file, its header
after stamping and renaming, and whether the load is accepted) and one
shuffle-light pass over the accepted files' records that produces the
published rows.  The decision frame has one row per feed; the row pass joins
it on ``file_id``, which adaptive execution turns into a broadcast when the
measured decision side is small.  Every published value stays text: cells are
never retyped, markers become null, short rows are padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.csv_text import format_record, split_record
from snapkeep.functions.markers import DEFAULT_MARKERS, nullify_markers
from snapkeep.operators.drift import (
    PERIOD_COLUMN,
    contract_maps,
    missing_entries,
    rename_names,
    stamp_names,
    unexpected_names,
)
from snapkeep.operators.files import latest_file
from snapkeep.sources.records import computed_once, data_rows, header_is_defective, has_long_row
from snapkeep.sources.storage import StoredFiles

OUTCOMES = ("no_file", "bad_header", "long_row", "missing_columns", "empty", "loaded")


def ingest_decisions(store: StoredFiles, period_column: str = PERIOD_COLUMN) -> DataFrame:
    """One row per feed: its newest export and whether a load accepts it; see :func:`load_decisions`."""
    drops = latest_file(store.feeds, store.manifest).select("feed_id", "file_id")
    return load_decisions(store, store.feeds.select("feed_id").join(drops, "feed_id", "left"), period_column)


def load_decisions(store: StoredFiles, exports: DataFrame, period_column: str = PERIOD_COLUMN) -> DataFrame:
    """Whether a load accepts each export (feed_id, file_id); a null file stands for a feed without one.

    Columns: ``feed_id, file_id, contract_id, reject_empty, header_no,
    header, data_rows, published`` (header after stamping and renaming),
    ``period_pos`` (0-based position of the period column), ``entries``
    (contract entries), ``missing`` (absent published entries), ``renames``
    (source to published names) and
    ``outcome``, the first of :data:`OUTCOMES` that applies.
    """
    feeds = store.feeds.select("feed_id", "contract_id", "reject_empty")
    heads = store.headers_with_widths(exports.where(F.col("file_id").isNotNull()))
    heads = heads.select(
        "file_id", "header_no", "header", "data_rows", has_long_row(heads).alias("long_row")
    )
    maps = contract_maps(store.tables.column_contract)
    d = exports.join(feeds, "feed_id").join(heads, "file_id", "left").join(maps, "contract_id", "left")
    stamped = stamp_names(F.col("header"), period_column)
    d = d.withColumn("published", rename_names(stamped, F.col("renames")))
    d = d.withColumn("period_pos", (F.array_position(stamped, period_column) - 1).cast("int"))
    d = d.withColumn("missing", missing_entries(F.col("entries"), F.col("published")))
    outcome = (
        F.when(F.col("file_id").isNull(), "no_file")
        .when(F.col("header").isNull() | header_is_defective(F.col("header")), "bad_header")
        .when(F.col("long_row"), "long_row")
        .when(F.size("missing") > 0, "missing_columns")
        .when((F.col("data_rows") == 0) & F.col("reject_empty"), "empty")
        .otherwise("loaded")
    )
    return d.withColumn("outcome", outcome).select(
        "feed_id",
        "file_id",
        "contract_id",
        "reject_empty",
        "header_no",
        "header",
        F.when(F.col("file_id").isNotNull(), F.coalesce("data_rows", F.lit(0))).alias("data_rows"),
        "published",
        "period_pos",
        "entries",
        "missing",
        "renames",
        "outcome",
    )


def ingest_rejections(decisions: DataFrame) -> DataFrame:
    """Per feed: the judged export, the outcome, data rows and missing count."""
    return decisions.select(
        "feed_id",
        "file_id",
        "outcome",
        F.col("data_rows").cast("bigint").alias("data_rows"),
        F.when(F.col("outcome") == "missing_columns", F.size("missing")).otherwise(0).cast("int").alias("missing"),
    )


def published_values(period: str, markers=DEFAULT_MARKERS) -> Column:
    """Cells of one data row in header order: period stamped, markers null."""
    fields = F.col("fields")
    return F.transform(
        F.col("published"),
        lambda _, i: F.when(i == F.col("period_pos"), F.lit(period)).otherwise(
            nullify_markers(F.get(fields, i), markers)
        ),
    )


def ingest_rows(
    store: StoredFiles, decisions: DataFrame, period: str, markers=DEFAULT_MARKERS
) -> DataFrame:
    """Published rows of accepted feeds: ``feed_id, file_id, record_no, published, values``.

    ``values`` is the row's cells in the order of ``published``.
    """
    accepted = decisions.where(F.col("outcome") == "loaded").select(
        "file_id", "feed_id", "header_no", "published", "period_pos", "entries"
    )
    rows = computed_once(data_rows(store.records, accepted), values=published_values(period, markers))
    return rows.select("feed_id", "file_id", "record_no", "published", "entries", "period_pos", "values")


def ingest_cells(rows: DataFrame) -> DataFrame:
    """One row per published cell, positions in file order, extras kept."""
    cells = F.arrays_zip(F.col("published").alias("column_name"), F.col("values").alias("value"))
    return rows.select(
        "feed_id", "file_id", "record_no", F.posexplode(cells).alias("position", "cell")
    ).select(
        "feed_id",
        "file_id",
        "record_no",
        F.col("position").cast("int").alias("position"),
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.value").alias("value"),
    )


def contract_order_values(period: str, period_column: str = PERIOD_COLUMN) -> Column:
    """Cells of one row in contract order, extra export columns dropped."""
    fields_vals = F.col("values")
    published = F.col("published")
    return F.transform(
        F.col("entries"),
        lambda e: F.struct(
            e["position"].alias("position"),
            e["name"].alias("column_name"),
            F.when(e["name"] == period_column, F.lit(period))
            .otherwise(F.get(fields_vals, (F.array_position(published, e["name"]) - 1).cast("int")))
            .alias("value"),
        ),
    )


def contract_order_cells(rows: DataFrame, period: str) -> DataFrame:
    """One row per contract column of each published row, in contract order."""
    return rows.select("feed_id", "file_id", "record_no", F.inline(contract_order_values(period)))


def dropped_extras(decisions: DataFrame) -> DataFrame:
    """Per accepted feed, the published names its contract lacks."""
    return decisions.where(F.col("outcome") == "loaded").select(
        "feed_id",
        "file_id",
        F.array_except("published", F.transform("entries", lambda e: e["name"])).alias("dropped"),
    )


def snapshot_records(decisions: DataFrame, rows: DataFrame) -> DataFrame:
    """The CSV text of each accepted feed's snapshot, counted per distinct record.

    The header record holds the published names; each data row follows as
    one record.  ``copies`` counts how many records of the file have exactly
    that text.
    """
    header = decisions.where(F.col("outcome") == "loaded").select(
        "feed_id", format_record(F.col("published")).alias("record")
    )
    body = rows.select("feed_id", format_record(F.col("values")).alias("record"))
    return header.unionByName(body).groupBy("feed_id", "record").agg(F.count(F.lit(1)).alias("copies"))


def round_trip_differences(rows: DataFrame, markers=DEFAULT_MARKERS) -> DataFrame:
    """Cells that change when a published row is written as CSV and read back.

    Each row is rendered as its CSV record, then parsed as a load parses a
    file (quotes resolved, markers to null, no stamping or renaming).  The
    header is rendered and parsed the same way, so a name that does not
    survive shows up on every cell of its position.
    """
    written_names = F.col("published")
    read_names = split_record(format_record(written_names))
    read_values = F.transform(split_record(format_record(F.col("values"))), lambda v: nullify_markers(v, markers))
    r = computed_once(rows, w=F.col("values"), r=read_values, wn=written_names, rn=read_names)
    width = F.greatest(F.size("w"), F.size("r"), F.size("wn"), F.size("rn"))

    def same(i: Column) -> Column:
        return (
            F.get("w", i).eqNullSafe(F.get("r", i))
            & F.get("wn", i).eqNullSafe(F.get("rn", i))
            & (i < F.size("w"))
            & (i < F.size("r"))
        )

    # Positions are compared inside each row; only differing ones become rows.
    differing = F.filter(F.sequence(F.lit(0), width - 1), lambda i: ~same(i))
    pos = r.select("*", F.explode(differing).alias("position"))
    return pos.select(
        "feed_id",
        "record_no",
        F.col("position").cast("int").alias("position"),
        F.get("w", F.col("position")).alias("written"),
        F.get("r", F.col("position")).alias("read"),
    )


def contract_drift(store: StoredFiles, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Missing and unexpected columns of each feed's newest export.

    ``missing``: published names of the contract absent after stamping and
    renaming, with their contract positions.  ``unexpected``: header names
    that are not source names of the contract, with header positions.
    Feeds without an export, or whose export has no non-blank record, give
    no rows.
    """
    judged = decisions.where(F.col("header").isNotNull())
    missing = judged.select("feed_id", "file_id", F.inline("missing")).select(
        "feed_id", "file_id", "position", F.col("name").alias("column_name")
    )
    unexpected = unexpected_names(
        judged.select("feed_id", "file_id", "contract_id", "header"), store.tables.column_contract
    ).select("feed_id", "file_id", "position", "column_name")
    return missing, unexpected
