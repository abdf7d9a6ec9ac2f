"""Built-in column expressions: CSV record text, missing-value markers, names."""

from snapkeep.functions.csv_text import (
    count_fields,
    format_field,
    format_record,
    split_record,
    strip_bom,
    strip_line_end,
)
from snapkeep.functions.markers import DEFAULT_MARKERS, NON_EMPTY_MARKERS, blank_nulls, nullify_markers
from snapkeep.functions.names import col, folder_of, name_of, quote_name, year_in_name

__all__ = [
    "DEFAULT_MARKERS",
    "NON_EMPTY_MARKERS",
    "blank_nulls",
    "col",
    "count_fields",
    "folder_of",
    "format_field",
    "format_record",
    "name_of",
    "nullify_markers",
    "quote_name",
    "split_record",
    "strip_bom",
    "strip_line_end",
    "year_in_name",
]
