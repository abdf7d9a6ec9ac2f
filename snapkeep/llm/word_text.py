"""Words of a text as column expressions: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null and empty texts."""
    edges = F.when(text.rlike(f"^{WHITE_SPACE}"), 1).otherwise(0) + F.when(text.rlike(rf"{WHITE_SPACE}\z"), 1).otherwise(0)
    pieces = F.size(F.split(text, f"{WHITE_SPACE}+"))
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(pieces - edges).cast("long")
