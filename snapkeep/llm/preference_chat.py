"""Format preference pairs: one shared prompt and two masked completions.

The two sides of a pair are conversations that begin alike.  Their longest
common prefix of turns is rendered once as the prompt; what follows is the
completion of each side.  Only assistant messages of completions are trained
on.

The result has a row per pair, turn and message, so a conversation of any
length is never gathered in one place and every message has a mask of its own.
Joining the rendered columns in order of turn and part gives the prompt and
the two completions.

Turns of a pair are matched by turn number; a null turn comes first.  Rows
that repeat a turn exactly count once; different rows of one turn are
rendered one after the other, ordered by role and text.  A null role is
rendered as ``user``, a null text as an empty one.  A pair whose sides are
equal is all prompt; a pair with one side only has an empty prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def rendered(message: Column) -> Column:
    """Chat markup of one message."""
    return F.concat(F.lit("<|im_start|>"), message["role"], F.lit("\n"), message["text"], F.lit("<|im_end|>\n"))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of (pair_id, turn, part, prompt, chosen, chosen_trained, rejected, rejected_trained).

    Both inputs have (pair_id, turn, role, text); other columns are ignored.
    ``part`` counts the messages of a turn from 0.  ``prompt`` is set for
    turns of the common prefix, the other columns for later turns; a side
    that has no such message is null.
    """
    message = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    columns = ["pair_id", "turn", message.alias("message")]
    both = chosen.select(*columns, F.lit(True).alias("good")).unionAll(rejected.select(*columns, F.lit(False).alias("good")))
    side = lambda good: F.array_sort(F.collect_set(F.when(F.col("good") == good, F.col("message"))))
    turns = both.groupBy("pair_id", "turn").agg(side(True).alias("c"), side(False).alias("r"))
    # A null turn sorts before every number.
    here = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"))
    partings = (
        turns.filter(F.col("c") != F.col("r")).groupBy(F.col("pair_id").alias("parted_id")).agg(F.min(here).alias("parting"))
    )
    shared = F.col("parting").isNull() | (here < F.col("parting"))

    def completion(name: str, message: Column) -> list[Column]:
        own = ~F.col("shared") & message.isNotNull()
        trained = message["role"] == TRAINED_ROLE
        return [F.when(own, rendered(message)).alias(name), F.when(own, trained).alias(f"{name}_trained")]

    parts = turns.join(partings, F.col("pair_id").eqNullSafe(F.col("parted_id")), "left").select(
        "pair_id", "turn", shared.alias("shared"), F.posexplode(F.arrays_zip("c", "r")).alias("part", "sides")
    )
    return parts.select(
        "pair_id",
        "turn",
        "part",
        F.when(F.col("shared"), rendered(F.col("sides.c"))).alias("prompt"),
        *completion("chosen", F.col("sides.c")),
        *completion("rejected", F.col("sides.r")),
    )
