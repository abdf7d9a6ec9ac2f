"""Group spelling variants of the words of a corpus: words that one inserted, deleted or replaced letter tells apart.

Such words differ in at most two letters once order is ignored.  A word's
letters, each with its number of occurrence, form a set; the set is
partitioned, and every choice of partitions that leaves two out gives a
signature (PartEnum).  Sets that differ in two places agree outside of two
partitions, so they have a signature in common.  One changed letter also
leaves the first or the last letters of a word alone, which each signature
includes.  Equal signatures are joined and checked.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.llm.checkpoints import stage_table

LETTERS = r"[A-Za-zÀ-ÿ]+"
END = 3  # letters at one end that a single change leaves alone in words of at least 2 * END letters
PARTS = 5
BITS = 12  # of a partition's hash; what collides is told apart by the check

# Hashes of the partitions side by side; x.nth counts how often the letter came before.
PART_HASHES = f"""
aggregate(
  transform(letters, (letter, i) -> struct(letter, i - array_position(letters, letter) AS nth)),
  0L,
  (hashes, x) -> hashes ^ shiftleft(
    pmod(xxhash64(x.letter, x.nth), {1 << BITS}), int({BITS} * pmod(ascii(x.letter) + 2 * x.nth, {PARTS}))))
"""
CHOICES = [
    sum(((1 << BITS) - 1) << (BITS * part) for part in parts) for parts in combinations(range(PARTS), PARTS - 2)
]


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word): every run of letters of every text, with A-Z in lower case; null texts have none."""
    text = F.translate(docs[text_col], ascii_uppercase, ascii_lowercase)
    return docs.select(docs[id_col].alias("id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def signatures(words: DataFrame) -> DataFrame:
    """(key, kind, hashes, word, n): for each choice of partitions and each end of a word, one row."""
    words = words.withColumn("letters", F.array_sort(F.filter(F.split("word", ""), lambda x: x != "")))
    words = words.withColumn("hashes", F.expr(PART_HASHES)).drop("letters")
    ends = (F.substring("word", 1, END), F.substring("word", -END, END))
    kinds = [
        F.struct(F.xxhash64(F.col("hashes").bitwiseAND(F.lit(choice)), F.lit(2 * k + e), end).alias("key"), F.lit(2 * k + e).alias("kind"))
        for k, choice in enumerate(CHOICES)
        for e, end in enumerate(ends)
    ]
    return words.select("word", "n", "hashes", F.inline(F.array(*kinds)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs, once each, of words (word, n) that one letter tells apart."""
    rows = signatures(words)
    others = rows.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("hashes").alias("other_hashes"))
    differing = F.col("hashes").bitwiseXOR(F.col("other_hashes"))
    choice = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(c)) == 0, 2 * k) for k, c in enumerate(CHOICES)])
    end = F.when(F.substring("word", 1, END) == F.substring("other", 1, END), 0).otherwise(1)
    # Spark takes the signatures for as few as the words, and would send them all to every executor.
    pairs = rows.join(others.hint("merge"), "key").filter(
        (F.col("word") < F.col("other"))
        & (F.abs(F.length("word") - F.length("other")) <= 1)
        & (F.col("kind") == choice + end)  # only the first signature in common counts
        & (F.levenshtein("word", "other", 1) == 1)
    )
    return pairs.select("word", "n", "other", "other_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of words (word, form)."""
    roots = stage_table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.filter("moved").isEmpty():
        # Each round doubles the steps taken.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = roots.join(ahead, "root", "left")
        roots = roots.select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved"))
        roots = stage_table(roots, "roots")
    return roots.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different word of ``words``, one row for each occurrence.

    A word's form is its most frequent near word, if that is at least
    ``ratio`` times as frequent; ties go to the first in code-point order.
    Its root is the last of the chain of forms.  Words that are null, have
    fewer than ``least_letters`` letters or occur less than ``least_count``
    times are left out.
    """
    if least_letters < 2 * END:
        raise ValueError(f"words need at least {2 * END} letters")
    counts = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = stage_table(counts.filter(F.col("n") >= least_count), "words")
    pairs = near_words(counts).select(
        F.inline(
            F.array(
                F.struct("word", "n", "other", "other_n"),
                F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
            )
        )
    )
    fits = F.col("other_n") >= ratio * F.col("n")
    best = F.min(F.when(fits, F.struct((-F.col("other_n")).alias("rank"), "other")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))
    found = stage_table(counts.join(near, "word", "left"), "variants")
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
