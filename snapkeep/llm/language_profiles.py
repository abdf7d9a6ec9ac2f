"""Tell a text's language with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A group of three letters is
bound into one vector: the product of its letters' vectors, each rotated by
its place.  The groups of all training texts of a language are added up
(bundled) into a prototype.  A text gets the language whose prototype has the
largest cosine with the sum of the text's own groups.

Vectors of different groups are nearly at right angles, so a text's length is
taken from its group counts, and the products of groups with prototypes are
looked up instead of adding up a vector for each text.

Letters beyond Latin share codes.  Null texts and texts without a letter are
``und`` with score 0, as is every text where nothing was learned.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 2048
CODES = 128  # 0 stands for anything but a letter
PLACES = 3


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A code for each character."""
    codes = np.zeros(sys.maxunicode + 1, np.int32)
    letters = [c for c in range(len(codes)) if chr(c).isalpha()]
    codes[letters] = 1 + np.arange(len(letters)) % (CODES - 1)
    return codes


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Vectors by place and code."""
    signs = np.random.default_rng(7).integers(0, 2, (CODES, DIMENSIONS)) * 2 - 1
    return np.stack([np.roll(signs, place, axis=1) for place in range(PLACES)]).astype(np.float32)


def groups_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The groups of three letters in a text and how often each occurs; words are set apart by one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = letter_codes()[points]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < PLACES:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    groups = np.sort(((codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]).astype(np.int32))
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    return groups[first], np.diff(np.append(first, len(groups)))


def bundled(groups: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of the vectors of groups."""
    letters, total = letter_vectors(), np.zeros(DIMENSIONS)
    for start in range(0, len(groups), 2048):
        part = groups[start : start + 2048]
        vectors = letters[0][part // CODES**2] * letters[1][part // CODES % CODES] * letters[2][part % CODES]
        total += weights[start : start + 2048].astype(np.float32) @ vectors
    return total


def language_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """A unit vector for each language of ``docs``; rows without text or language are left out.

    Tasks add up their own texts, so only one vector per task and language is
    moved, and one per language reaches the driver.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                groups, times = groups_of(text.as_py())
                if len(groups):
                    total = counts.setdefault(lang, np.zeros(CODES**PLACES, np.float32))
                    total[groups] += times / times.sum()
        for lang, total in counts.items():
            groups = np.flatnonzero(total)
            row = [pa.array([lang], pa.string()), pa.array([bundled(groups, total[groups])], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(row, ["lang", "vector"])

    learned = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].alias("text"))
    parts = learned.filter("lang is not null and text is not null").mapInArrow(bundle, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector")).collect()
    vectors = {row.lang: np.array([v.value for v in row.vector]) for row in sorted(rows)}
    # What all languages have in common does not tell them apart.
    shared = sum(vectors.values()) / max(len(vectors), 1) if len(vectors) > 1 else 0.0
    vectors = {lang: vector - shared for lang, vector in vectors.items()}
    return {lang: vector / max(np.linalg.norm(vector), 1e-12) for lang, vector in vectors.items()}


def group_products(prototypes: np.ndarray) -> np.ndarray:
    """Product of every group's vector with every prototype, 8 MB for each language."""
    letters = letter_vectors()
    last = (letters[2][:, None, :] * prototypes.astype(np.float32)[None, :, :]).reshape(-1, DIMENSIONS).T
    table = np.empty((CODES * CODES, last.shape[1]), np.float32)
    for code in range(CODES):
        table[code * CODES : (code + 1) * CODES] = (letters[0][code] * letters[1]) @ last
    return table.reshape(CODES**PLACES, len(prototypes))


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1); columns of these names are replaced."""
    names, vectors = [*prototypes, UNKNOWN], np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = group_products(vectors) if len(vectors) else None
        for texts in batches:
            best, scores = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for row, text in enumerate(texts):
                groups, times = groups_of(text) if text and table is not None else ((), ())
                if len(groups):
                    cosines = times @ table[groups] / np.sqrt(DIMENSIONS * np.sum(times.astype(float) ** 2))
                    best[row] = np.argmax(cosines)
                    scores[row] = min(1.0, max(0.0, float(cosines[best[row]])))
            yield pd.DataFrame({"lang_pred": np.array(names)[best], "score": scores})

    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*kept, predicted(docs[text_col]).alias("_language"))
    return rows.select(*[c for c in rows.columns if c != "_language"], "_language.*")
