"""Score text quality with a sparse ensemble of rules.

Small trees are grown over a few statistics of each text.  Every path from a
root is a rule: all its comparisons hold.  A logistic model with a lasso
penalty weighs the rules and leaves most at zero; the others are compiled
into a Spark column expression, so scoring needs no model object.

Null texts count as empty ones and are scored like any other.  Rows without a
label are not learned from.  Where only one label, or none, is given, every
text gets the same score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "log_words",
    "word_length",
    "distinct_words",
    "distinct_lines",
    "upper_case",
    "digits",
    "symbols",
    "marks",
    "non_ascii",
]
TREES = 24
DEPTH = 3
PENALTY = 0.002


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, at most or above, bound) that must all hold, and the rule's weight."""

    path: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self, within: str = "") -> Column:
        result = F.lit(True)
        for name, sign, bound in self.path:
            value = F.col(within + name)
            result = result & (value <= bound if sign == "<=" else value > bound)
        return result


def text_statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.splitlines()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data) - counts[32], 1)
    upper, digits = counts[65:91].sum(), counts[48:58].sum()
    marks = sum(counts[ord(c)] for c in ".,;:!?'\"-()")
    high, low = counts[128:].sum(), counts[97:123].sum()
    symbols = counts[33:127].sum() - upper - digits - marks - low
    return [
        math.log1p(len(words)),
        size / max(len(words), 1),
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / max(len(lines), 1),
        *(float(part) / size for part in (upper, digits, symbols, marks, high)),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``statistics``; a column of that name is replaced."""

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(text) for text in texts], columns=STATISTICS, dtype=float)

    return docs.withColumn("statistics", statistics(docs[text_col]))


def tree_paths(description: str) -> set[tuple[tuple[str, str, float], ...]]:
    """All paths from the roots of described trees, to inner nodes too."""
    paths, path = set(), []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth, name = len(found[1]), STATISTICS[int(found[2])]
            path = [(d, c) for d, c in path if d < depth] + [(depth, (name, found[3], float(found[4])))]
            paths.add(tuple(sorted({c for _, c in path})))
    return paths


def learn_rules(labelled: DataFrame, label_col: str = "quality") -> tuple[float, list[Rule]]:
    """Intercept and weighted rules from rows with ``statistics`` and a label of 0 or 1."""
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), "statistics.*")
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)), []
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=11).fit(vectors)
    rules = [Rule(path) for path in sorted(tree_paths(forest.toDebugString))]
    if not rules:
        return math.log(counts[1.0] / counts[0.0]), []
    names = [f"rule{k}" for k in range(len(rules))]
    held = rows.select("label", *[rule.holds().cast("double").alias(name) for name, rule in zip(names, rules)])
    held = VectorAssembler(inputCols=names, outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=40).fit(held)
    weighted = [Rule(rule.path, float(w)) for rule, w in zip(rules, model.coefficients) if w != 0.0]
    return float(model.intercept), weighted


def quality_score(intercept: float, rules: list[Rule]) -> Column:
    """Probability of label 1, from the column ``statistics``."""
    total = F.lit(intercept)
    for rule in rules:
        total = total + F.when(rule.holds("statistics."), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
