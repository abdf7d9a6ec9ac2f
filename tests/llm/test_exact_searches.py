"""Exact searches and spelling variants on small tables made for the tests, against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapkeep.llm import hard_negatives, pivot_join, point_blocks, spelling_variants
from snapkeep.llm.checkpoints import stage_table
from snapkeep.llm.split_tree import SplitTree

VECTORS = "vec_id long, embedding array<double>, label string, id int"


def clusters(count: int, seed: int = 3) -> list[tuple]:
    """Rows around ten centres, with equal vectors, and odd rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(10, 6)) * 3
    points = centres[np.arange(count) % 10] + rng.normal(size=(count, 6)) * 0.2
    points[5:40:5] = points[0]
    rows = [(k, v.tolist(), "ab c"[k % 4 % 3], 1) for k, v in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 6, [inf, 1.0, 1.0, 1.0, 1.0, 1.0], [None, 1.0]]
    return rows + [(1000 + k, v, "a", 1) for k, v in enumerate(odd)] + [rows[0], (None, rows[1][1], "a", 1), (2000, [0.0] * 6, "a", 1)]


def usable(rows: list[tuple]) -> dict[int, tuple[np.ndarray, str]]:
    finite = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    return {r[0]: (np.floor(256 * np.array(r[1])).astype(np.int64), r[2]) for r in rows if r[0] is not None and finite(r[1])}


def ranked(asked: int, points: dict, others: list[int]) -> list[tuple[int, int]]:
    scores = [(int(points[asked][0] @ points[o][0]), o) for o in others if o != asked]
    return sorted(scores, key=lambda s: (-s[0], s[1]))


def test_nearest_rows_match_brute_force(spark):
    rows = clusters(300)
    found = pivot_join.nearest_rows(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, 4)
    points = usable(rows)
    expected = [
        (q, rank, other, score)
        for q in points if q % 10 == 0
        for rank, (score, other) in enumerate(ranked(q, points, list(points))[:4], 1)
    ]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_rows_give_all_candidates(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], "a", 1), (2, [1.0], "a", 1)], VECTORS)
    assert [r.vec_id for r in pivot_join.nearest_rows(rows, F.lit(True)).orderBy("query_id").collect()] == [2, 1]
    assert pivot_join.nearest_rows(rows.limit(0), F.lit(True)).count() == 0


def test_far_candidates_are_not_sent():
    # Two cells of queries, ten times their radius apart; each has three candidates at its pivot.
    gaps = np.array([[0.0, 10.0], [10.0, 0.0]])
    reach = pivot_join.search_radius(np.array([1.0, 1.0]), gaps, np.array([0] * 3 + [1] * 3), np.full(6, 0.5), 2)
    assert reach.tolist() == [1.5, 1.5]
    assert pivot_join.search_radius(np.array([1.0]), gaps[:1], np.array([0, 1]), np.zeros(2), 2).tolist() == [np.inf]


def test_cells_are_grouped_until_they_fill_a_comparison(monkeypatch):
    monkeypatch.setattr(pivot_join, "ASKING", 10)
    gaps = np.abs(np.subtract.outer([0.0, 5.0, 1.0, 6.0], [0.0, 5.0, 1.0, 6.0]))
    assert pivot_join.group_cells(np.array([6, 6, 6, 6]), gaps).tolist() == [0, 1, 0, 1]
    assert pivot_join.group_cells(np.array([40, 1, 1, 1]), gaps).tolist() == [0, 1, 1, 1]


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 20)  # so that the tree has many leaves
    rows = clusters(300) + [(3000, [1.0] * 6, None, 1)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, 3, 2)
    points = usable([r for r in rows if r[2] is not None])
    expected = []
    for anchor in (p for p in points if p % 10 == 0):
        same = [o for o in points if points[o][1] == points[anchor][1]]
        rest = ranked(anchor, points, [o for o in points if points[o][1] != points[anchor][1]])
        for high, positive in ranked(anchor, points, same)[:3]:
            fits = [(s, o) for s, o in rest if 80 * high <= 100 * s <= 100 * high][:2]
            expected += [(anchor, positive, rank, o, high, s) for rank, (s, o) in enumerate(fits, 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_of_an_empty_table(spark):
    rows = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(rows, F.lit(True)).count() == 0


def test_rings_leave_out_far_leaves_and_lose_no_point():
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(20, 1, 5)) * 20 + rng.normal(size=(20, 50, 5))).reshape(-1, 5)
    tree = SplitTree(points[::3], 20)
    tree.widen(points)
    leaf, away = tree.leaf_of(points), point_blocks.distances(points[:100], points)
    near, far = np.full(100, 2.0), np.full(100, 4.0)
    row, reached = tree.reached(points[:100], near - 1e-6, far + 1e-6)
    visits = set(zip(row.tolist(), reached.tolist()))
    assert visits >= {(q, int(leaf[p])) for q, p in zip(*np.nonzero((away >= 2) & (away <= 4)))}
    assert len(visits) < 0.3 * 100 * tree.leaves


def test_products_are_exact_beyond_floating_point():
    left, right = np.array([[2**30 + 1, 3]]), np.array([[2**30 + 1, 1], [1, 1]])
    assert point_blocks.inner_products(left, right).tolist() == [[(2**30 + 1) ** 2 + 3, 2**30 + 4]]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:k] + long_[k + 1 :] == short for k in range(len(long_)))


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(6)
    base = ["".join(rng.choices("abcé", k=7)) for _ in range(60)] + ["letters", "letterss", "lettersss", "aaaaaaa", "aaaaaaaa"]
    counts = Counter({w: 5 * 6 ** (k % 4) for k, w in enumerate(base)}) + Counter({"short": 90, "seldom": 4})
    words = spark.createDataFrame([(w,) for w in counts.elements()] + [(None,)], "word string")
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in kept if one_letter_apart(w, o)] for w in kept}
    best = {w: min(near[w], key=lambda o: (-kept[o], o)) for w in kept if near[w]}
    form = {w: o for w, o in best.items() if kept[o] >= 5 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert any(form.get(f) for f in form.values())
    assert {tuple(r) for r in spelling_variants.spelling_variants(words).collect()} == expected
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(words, least_letters=5)


def test_changed_letters_keep_a_signature(spark):
    """Every possible single change of a word is found, wherever it is."""
    word = "abcabd"
    changed = {word[:k] + x + word[k + j :] for k, j, x in itertools.product(range(7), (0, 1), ("", "a", "z"))} - {word}
    changed = {w for w in changed if len(w) >= 6}
    words = spark.createDataFrame([(w, 5) for w in {word, *changed}], "word string, n long")
    pairs = spelling_variants.near_words(words).filter((F.col("word") == word) | (F.col("other") == word)).collect()
    assert len(pairs) == len(changed) == len({(r.word, r.other) for r in pairs})


def test_signatures_are_not_broadcast(spark, capsys):
    """A word has many signatures, so they may be too many for one machine where the words are not."""
    words = spark.createDataFrame([("letter", 5), ("letters", 5)], "word string, n long")
    spelling_variants.near_words(stage_table(words, "words")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ABé É-x9y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.text_words(docs).collect()] == ["abé", "É", "x", "y"]
