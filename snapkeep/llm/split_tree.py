"""A multiway tree over points that tells which leaves can hold points at given distances.

Each node has several split points, and a point goes to the nearest one
(geometric near-neighbour access tree).  Every split point keeps the range of
its distances to the points below each of its siblings.  A search compares
these ranges with the rings it looks for and leaves out siblings that no ring
reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from snapkeep.llm.point_blocks import distances

SPLITS = 8


class SplitTree:
    """Nodes in order of creation; ``below`` names a child node or, as -1 - n, leaf n."""

    def __init__(self, sample: np.ndarray, leaf: int):
        """Split ``sample`` until no more than ``leaf`` of it, or equal points only, are together."""
        self.centres: list[np.ndarray] = []
        self.below: list[np.ndarray] = []
        self.leaves = 0
        self.root = self._grow(sample, leaf)
        self.least = np.full((len(self.centres), SPLITS, SPLITS), np.inf)
        self.most = np.full((len(self.centres), SPLITS, SPLITS), -np.inf)

    def _grow(self, sample: np.ndarray, leaf: int) -> int:
        centres = spread_points(sample) if len(sample) > leaf else sample[:0]
        if len(centres) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.below.append(np.zeros(len(centres), np.int64))
        nearest = distances(sample, centres).argmin(axis=1)
        for child in range(len(centres)):
            self.below[node][child] = self._grow(sample[nearest == child], leaf)
        return node

    def descend(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, rows, distances to its split points, nearest one) for each node that points pass."""
        waiting = [(self.root, np.arange(len(points)))] if self.root >= 0 else []
        while waiting:
            node, rows = waiting.pop()
            away = distances(points[rows], self.centres[node])
            nearest = away.argmin(axis=1)
            yield node, rows, away, nearest
            for child in np.unique(nearest):
                if self.below[node][child] >= 0:
                    waiting.append((int(self.below[node][child]), rows[nearest == child]))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(points), np.int32)
        for node, rows, _, nearest in self.descend(points):
            leaf[rows] = -1 - self.below[node][nearest]
        return leaf

    def widen(self, points: np.ndarray) -> None:
        """Extend the ranges so that they cover ``points``."""
        for node, _, away, nearest in self.descend(points):
            for child in np.unique(nearest):
                here, size = away[nearest == child], away.shape[1]
                self.least[node, :size, child] = np.minimum(self.least[node, :size, child], here.min(axis=0))
                self.most[node, :size, child] = np.maximum(self.most[node, :size, child], here.max(axis=0))

    def reached(self, points: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf): leaves that may hold something between ``near`` and ``far`` of each point."""
        if self.root < 0:
            return np.arange(len(points)), np.zeros(len(points), np.int64)
        waiting, found = [(self.root, np.arange(len(points)))], []
        while waiting:
            node, rows = waiting.pop()
            away, size = distances(points[rows], self.centres[node])[:, :, None], len(self.centres[node])
            least, most = self.least[node, :size, :size], self.most[node, :size, :size]
            # What lies below a sibling is at most the sum, at least the difference of two sides away.
            closest = np.maximum(away - most, least - away).max(axis=1)
            farthest = (away + most).min(axis=1)
            open_ = (closest <= far[rows, None]) & (farthest >= near[rows, None]) & (most[0] >= 0)
            for child in range(size):
                went = rows[open_[:, child]]
                if self.below[node][child] >= 0:
                    waiting.append((int(self.below[node][child]), went))
                else:
                    found.append((went, np.full(len(went), -1 - self.below[node][child])))
        return tuple(np.concatenate(part) for part in zip(*found))


def spread_points(sample: np.ndarray) -> np.ndarray:
    """Up to SPLITS different points, each as far as possible from those before it."""
    chosen, away = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < SPLITS:
        farthest = int(away.argmax())
        if not (sample[farthest] != sample[chosen]).any(axis=1).all():
            break
        chosen.append(farthest)
        away = np.minimum(away, distances(sample, sample[farthest : farthest + 1])[:, 0])
    return sample[chosen]
