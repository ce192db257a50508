"""Reduce the edges found within a task to a smaller set with the same connected components."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Vectorised union-find over node indices that processes edges in batches."""

    def __init__(self, num_nodes: int) -> None:
        self._roots = np.arange(num_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left = self._roots[left]
            right = self._roots[right]
            if not (roots_differ := left != right).any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def lowest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum of ``ids`` within each node's connected component."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._roots, ids)
        return min_ids[self._roots]
