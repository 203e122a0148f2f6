"""Best-first (leaf-wise) tree growth, with one pass over the data per level rather than per split."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tallyloom.learning.histograms import (
    COUNT,
    RESIDUAL,
    WEIGHT,
    Branch,
    SplitResult,
    SplitRule,
)
from tallyloom.learning.learners import Booster

# A tree is an array of nodes. The root is node 0, and the kth split creates nodes 2k - 1 and 2k. ``left`` is 0 for
# leaves. ``slot`` identifies the split rule's bin or one-hot feature, and ``threshold`` is the bin's upper bound.
NODE_DTYPE = np.dtype(
    [(name, "<i4") for name in ("parent", "left", "column", "slot")]
    + [(name, "<f8") for name in ("threshold", "gain", "residual", "weight", "value")]
    + [("n_rows", "<i8"), ("missing_left", "?")]
)


class _Split(NamedTuple):
    gain: float
    left: int
    rule: SplitRule


class TreeLevel(NamedTuple):
    """A tree's ``frontier`` (the nodes whose histograms are needed next) and the ``branches`` leading to it.

    ``siblings`` holds (parent, smaller child, larger child) tuples. Only the smaller child's histogram is aggregated
    from rows; the larger child's is derived by subtracting it from the parent's.
    """

    frontier: Sequence[int] = (0,)
    branches: Sequence[Branch] = ()
    siblings: Sequence[tuple[int, int, int]] = ()

    @property
    def summed(self) -> dict[int, int]:
        """The nodes to aggregate directly from rows, each mapped to its parent. The root maps to itself."""
        return {smaller: parent for parent, smaller, _ in self.siblings} or {0: 0}

    def complete(self, histograms: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Return the frontier histograms derivable from the ``histograms`` of some aggregated nodes and their parents."""
        derived = {
            larger: histograms[parent] - histograms[smaller]
            for parent, smaller, larger in self.siblings
            if smaller in histograms
        }
        return {
            node: histogram
            for node, histogram in (histograms | derived).items()
            if node in self.frontier
        }


class TreeGrower:
    """Tracks a partially grown tree and its next ``level``. The tree is finished when the frontier is empty.

    After each level, best-first growth is simulated on the splits found so far. New splits can only move these later in
    the order, so a split that is not selected now never will be, and only the children of selected splits are explored.
    Once no such children remain, the result is identical to splitting one leaf at a time.
    """

    def __init__(self, learner: Booster):
        self.learner = learner
        self.level = TreeLevel()
        self.max_levels_left = learner.leaves - 1
        self._sums: dict[int, np.ndarray] = {}
        self._splits: dict[int, _Split] = {}
        self._opened: set[int] = set()

    @property
    def n_open_rows(self) -> float:
        """The number of sampled rows in the frontier, or infinity until the root has been counted."""
        return (
            sum(self._sums[node][COUNT] for node in self.level.frontier)
            if self._sums
            else math.inf
        )

    def record(
        self, split_results: Mapping[int, SplitResult], max_opened: int | None = None
    ) -> None:
        """Record the split result of each frontier node and advance the frontier.

        If ``max_opened`` is set, at most that many splits are expanded and the rest are deferred. This takes more
        levels but explores fewer nodes that end up unused.
        """
        self.max_levels_left -= 1
        for node in self.level.frontier:
            self._sums[node], split = split_results[node]
            if split:
                (gain, rule, right_sums), left = split, len(self._sums)
                self._splits[node] = _Split(gain, left, rule)
                self._sums |= {
                    left: self._sums[node] - right_sums,
                    left + 1: right_sums,
                }

        def row_count(node: int) -> float:
            return self._sums[node][COUNT]

        def has_splittable_child(node: int) -> bool:
            return (
                max(row_count(self._splits[node].left + side) for side in (0, 1))
                >= 2 * self.learner.min_leaf_rows
            )

        # The children of the tree's last split are never split, so they need no histograms.
        candidates = [
            node
            for node in self._best_first(self.learner.leaves - 2)
            if node not in self._opened
        ]
        expanded = sorted(list(filter(has_splittable_child, candidates))[:max_opened])
        self._opened.update(expanded)
        new_branches = [
            (node, self._splits[node].left, self._splits[node].rule)
            for node in expanded
        ]
        children = [left + side for _, left, _ in new_branches for side in (0, 1)]
        frontier = [
            child
            for child in children
            if row_count(child) >= 2 * self.learner.min_leaf_rows
        ]
        siblings = [
            (node, *sorted((left, left + 1), key=row_count))
            for node, left, _ in new_branches
        ]
        self.level = TreeLevel(
            frontier, [*self.level.branches, *new_branches], siblings
        )

    def tree(self) -> np.ndarray:
        """Build the finished tree, leaving its thresholds unset."""
        split_order = self._best_first(self.learner.leaves - 1)
        nodes = [
            0,
            *(
                self._splits[node].left + side
                for node in split_order
                for side in (0, 1)
            ),
        ]
        sums = np.array([self._sums[node] for node in nodes]).T
        node_to_index = {n: i for i, n in enumerate(nodes)}
        tree = np.zeros(len(nodes), NODE_DTYPE)
        tree["residual"], tree["n_rows"], tree["weight"] = sums[
            [RESIDUAL, COUNT, WEIGHT]
        ]
        regularized_weights = sums[WEIGHT] + self.learner.l2
        tree["value"] = (
            self.learner.rate
            * sums[RESIDUAL]
            / np.where(regularized_weights > 0, regularized_weights, np.inf)
        )
        tree["parent"] = [
            -1,
            *(node_to_index[node] for node in split_order for _ in (0, 1)),
        ]
        rules = tree[["gain", "left", "column", "slot", "missing_left"]]
        for node in split_order:
            gain, left, rule = self._splits[node]
            rules[node_to_index[node]] = (gain, node_to_index[left], *rule)
        return tree

    def _best_first(self, n_splits: int) -> list[int]:
        """Return up to ``n_splits`` nodes with known splits, in best-first order. Ties in gain go to the older leaf."""
        split_order = []
        heap = [(0.0, 0, 0)] if self._splits else []
        while heap and len(split_order) < n_splits:
            split_order.append(heapq.heappop(heap)[-1])
            left = self._splits[split_order[-1]].left
            for child in self._splits.keys() & {left, left + 1}:
                heapq.heappush(
                    heap, (-self._splits[child].gain, len(split_order), child)
                )
        return split_order


def get_branches(tree: np.ndarray) -> list[Branch]:
    """Return the splits of a finished tree, with parents before their children."""
    nodes = enumerate(tree[["left", "column", "slot", "missing_left"]].tolist())
    return [(node, left, tuple(rule)) for node, (left, *rule) in nodes if left]
