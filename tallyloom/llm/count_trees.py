"""Hash-consed segment trees over term ids, with pairwise cost sums that evaluate each distinct node pair once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Sentinel count for the leaves that pad a tree to a power of two.
PADDING_VALUE = -1


class CountForest:
    """One segment tree per row of ``counts``. Identical subtrees are deduplicated within and across trees.

    ``leaves`` holds the distinct counts, and ``levels`` holds the two children of every node, bottom level first.
    """

    def __init__(self, counts: np.ndarray):
        n_terms = counts.shape[1]
        padded = np.pad(
            counts,
            [(0, 0), (0, (1 << (n_terms - 1).bit_length()) - n_terms)],
            constant_values=PADDING_VALUE,
        )
        self.leaves, nodes = _factorize(padded)
        self.levels: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            children, nodes = _factorize_pairs(nodes[:, ::2], nodes[:, 1::2])
            self.levels.append(children)
        self.roots = nodes[:, 0]

    def total(
        self,
        tree_a: int,
        tree_b: int,
        cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Sum ``cost_fn`` over all term ids, passing it the two trees' leaves as indices into ``leaves``.

        Both trees are traversed together, one level at a time. Duplicate node pairs are evaluated once and their sum
        is reused, so the work scales with the number of distinct pairs rather than the number of terms.
        """

        def sum_subtrees(
            height: int, nodes_a: np.ndarray, nodes_b: np.ndarray
        ) -> np.ndarray:
            if height == 0:
                return cost_fn(nodes_a, nodes_b)
            children = self.levels[height - 1]
            unique_pairs, pair_codes = _factorize_pairs(
                children[:, nodes_a], children[:, nodes_b]
            )
            return sum_subtrees(height - 1, *unique_pairs)[pair_codes].sum(axis=0)

        return sum_subtrees(
            len(self.levels), self.roots[[tree_a]], self.roots[[tree_b]]
        )[0]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values`` using a hash table, returning the distinct values and each value's code."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.int64
    ).reshape(values.shape)


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    uniques, codes = _factorize(left << 32 | right)
    return np.stack([uniques >> 32, uniques & 0xFFFFFFFF]), codes
