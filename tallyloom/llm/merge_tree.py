"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf stores a pair's rank and position, and each internal node stores the minimum of its children, so the root
identifies the leftmost merge with the lowest rank. A merge updates three leaves and their paths to the root, so a word
of n symbols takes O(n log n) steps. Words of similar length have trees of the same shape and are processed in
vectorized batches, with a scalar fallback when too few words remain in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyloom.llm.batches import expand_run_lengths, sizes_to_offsets

LEAVES_PER_BATCH = 1 << 16
MIN_VECTORIZED_WORDS = 12

Index = np.ndarray | int
ArrayBuffer = np.ndarray | memoryview


class MergeTable:
    """BPE merge rules, given as ``(left, right, merged)`` ids in rank order, for a vocabulary of size ``n_ids``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_ids: int):
        # ``blank`` is a sentinel id that pads both ends of each word and replaces symbols removed by a merge.
        self.blank, self.no_rank = n_ids, len(merges)
        self.rank_of = {
            self._pair(left, right): rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self.rank_of[self._pair(self.blank, self.blank)] = self.no_rank
        self.pairs, self.ranks = np.array(sorted(self.rank_of.items())).T.copy()
        self.merged = np.array([merged for _, _, merged in merges], np.int64)

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words until no mergeable pair remains. Return the tokens and word offsets."""
        offsets = sizes_to_offsets(lengths)
        result = symbols.astype(np.int64)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            batch_size = max(1, LEAVES_PER_BATCH >> depth)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                row, col = expand_run_lengths(lengths[batch])
                source_indices = offsets[batch][row] + col
                grid = np.full((len(batch), 1 << depth), self.blank)
                grid[row, col + 1] = result[source_indices]
                result[source_indices] = self._merge_rows(grid, depth)[row, col + 1]
        is_token = result != self.blank
        return result[is_token], sizes_to_offsets(is_token)[offsets]

    def _pair(self, left: Index, right: Index) -> Index:
        return left * (self.blank + 1) + right

    def _rank(self, left: Index, right: Index) -> np.ndarray:
        pairs = self._pair(left, right)
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], self.no_rank)

    def _merge_rows(self, grid: np.ndarray, depth: int) -> np.ndarray:
        symbols = np.append(grid, self.blank)
        indices = np.arange(grid.size + 1)
        buffers = (self.merged, symbols, indices + 1, indices - 1)
        trees = _RankTrees(
            self._rank(symbols[:-1], symbols[1:]).reshape(grid.shape), depth
        )
        active_rows = np.arange(len(grid))
        while (
            len(active_rows := active_rows[trees.lowest(active_rows)[0] < self.no_rank])
            >= MIN_VECTORIZED_WORDS
        ):
            for positions, left, right in self._join(
                *trees.lowest(active_rows), *buffers
            ):
                trees.update(positions, self._rank(left, right))
        # Scalar reads are several times faster through memoryviews.
        views = list(map(memoryview, buffers))
        for row in active_rows.tolist():
            while (root := trees.lowest_of(row))[0] < self.no_rank:
                for position, left, right in self._join(*root, *views):
                    trees.update_one(
                        position,
                        self.rank_of.get(self._pair(left, right), self.no_rank),
                    )
        return symbols[:-1].reshape(grid.shape)

    def _join(
        self,
        rank: Index,
        position: Index,
        merged: ArrayBuffer,
        symbols: ArrayBuffer,
        next_links: ArrayBuffer,
        prev_links: ArrayBuffer,
    ) -> list[tuple[Index, Index, Index]]:
        """Merge the pair at ``position`` (a scalar, or one per word). Return the three changed positions and pairs."""
        prev_pos = prev_links[position]
        removed_pos = next_links[position]
        token = merged[rank]
        next_pos = next_links[removed_pos]
        symbols[position], symbols[removed_pos] = token, self.blank
        next_links[position], prev_links[next_pos] = next_pos, position
        return [
            (removed_pos, self.blank, self.blank),
            (position, token, symbols[next_pos]),
            (prev_pos, symbols[prev_pos], token),
        ]


class _RankTrees:
    """One segment tree per row of ``2 ** depth`` ranks. Node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, ranks: np.ndarray, depth: int):
        self.depth = depth
        self.width = 1 << depth
        self.levels = np.arange(depth + 1)
        self.nodes = np.empty((len(ranks), 2 * self.width), np.int64)
        self.nodes[:, self.width :] = ranks << depth | np.arange(self.width)
        for size in self.width >> self.levels[1:]:
            children = self.nodes[:, 2 * size : 4 * size]
            self.nodes[:, size : 2 * size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.view = memoryview(self.nodes.ravel())

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimum rank and its leftmost position, as a flat index across all rows."""
        ranks, cols = np.divmod(self.nodes[rows, 1], self.width)
        return ranks, rows * self.width + cols

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Set one leaf per row and recompute its ancestors as the running minimum of the leaf and path siblings."""
        rows, cols = np.divmod(positions, self.width)
        path = rows[:, None] * (2 * self.width) + (
            (self.width + cols)[:, None] >> self.levels
        )
        candidates = np.empty_like(path)
        candidates[:, 0], candidates[:, 1:] = (
            ranks << self.depth | cols,
            self.nodes.take(path[:, :-1] ^ 1),
        )
        self.nodes.put(path, np.minimum.accumulate(candidates, axis=1))

    def lowest_of(self, row: int) -> tuple[int, int]:
        """Return a single row's minimum rank and its position. Scalar version of ``lowest``."""
        rank, col = divmod(self.view[2 * row * self.width + 1], self.width)
        return rank, row * self.width + col

    def update_one(self, position: int, rank: int) -> None:
        """Set a single leaf, stopping at the first unchanged ancestor. Scalar version of ``update``."""
        row, col = divmod(position, self.width)
        nodes = self.view
        base = 2 * row * self.width
        node = self.width + col
        value = rank << self.depth | col
        while node and nodes[base + node] != value:
            nodes[base + node] = value
            node, value = node >> 1, min(value, nodes[base + (node ^ 1)])
