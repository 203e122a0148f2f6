"""Sliding-window SimHash and multi-index search for fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyloom.llm.batches import slice_by_size, expand_run_lengths, sizes_to_offsets

N_BLOCKS, BLOCK_VALUES = 4, 1 << 16
PAIRS_PER_STEP = 1 << 20


class SimHashPrefixSums:
    """Per-bit prefix sums of feature hashes, which give the SimHash of any window with one subtraction.

    The 64 counters use the smallest dtype that fits ``max_window`` and are summed as packed machine words. They can
    overflow into each other, but the carries cancel on subtraction as long as the window's true counts fit the dtype.
    """

    def __init__(self, features: np.ndarray, max_window: int):
        self.counter = np.min_scalar_type(max_window)
        bits = np.unpackbits(features.view(np.uint8), bitorder="little").astype(
            self.counter, copy=False
        )
        self.totals = np.zeros(
            (len(features) + 1, 8 * self.counter.itemsize), np.uint64
        )
        np.cumsum(bits.reshape(-1, 64).view(np.uint64), axis=0, out=self.totals[1:])

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the SimHash of each window of ``window_size`` features, setting each bit by strict majority vote."""
        counts = (self.totals[window_size:] - self.totals[:-window_size]).view(
            self.counter
        )
        return np.packbits(counts > window_size // 2, bitorder="little").view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four 16-bit blocks. In any match, at least one block differs by at most a quarter of
    the radius, so each fingerprint is indexed under all block values within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        self.tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T:
            keys = (block[:, None] ^ masks).ravel()
            sizes = np.bincount(keys, minlength=BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(masks)).astype(
                np.min_scalar_type(len(fingerprints))
            )
            self.tables.append(
                (
                    sizes > 0,
                    sizes_to_offsets(sizes).astype(np.min_scalar_type(len(keys))),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching (query indices, fingerprint indices) in bounded batches. Pairs are not deduplicated."""
        blocks = queries.view(np.uint16).reshape(-1, N_BLOCKS).T
        for block, (is_occupied, offsets, postings) in zip(blocks, self.tables):
            active_queries = np.flatnonzero(is_occupied.take(block))
            keys = block[active_queries].astype(np.int64)
            starts = offsets[keys].astype(np.int64)
            sizes = offsets[keys + 1] - starts
            for batch in slice_by_size(sizes, PAIRS_PER_STEP):
                run_idx, position = expand_run_lengths(sizes[batch])
                query_idx = active_queries[batch][run_idx]
                candidate_idx = postings[starts[batch][run_idx] + position]
                distances = np.bitwise_count(
                    queries[query_idx] ^ self.fingerprints.take(candidate_idx)
                )
                if len(matches := np.flatnonzero(distances <= self.radius)):
                    yield query_idx[matches], candidate_idx[matches]
