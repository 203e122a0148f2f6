"""Per-task tree building: aggregate gradients into histograms by node and slot, and find the best splits.

A node's histogram has shape (statistic, slot). The statistics are the residual, the row count and, if rows have
non-uniform weights, the weight. The last statistic can therefore always be used as the weight.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

from tallyloom.learning.binning import BinnedBlock
from tallyloom.learning.features import FeatureLayout
from tallyloom.learning.learners import Booster

RESIDUAL, COUNT, WEIGHT = 0, 1, -1
# Gains below this fraction of the node's score are treated as rounding error.
NOISE = 1e-12
# Each row's cells are stored in fixed-length runs and accumulated in chunks that fit in the CPU cache.
RUN_CELLS, PORTION_CELLS = 8, 1 << 14
# Once a node holds this fraction of a column group's rows, a full scan in slot order is cheaper than row lookups.
SWEEP_SHARE = 0.5
# Number of dense columns (one slot per row) to cache, since trees repeatedly split on the same few columns.
KEPT_COLUMNS = 64

# (column, slot, whether missing values go left). Higher bins go right; in a bundle, only the matching flag does.
SplitRule = tuple[int, int, bool]
# (parent node, left child, split rule). The right child is the left child + 1.
Branch = tuple[int, int, SplitRule]
# (node totals, best split). The split is (gain, rule, right child totals), or None if the node cannot be split.
SplitResult = tuple[np.ndarray, tuple[float, SplitRule, np.ndarray] | None]


class FeatureSubset:
    """A tree's histogram layout: the concatenated slots of the ``columns`` that contain a sampled feature."""

    def __init__(
        self, features: np.ndarray, layout: FeatureLayout, n_slots: np.ndarray
    ):
        columns, flags = layout.locate(features)
        self.shape = layout
        self.columns = np.unique(columns)
        sizes = n_slots[self.columns]
        self.starts = np.cumsum(sizes) - sizes
        self.size = int(sizes.sum())
        self.is_first = np.zeros(self.size, bool)
        self.is_first[self.starts] = True
        # Bundled columns come last, and only their sampled flags are split candidates.
        self.first_flag_slot = int(sizes[self.columns < layout.n_numbers].sum())
        self.is_usable = ~self.is_first
        self.is_usable[self.first_flag_slot :] = False
        self.is_usable[
            (self.starts[np.searchsorted(self.columns, columns)] + flags + 1)[
                flags >= 0
            ]
        ] = True


class ColumnGroup:
    """A subset of a block's ``columns``, with a row-major copy so that small nodes read only their own rows.

    Slots are numbered consecutively across columns, followed by ``RUN_CELLS`` slots that pad each row's last run.
    """

    def __init__(self, columns: np.ndarray, n_slots: np.ndarray, block: BinnedBlock):
        self.block = block = block.only(columns)
        self.keys = block.keys
        self.labels = block.labels
        self.folds = block.folds
        self.columns, sizes = columns, n_slots[columns]
        self.starts = np.cumsum(sizes) - sizes
        self.size = int(sizes.sum())
        self.left_out = self.starts + block.commonest[columns]
        slot_type, pair_type = (
            (np.uint16, np.uint32)
            if self.size + RUN_CELLS < 1 << 16
            else (np.uint32, np.uint64)
        )
        slots = self.starts.astype(slot_type).repeat(np.diff(block.offsets)[columns])
        slots += block.slots

        # Split the cells into spans that share a slot and do not cross a chunk boundary.
        is_span_start = np.empty(len(slots), bool)
        np.not_equal(slots[1:], slots[:-1], out=is_span_start[1:])
        is_span_start[::PORTION_CELLS] = True
        self.span_starts = np.flatnonzero(is_span_start)
        self.span_slots = slots.take(self.span_starts)

        n_cells = np.zeros(len(block.keys), np.intp)
        for start in range(0, len(slots), PORTION_CELLS):
            np.add.at(
                n_cells, block.rows[start : start + PORTION_CELLS].astype(np.intp), 1
            )
        n_runs = -(-n_cells // RUN_CELLS)
        padding = np.arange(len(n_runs), dtype=pair_type).repeat(
            n_runs * RUN_CELLS - n_cells
        )
        # Pack the row into the high bits and the slot into the low bits, so one sort yields row-major order.
        pairs = np.append(block.rows, padding)
        pairs <<= np.iinfo(slot_type).bits
        pairs[: len(slots)] |= slots
        pairs[len(slots) :] |= (
            self.size + np.arange(len(padding), dtype=pair_type) % RUN_CELLS
        )
        pairs.sort()
        self.n_runs = n_runs.astype(np.int32)
        self.runs = pairs.astype(slot_type).reshape(-1, RUN_CELLS)

    @cached_property
    def ends(self) -> np.ndarray:
        """The end offset of each row's runs."""
        return self.n_runs.cumsum()

    @cached_property
    def column(self) -> Callable[[int], np.ndarray]:
        """``BinnedBlock.column`` wrapped in an LRU cache."""
        return lru_cache(KEPT_COLUMNS)(self.block.column)

    def add_rows(
        self, rows: np.ndarray, values: Sequence[np.ndarray], sums: Sequence[np.ndarray]
    ) -> None:
        """Accumulate each array in ``values`` (aligned with ``rows``) into the matching ``sums`` by stored slot."""
        n_runs = self.n_runs.take(rows).astype(np.intp)
        runs = (self.ends.take(rows) - n_runs.cumsum()).repeat(n_runs)
        runs += np.arange(len(runs))
        # Unpickled arrays carry a copy of their dtype, and ``np.add.at`` is much slower unless both use the same object.
        values = [
            stat.repeat(n_runs).view(total.dtype) for stat, total in zip(values, sums)
        ]
        step = PORTION_CELLS // RUN_CELLS
        for chunk in (
            slice(start, start + step) for start in range(0, len(runs), step)
        ):
            slots = (
                self.runs.take(runs[chunk], axis=0, mode="clip").ravel().astype(np.intp)
            )
            for total, stat in zip(sums, values):
                np.add.at(total, slots, stat[chunk].repeat(RUN_CELLS))

    def add_all(self, values: Sequence[np.ndarray], sums: Sequence[np.ndarray]) -> None:
        """Apply ``add_rows`` to all rows, pre-aggregating each span of cells into a single update."""
        starts = range(0, len(self.block.rows), PORTION_CELLS)
        edges = [*self.span_starts.searchsorted(starts), len(self.span_starts)]
        for start, spans in zip(starts, map(slice, edges, edges[1:])):
            rows = self.block.rows[start : start + PORTION_CELLS].astype(np.intp)
            slots = self.span_slots[spans]
            offsets = self.span_starts[spans] - start
            for total, stat in zip(sums, values):
                np.add.at(
                    total, slots, np.add.reduceat(stat.take(rows, mode="clip"), offsets)
                )


class SampledRows:
    """The rows of a column group sampled for one tree. Rows with a count of 0 are excluded.

    ``compute_stats`` is called on all rows only for large nodes, so deep levels process just their own rows.
    """

    def __init__(
        self,
        group: ColumnGroup,
        compute_stats: Callable[[np.ndarray | slice], list[np.ndarray]],
        layout: FeatureLayout,
    ):
        self.sheet = group
        self.routing = RowPartitioner(len(group.keys), group.column, layout)
        self._statistics_of = compute_stats
        self._values = []
        self._is_drawn = None

    def add_node(self, node: int, sums: Sequence[np.ndarray]) -> list[complex]:
        """Accumulate a node's packed statistics into ``sums`` by stored slot, and return the node's totals."""
        in_node = self.routing.is_in(node)
        if not self._values and _is_large_node(in_node):
            statistics = self._statistics_of(slice(None))
            self._values, self._is_drawn = (
                _pack_as_complex(statistics),
                statistics[COUNT] > 0,
            )
        if self._values:
            in_node &= self._is_drawn
        if _is_large_node(in_node):
            values = [stat * in_node for stat in self._values] if node else self._values
            self.sheet.add_all(values, sums)
        else:
            rows, values = self._drawn_among(np.flatnonzero(in_node))
            self.sheet.add_rows(rows, values, sums)
        return [stat.sum() for stat in values]

    def _drawn_among(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        if self._values:
            return rows, [stat.take(rows) for stat in self._values]
        statistics = self._statistics_of(rows)
        sampled = np.flatnonzero(statistics[COUNT] > 0)
        return rows.take(sampled), [
            stat.take(sampled) for stat in _pack_as_complex(statistics)
        ]


def build_node_histograms(
    samples: Sequence[SampledRows],
    draw: FeatureSubset,
    branches: Sequence[Branch],
    nodes: Sequence[int],
    weighted: bool,
) -> np.ndarray:
    """Build a histogram for each of ``nodes`` in the tree defined by ``branches``, summed over ``samples``.

    All samples must have the same columns. Later calls with the same ``samples`` may add branches.
    """
    ancestors = _get_ancestor_branches(nodes, branches)
    group = samples[0].sheet
    for sample in samples:
        sample.routing.descend(ancestors)
    slots = slice(draw.size)
    if draw.size < group.size:
        shifts = group.starts[group.columns.searchsorted(draw.columns)] - draw.starts
        slots = np.arange(draw.size) + shifts.repeat(
            np.diff(draw.starts, append=draw.size)
        )
    histograms = np.empty((len(nodes), 2 + weighted, draw.size))
    for node, histogram in zip(nodes, histograms):
        sums = [
            np.zeros(group.size + RUN_CELLS, dtype)
            for dtype in (complex, float)[: 1 + weighted]
        ]
        totals = [0] * len(sums)
        for sample in samples:
            totals = list(map(operator.add, totals, sample.add_node(node, sums)))
            # Every column sums to the total, so the remainder belongs to the slot this column group does not store.
            for slot_sums, total in zip(sums, totals):
                slot_sums[sample.sheet.left_out] += total - np.add.reduceat(
                    slot_sums[: group.size], group.starts
                )
        for statistic, unpacked in zip(
            histogram, [sums[0].real, sums[0].imag, *sums[1:]]
        ):
            statistic[:] = unpacked[slots]
    return histograms


def _is_large_node(in_node: np.ndarray) -> bool:
    return np.count_nonzero(in_node) >= SWEEP_SHARE * len(in_node)


def _pack_as_complex(statistics: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Pack residual and count into one complex array so that both are accumulated in a single operation."""
    pairs = np.empty(len(statistics[COUNT]), complex)
    pairs.real, pairs.imag, *weights = statistics
    return [pairs, *weights]


@dataclass(frozen=True)
class PackedHistogram:
    """A ``node`` histogram in sparse form for the shuffle: a bitmap of the non-empty slots and their ``sums``."""

    node: int
    size: int
    bits: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, node: int, histogram: np.ndarray) -> PackedHistogram:
        """Pack a dense histogram, dropping its empty slots."""
        occupied = histogram[COUNT] > 0
        return cls(
            node,
            len(occupied),
            np.packbits(occupied),
            histogram.compress(occupied, axis=1),
        )

    def add_to(self, total: np.ndarray | None) -> np.ndarray:
        """Add the sums to the dense histogram ``total`` in place, or to a new one if it is None."""
        total = np.zeros((len(self.sums), self.size)) if total is None else total
        slots = np.flatnonzero(np.unpackbits(self.bits).view(bool))
        for statistic, sums in zip(total, self.sums):
            statistic[slots] += sums
        return total

    def __add__(self, other: PackedHistogram) -> PackedHistogram:
        return self.of(self.node, self.add_to(other.add_to(None)))


class RowPartitioner:
    """Track the tree node of each row in a block as a compact ID, so a split takes only a few scans of a small array."""

    def __init__(
        self,
        n_rows: int,
        get_column_slots: Callable[[int], np.ndarray],
        layout: FeatureLayout,
    ):
        self._slots_of = get_column_slots
        self._shape = layout
        self._marks = np.zeros(n_rows, np.uint8)
        self._mark_of = {0: 0}

    def descend(self, branches: Iterable[Branch]) -> RowPartitioner:
        """Route rows through the ``branches`` below their current nodes. Parents must precede their children."""
        for parent, left, (column, slot, missing_left) in branches:
            if parent in self._mark_of:
                slots = self._slots_of(column)
                new_id = len(self._mark_of)
                goes_right = (
                    slots > slot if column < self._shape.n_numbers else slots == slot
                )
                if not missing_left:
                    goes_right |= slots == 0
                goes_right &= self._marks == self._mark_of[parent]
                self._marks = np.maximum(
                    self._marks,
                    goes_right.view(np.uint8) * np.min_scalar_type(new_id).type(new_id),
                )
                self._mark_of[left], self._mark_of[left + 1] = (
                    self._mark_of.pop(parent),
                    new_id,
                )
        return self

    def is_in(self, node: int) -> np.ndarray:
        """Return a boolean mask of the rows in ``node``."""
        return self._marks == self._mark_of[node]

    def look_up(self, node_values: np.ndarray) -> np.ndarray:
        """Return the entry of ``node_values`` for each row's node."""
        return node_values[sorted(self._mark_of, key=self._mark_of.get)].take(
            self._marks
        )


def _get_ancestor_branches(
    nodes: Iterable[int], branches: Sequence[Branch]
) -> list[Branch]:
    path_nodes, ancestors = set(nodes), set()
    for parent, left, _ in reversed(branches):
        if left in path_nodes or left + 1 in path_nodes:
            path_nodes.add(parent)
            ancestors.add(parent)
    return [branch for branch in branches if branch[0] in ancestors]


def best_split(
    histogram: np.ndarray, draw: FeatureSubset, learner: Booster
) -> SplitResult:
    """Find a node's highest-gain split across all sampled features, thresholds and missing-value directions.

    Ties go to the first feature and threshold. If the node has no missing values, they default to the larger child.
    """
    totals = histogram[:, : draw.starts[1] if len(draw.starts) > 1 else None].sum(
        axis=1
    )
    slots = np.flatnonzero((histogram[COUNT] > 0) | draw.is_first)
    sums = histogram.take(slots, axis=1)
    offsets = slots.searchsorted(draw.starts)

    # Subtracting the node total from each column's first slot makes it sum to zero, so one cumsum covers all columns.
    missing = sums.take(offsets, axis=1).repeat(
        np.append(offsets[1:], len(slots)) - offsets, axis=1
    )
    sums[:, offsets] -= totals[:, None]
    right_sums = -sums.cumsum(axis=1)
    flags = slice(slots.searchsorted(draw.first_flag_slot), None)
    right_sums[:, flags], missing[:, flags] = sums[:, flags], 0

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return np.square(node_sums[RESIDUAL]) / (
            node_sums[WEIGHT] + (learner.l2 or NOISE**2)
        )

    def score_split(right: np.ndarray) -> np.ndarray:
        left = totals[:, None] - right
        return (score_node(left) + score_node(right)) * (
            np.minimum(left[COUNT], right[COUNT]) >= learner.min_leaf_rows
        )

    missing_left_scores = score_split(right_sums)
    missing_right_scores = score_split(right_sums + missing)
    split_scores = np.maximum(
        missing_left_scores, missing_right_scores
    ) * draw.is_usable.take(slots)
    best = split_scores.argmax()
    parent_score = score_node(totals)
    gain = float(split_scores[best] - parent_score)
    if not gain > max(learner.min_gain, NOISE * parent_score):
        return totals, None

    column_index = draw.starts.searchsorted(slots[best], "right") - 1
    slot = slots[best]
    missing_left = missing_left_scores[best] >= missing_right_scores[best]
    if slot < draw.first_flag_slot and missing[COUNT, best] == 0:
        missing_left = 2 * right_sums[COUNT, best] <= totals[COUNT]
    if right_sums[COUNT, best] == 0:
        # Only missing values go right, so values higher than any seen in this node should also go left.
        slot = np.append(draw.starts, draw.size)[column_index + 1] - 1
    rule = (
        int(draw.columns[column_index]),
        int(slot - draw.starts[column_index]),
        bool(missing_left),
    )
    return totals, (
        gain,
        rule,
        right_sums[:, best] + (0 if missing_left else missing[:, best]),
    )
