"""Gradient boosting on Spark: trains any number of fits together, one tree at a time, sharing passes over the data.

In each pass, every task aggregates its rows' gradients into histograms, keyed by fit and node, for the smaller node of
each sibling pair. These are reduced across the cluster, and the larger sibling is derived by subtraction from the
parent. The tasks that hold the totals select the splits, and only the splits are collected. If the histograms are small
in total, they are collected instead, which saves one shuffle per pass. Their size depends on the bins, not on the rows.
Once the rows in a tree's frontier are smaller than its histograms and fit in one partition, one task finishes the tree.
If a tree's sampled columns fit in one partition from the start, a single task streams them and grows trees in sequence.

The rows are cached once and stay in their partitions, and the passes for a tree read only its sampled columns.
Each fit's current outputs are co-partitioned with the rows and checkpointed periodically, so losing an executor costs
only a few trees.

Gradients are quantized to multiples of a power of two, chosen so that all their sums are exact. Summation order is
therefore irrelevant, and a fit produces the same trees on any cluster, whether trained alone or with other fits.

This is the library's only use of RDDs: with DataFrames, each of the thousands of short passes over the same cached
state would be planned again, which doubles their cost.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, lru_cache, partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from tallyloom.learning import binning
from tallyloom.learning.binning import Bins, BinnedBlock, join_blocks, deserialize_block
from tallyloom.learning.ensembles import Ensemble
from tallyloom.learning.features import FeatureLayout
from tallyloom.learning.growth import TreeGrower, TreeLevel, get_branches
from tallyloom.learning.histograms import (
    KEPT_COLUMNS,
    SampledRows,
    FeatureSubset,
    SplitResult,
    PackedHistogram,
    RowPartitioner,
    ColumnGroup,
    best_split,
    build_node_histograms,
)
from tallyloom.learning.learners import Booster

# A step adds one tree to each fit, or up to this many when a single task grows whole trees.
LONE_STEP_TREES = 10
CHECKPOINT_STEPS = 25
# Maximum number of partial results that one task merges.
FAN_IN = 64
# Per-task limits. Fits that exceed them are deferred to the next batch.
TASK_FITS, TASK_HISTOGRAM_BYTES = 64, 512 << 20
# Collect a step's histograms to the driver if their total size over all fits, levels and partitions is at most this.
COLLECTED_HISTOGRAM_BYTES = 256 << 20
# Upper bounds on the size of a block's cell, and of a row's key, label, fold and output.
BINNED_CELL_BYTES, ROW_BYTES = 4, 28


class FitSpec(NamedTuple):
    """A learner, its holdout fold (if any), and the mean label of its training rows."""

    learner: Booster
    without: int | None
    mean_label: float


Trees = Sequence[np.ndarray]
# Fit index -> (a block's outputs, its summed training and holdout losses after each tree).
FitStates = dict[int, tuple[np.ndarray, np.ndarray]]
Shard = tuple[BinnedBlock | ColumnGroup, FitStates]
# (column group, (boosting round within the step, block ID, the block's fit states)).
SheetWithState = tuple[ColumnGroup, tuple[int, tuple[int, int], FitStates]]
# (fit index, node of its current tree).
HistogramKey = tuple[int, int]
# (node key, its histogram if it can be split, its best split).
NodeSplitResult = tuple[HistogramKey, PackedHistogram | None, SplitResult]


def train_boosted_trees(
    blocks: DataFrame,
    bins: Bins,
    fits: Sequence[FitSpec],
    initial_trees: Sequence[Trees],
    n_rows: int,
    gradient_bound: float,
    max_task_bytes: int,
) -> list[Ensemble]:
    """Train all ``fits`` on serialized blocks, warm-starting each from its ``initial_trees``.

    Gradient sums are assumed not to exceed ``gradient_bound``. If the cluster has more cores than partitions, the fits
    are split into groups, with one task per group and partition. No task gathers more than ``max_task_bytes`` of rows.
    """
    block_rdd = blocks.rdd
    n_fit_groups = max(
        1, block_rdd.context.defaultParallelism // block_rdd.getNumPartitions()
    )
    max_histogram_bytes = max(
        estimate_histogram_bytes(fit.learner, bins.shape, bins.n_slots) for fit in fits
    )
    batch_size = n_fit_groups * int(
        np.clip(TASK_HISTOGRAM_BYTES // max_histogram_bytes, 1, TASK_FITS)
    )
    quantum = 2.0 ** (math.ceil(math.log2(gradient_bound or 1)) - 52)
    binned_trees = [
        [_thresholds_to_bins(tree, bins) for tree in trees[: fit.learner.trees]]
        for fit, trees in zip(fits, initial_trees)
    ]
    ensembles = []
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(fits), batch_size)
    ):
        passes = _BoostingPasses(
            fits[batch],
            bins.shape,
            bins.n_slots,
            quantum,
            block_rdd.getNumPartitions(),
            max_task_bytes,
        )
        if (
            passes.n_partitions > 1
            and n_rows * passes.drawn_row_bytes(binned_trees[batch]) <= max_task_bytes
        ):
            passes = replace(passes, in_turns=True)
        for fit, (trees, losses) in zip(
            passes.fits,
            _run_boosting(passes, block_rdd, n_fit_groups, binned_trees[batch]),
        ):
            base, trees = fit.learner.base(fit.mean_label), [
                _bins_to_thresholds(tree, bins) for tree in trees
            ]
            ensembles.append(
                Ensemble(bins.shape, fit.learner.is_classifier, base, trees, losses)
            )
    return ensembles


@dataclass(frozen=True)
class _BoostingPasses:
    """Task-side operations for a batch of fits, each identified by its index in ``fits``.

    ``due`` maps each unfinished fit to the index of its next tree. ``in_turns`` enables sequential growth, used when
    one task can hold all rows of the columns sampled for one boosting round (one tree per fit).
    """

    fits: Sequence[FitSpec]
    shape: FeatureLayout
    n_slots: np.ndarray
    quantum: float
    n_partitions: int
    task_bytes: int
    in_turns: bool = False

    def start(
        self,
        initial_trees: Sequence[Trees],
        n_fit_groups: int,
        index: int,
        blocks: Iterable[BinnedBlock],
    ) -> Iterator[FitStates]:
        """Initialize each block's states for the partition's fit group and apply the ``initial_trees``."""
        fit_indices = range(index // self.n_partitions, len(self.fits), n_fit_groups)
        bases = {
            fit_idx: self.fits[fit_idx].learner.base(self.fits[fit_idx].mean_label)
            for fit_idx in fit_indices
        }
        for block in blocks:
            states = {
                fit_idx: (np.full(len(block.keys), base), np.zeros((0, 2)))
                for fit_idx, base in bases.items()
            }
            yield self.advance(dict(enumerate(initial_trees)), (block, states))

    def advance(self, trees: Mapping[int, Trees], shard: Shard) -> FitStates:
        """Return a block's states after applying the new ``trees``, which are keyed by fit."""
        block, states = shard[0], dict(shard[1])
        get_column = lru_cache(KEPT_COLUMNS)(block.column)
        for fit_idx in states.keys() & trees.keys():
            (outputs, *losses), fit = states[fit_idx], self.fits[fit_idx]
            is_held_out = _holdout_mask(block.folds, fit)
            row_subsets = np.flatnonzero(~is_held_out), np.flatnonzero(is_held_out)
            for tree in trees[fit_idx]:
                partitioner = RowPartitioner(
                    len(outputs), get_column, self.shape
                ).descend(get_branches(tree))
                outputs = outputs + partitioner.look_up(tree["value"])
                row_losses = fit.learner.losses(block.labels, outputs)
                losses.append([row_losses.take(rows).sum() for rows in row_subsets])
            states[fit_idx] = outputs, np.vstack(losses)
        return states

    def tally(
        self,
        due: Mapping[int, int],
        levels: Mapping[int, TreeLevel],
        shards: Iterable[Shard],
    ) -> Iterator[tuple[HistogramKey, PackedHistogram]]:
        """Yield one partition's histogram for each directly aggregated node, keyed by fit and parent node."""
        get_feature_subset, totals = cache(self._draw), {}
        for column_group, states in shards:
            for fit_idx in states.keys() & levels.keys():
                level = levels[fit_idx]
                tree = due[fit_idx]
                weighted = self.fits[fit_idx].learner.is_classifier
                rows = self._drawn_rows(fit_idx, tree, column_group, states[fit_idx][0])
                partials = build_node_histograms(
                    [rows],
                    get_feature_subset(fit_idx, tree),
                    level.branches,
                    list(level.summed),
                    weighted,
                )
                totals[fit_idx] = np.add(partials, totals.get(fit_idx, 0), out=partials)
        for fit_idx, histograms in totals.items():
            for (node, parent), histogram in zip(
                levels[fit_idx].summed.items(), histograms
            ):
                yield (fit_idx, parent), PackedHistogram.of(node, histogram)

    def choose(
        self,
        due: Mapping[int, int],
        levels: Mapping[int, TreeLevel],
        entries: Iterable[tuple],
    ) -> Iterator[NodeSplitResult]:
        """Find each frontier node's best split from the partial histograms and parent-level results in ``entries``."""
        parents = {
            (fit_idx, parent)
            for fit_idx, level in levels.items()
            for parent in level.summed.values()
        }
        totals = defaultdict(dict)
        for (fit_idx, parent), packed, *_ in entries:
            if (fit_idx, parent) in parents:
                totals[fit_idx][packed.node] = packed.add_to(
                    totals[fit_idx].get(packed.node)
                )
        for fit_idx, histograms in totals.items():
            feature_subset = self._draw(fit_idx, due[fit_idx])
            for node, histogram in levels[fit_idx].complete(histograms).items():
                split_result = best_split(
                    histogram, feature_subset, self.fits[fit_idx].learner
                )
                yield (fit_idx, node), split_result[1] and PackedHistogram.of(
                    node, histogram
                ), split_result

    def grow_alone(
        self, due: Mapping[int, int], n_trees: int, shards: Iterable[Shard]
    ) -> Iterator[tuple[int, Trees]]:
        """Grow the next trees on single-partition data, where local histograms are complete and need no reduce."""
        blocks, states = zip(*shards)
        columns, column_groups = None, blocks
        for fit_idx in states[0].keys() & due.keys():
            trees, current_states = [], states
            for tree in range(due[fit_idx], self.fits[fit_idx].learner.trees)[:n_trees]:
                if trees:
                    current_states = [
                        self.advance({fit_idx: trees[-1:]}, shard)
                        for shard in zip(column_groups, current_states)
                    ]
                feature_subset = self._draw(fit_idx, tree)
                if isinstance(blocks[0], BinnedBlock) and not np.array_equal(
                    feature_subset.columns, columns
                ):
                    columns, column_groups = feature_subset.columns, [
                        ColumnGroup(feature_subset.columns, self.n_slots, block)
                        for block in blocks
                    ]
                rows = [
                    (column_group, state[fit_idx][0])
                    for column_group, state in zip(column_groups, current_states)
                ]
                trees.append(
                    self._lone_tree(
                        fit_idx,
                        tree,
                        feature_subset,
                        TreeGrower(self.fits[fit_idx].learner),
                        rows,
                    )
                )
            yield fit_idx, trees

    def turns(self, due: Mapping[int, int]) -> list[dict[int, int]]:
        """Return the ``due`` mapping for each boosting round of a step."""
        pending = {
            fit_idx: range(tree, self.fits[fit_idx].learner.trees)[:LONE_STEP_TREES]
            for fit_idx, tree in due.items()
        }
        n_rounds = max(map(len, pending.values()))
        return [
            {
                fit_idx: trees[round_idx]
                for fit_idx, trees in pending.items()
                if round_idx < len(trees)
            }
            for round_idx in range(n_rounds)
        ]

    def lay_out_turn(
        self, rounds: Sequence[Mapping[int, int]], index: int, shards: Iterable[Shard]
    ) -> Iterator[SheetWithState]:
        """Build one partition's column groups for one of the ``rounds``. Only the first round includes the states."""
        round_idx, partition = divmod(index, self.n_partitions)
        columns = self.drawn_columns(rounds[round_idx])
        for block_idx, (block, states) in enumerate(shards):
            yield ColumnGroup(columns, self.n_slots, block), (
                round_idx,
                (partition, block_idx),
                {} if round_idx else states,
            )

    def grow_in_turns(
        self,
        rounds: Sequence[Mapping[int, int]],
        n_blocks: int,
        n_fit_groups: int,
        fit_group: int,
        entries: Iterable[SheetWithState],
    ) -> Iterable[tuple[int, Trees]]:
        """Grow a fit group's next trees. Each round runs as soon as all its column groups arrive, then frees them."""
        forests, buffered, outputs, next_round = (
            {fit_idx: [] for fit_idx in list(rounds[0])[fit_group::n_fit_groups]},
            {},
            {},
            0,
        )

        def grow_tree(
            fit_idx: int,
            tree: int,
            column_groups: Mapping[tuple[int, int], ColumnGroup],
        ) -> np.ndarray:
            rows = [
                (column_group, outputs[fit_idx, block_id])
                for block_id, column_group in column_groups.items()
            ]
            new_tree = self._lone_tree(
                fit_idx,
                tree,
                self._draw(fit_idx, tree),
                TreeGrower(self.fits[fit_idx].learner),
                rows,
            )
            for column_group, block_outputs in rows:
                block_outputs += (
                    RowPartitioner(len(block_outputs), column_group.column, self.shape)
                    .descend(get_branches(new_tree))
                    .look_up(new_tree["value"])
                )
            return new_tree

        for column_group, (round_idx, block_id, states) in entries:
            buffered.setdefault(round_idx, {})[block_id] = column_group
            outputs |= {
                (fit_idx, block_id): states[fit_idx][0].copy()
                for fit_idx in states.keys() & forests.keys()
            }
            while len(buffered.get(next_round, ())) == n_blocks:
                for fit_idx in forests.keys() & rounds[next_round].keys():
                    forests[fit_idx].append(
                        grow_tree(
                            fit_idx, rounds[next_round][fit_idx], buffered[next_round]
                        )
                    )
                del buffered[next_round]
                next_round += 1
        return forests.items()

    def drawn_row_bytes(self, initial_trees: Sequence[Trees]) -> int:
        """Return an upper bound on the size of a row, counting only the columns sampled for one boosting round."""
        distinct_fits = {
            (fit.learner.seed, fit.learner.feature_share, len(trees)): fit
            for fit, trees in zip(self.fits, initial_trees)
        }
        n_features = sum(
            len(fit.learner.draw_features(0, self.shape.width))
            for fit in distinct_fits.values()
        )
        return ROW_BYTES + BINNED_CELL_BYTES * min(n_features, self.shape.n_columns)

    def drawn_columns(self, due: Mapping[int, int]) -> np.ndarray:
        """Return the sorted union of the columns sampled for the next trees."""
        sampled_features = [
            self.fits[fit_idx].learner.draw_features(tree, self.shape.width)
            for fit_idx, tree in due.items()
        ]
        return np.unique(self.shape.locate(np.concatenate(sampled_features))[0])

    def pays_to_gather(self, fit_idx: int, tree: int, grower: TreeGrower) -> bool:
        """Check if the frontier's rows fit in one task, are no larger than the histograms, and may save passes."""
        frontier_bytes = grower.n_open_rows * (
            ROW_BYTES + BINNED_CELL_BYTES * len(self.drawn_columns({fit_idx: tree}))
        )
        histogram_bytes = self.n_partitions * estimate_histogram_bytes(
            grower.learner, self.shape, self.n_slots
        )
        return grower.max_levels_left > 2 and frontier_bytes <= min(
            self.task_bytes, histogram_bytes
        )

    def open_rows(
        self, due: Mapping[int, int], growers: Mapping[int, TreeGrower], shard: Shard
    ) -> Iterator[tuple[int, tuple[BinnedBlock, np.ndarray]]]:
        """For each fit, yield the sampled columns and the outputs of the shard's sampled rows in its frontier."""
        column_group, states = shard
        for fit_idx in states.keys() & growers.keys():
            level = growers[fit_idx].level
            outputs = states[fit_idx][0]
            partitioner = RowPartitioner(
                len(outputs), column_group.column, self.shape
            ).descend(level.branches)
            in_frontier = reduce(operator.or_, map(partitioner.is_in, level.frontier))
            row_mask = in_frontier & (
                self._counts(fit_idx, due[fit_idx], column_group) > 0
            )
            if row_mask.any():
                block = column_group.block.only(
                    self.drawn_columns({fit_idx: due[fit_idx]})
                ).where(row_mask)
                yield fit_idx, (block, outputs[row_mask])

    def finish(
        self,
        due: Mapping[int, int],
        growers: Mapping[int, TreeGrower],
        entries: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Finish a tree from ``entries``, which must be the output of ``open_rows`` for a single fit."""
        (fit_idx, *_), blocks = zip(*entries)
        feature_subset = self._draw(fit_idx, due[fit_idx])
        rows = [
            (ColumnGroup(feature_subset.columns, self.n_slots, block), outputs)
            for block, outputs in blocks
        ]
        yield fit_idx, self._lone_tree(
            fit_idx, due[fit_idx], feature_subset, growers[fit_idx], rows
        )

    def _lone_tree(
        self,
        fit_idx: int,
        tree: int,
        feature_subset: FeatureSubset,
        grower: TreeGrower,
        rows: Iterable[tuple[ColumnGroup, np.ndarray]],
    ) -> np.ndarray:
        samples, cached = [
            self._drawn_rows(fit_idx, tree, column_group, outputs)
            for column_group, outputs in rows
        ], {}
        while (level := grower.level).frontier:
            nodes = list(level.summed if cached else level.frontier)
            histograms = dict(
                zip(
                    nodes,
                    build_node_histograms(
                        samples,
                        feature_subset,
                        level.branches,
                        nodes,
                        grower.learner.is_classifier,
                    ),
                )
            )
            histograms = (
                level.complete(
                    histograms
                    | {node: cached.pop(node) for node in level.summed.values()}
                )
                if cached
                else histograms
            )
            grower.record(
                {
                    node: best_split(histogram, feature_subset, grower.learner)
                    for node, histogram in histograms.items()
                },
                max_opened=1,
            )
            cached |= histograms
        return grower.tree()

    def _draw(self, fit_idx: int, tree: int) -> FeatureSubset:
        return FeatureSubset(
            self.fits[fit_idx].learner.draw_features(tree, self.shape.width),
            self.shape,
            self.n_slots,
        )

    def _counts(
        self,
        fit_idx: int,
        tree: int,
        column_group: ColumnGroup,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        fit = self.fits[fit_idx]
        return fit.learner.draw_rows(tree, column_group.keys[rows]) * ~_holdout_mask(
            column_group.folds[rows], fit
        )

    def _drawn_rows(
        self, fit_idx: int, tree: int, column_group: ColumnGroup, outputs: np.ndarray
    ) -> SampledRows:
        def compute_gradient_stats(rows: np.ndarray | slice) -> list[np.ndarray]:
            counts = self._counts(fit_idx, tree, column_group, rows)
            gradients = self.fits[fit_idx].learner.gradients(
                column_group.labels[rows], outputs[rows]
            )
            residuals, *weights = (
                np.rint(values / self.quantum) * self.quantum * counts
                for values in gradients
            )
            return [residuals, counts, *weights]

        return SampledRows(column_group, compute_gradient_stats, self.shape)


def _holdout_mask(folds: np.ndarray, fit: FitSpec) -> np.ndarray:
    return np.zeros(len(folds), bool) if fit.without is None else folds == fit.without


def _run_boosting(
    passes: _BoostingPasses,
    block_rdd: RDD,
    n_fit_groups: int,
    initial_trees: Sequence[Trees],
) -> list[tuple[Trees, np.ndarray]]:
    """Run the boosting loop and return each fit's trees with its summed losses after each tree."""
    n_fit_groups = 1 if passes.in_turns else min(n_fit_groups, len(initial_trees))
    forests = list(map(list, initial_trees))
    target_counts = [fit.learner.trees for fit in passes.fits]
    deserialized = block_rdd.context.union([block_rdd] * n_fit_groups).map(
        lambda row: deserialize_block(row.block)
    )
    blocks = _cache_with_batch_size(
        deserialized.mapPartitions(partial(join_blocks, binning.BLOCK_ROWS))
    )
    states = [
        _cache_with_batch_size(
            blocks.mapPartitionsWithIndex(
                partial(passes.start, initial_trees, n_fit_groups)
            )
        )
    ]
    column_groups, cached_columns = [], []
    # With a single partition, the task builds its own column groups unless all trees can share the same ones.
    share_column_groups = passes.n_partitions > 1 or all(
        fit.learner.feature_share == 1 for fit in passes.fits
    )
    try:
        for step in count(1):
            due = {
                fit_idx: len(trees)
                for fit_idx, trees in enumerate(forests)
                if len(trees) < target_counts[fit_idx]
            }
            if not due:
                break
            columns = passes.drawn_columns(due)
            if (
                share_column_groups
                and not passes.in_turns
                and not np.isin(columns, cached_columns).all()
            ):
                cached_columns = columns
                column_groups.append(
                    _cache_with_batch_size(
                        blocks.map(partial(ColumnGroup, columns, passes.n_slots))
                    )
                )
            shards = (column_groups[-1] if column_groups else blocks).zip(states[-1])
            new_trees = _grow(
                passes,
                _build_step_sheets(passes, shards, due) if passes.in_turns else shards,
                due,
            )
            for versions in (states, column_groups):
                while len(versions) > 1:
                    versions.pop(0).unpersist()
            # Column groups that cover every column can be reused for all later trees.
            if blocks.is_cached and len(cached_columns) == passes.shape.n_columns:
                blocks.unpersist()
            for fit_idx, trees in new_trees.items():
                forests[fit_idx] += trees
            states.append(
                _cache_with_batch_size(shards.map(partial(passes.advance, new_trees)))
            )
            if step % CHECKPOINT_STEPS == 0:
                states[-1].checkpoint()
        block_losses = states[-1].flatMap(
            lambda fit_states: [
                (fit_idx, state[1]) for fit_idx, state in fit_states.items()
            ]
        )
        n_tasks = min(len(forests), block_rdd.context.defaultParallelism)
        losses = (
            _tree_reduce_by_key(block_losses, passes.n_partitions, n_tasks)
            .reduceByKey(np.add, n_tasks)
            .collectAsMap()
        )
    finally:
        for cached in (blocks, *column_groups, *states):
            cached.unpersist()
    return [(trees, losses[fit_idx]) for fit_idx, trees in enumerate(forests)]


def _grow(
    passes: _BoostingPasses, shards: RDD, due: Mapping[int, int]
) -> dict[int, Trees]:
    """Grow one step's trees for every fit in ``due``."""
    if passes.n_partitions == 1:
        return shards.mapPartitions(
            partial(passes.grow_alone, due, LONE_STEP_TREES)
        ).collectAsMap()
    if passes.in_turns:
        return _grow_trees_sequentially(passes, shards, due)
    growers = {fit_idx: TreeGrower(passes.fits[fit_idx].learner) for fit_idx in due}
    histogram_bytes = sum(
        estimate_histogram_bytes(grower.learner, passes.shape, passes.n_slots)
        for grower in growers.values()
    )
    parent_histograms = (
        _DriverHistograms(due)
        if histogram_bytes * passes.n_partitions <= COLLECTED_HISTOGRAM_BYTES
        else _DistributedHistograms(due)
    )

    def needs_pass(fit_idx: int, grower: TreeGrower) -> bool:
        return bool(grower.level.frontier) and not passes.pays_to_gather(
            fit_idx, due[fit_idx], grower
        )

    try:
        while levels := {
            fit_idx: grower.level
            for fit_idx, grower in growers.items()
            if needs_pass(fit_idx, grower)
        }:
            split_results = _meet(
                passes,
                shards.mapPartitions(partial(passes.tally, due, levels)),
                parent_histograms,
                levels,
            )
            for fit_idx, level in levels.items():
                growers[fit_idx].record(
                    {node: split_results[fit_idx, node] for node in level.frontier}
                )
    finally:
        parent_histograms.release()
    unfinished = {
        fit_idx: grower for fit_idx, grower in growers.items() if grower.level.frontier
    }
    trees = _finish_trees_locally(passes, shards, due, unfinished) if unfinished else {}
    return {
        fit_idx: [trees[fit_idx] if fit_idx in unfinished else grower.tree()]
        for fit_idx, grower in growers.items()
    }


def _build_step_sheets(
    passes: _BoostingPasses, shards: RDD, due: Mapping[int, int]
) -> RDD:
    """Build the column groups for all boosting rounds of a step, in round order."""
    rounds = passes.turns(due)
    return shards.context.union([shards] * len(rounds)).mapPartitionsWithIndex(
        partial(passes.lay_out_turn, rounds)
    )


def _grow_trees_sequentially(
    passes: _BoostingPasses, column_groups: RDD, due: Mapping[int, int]
) -> dict[int, Trees]:
    """Materialize a step's ``column_groups`` once, in parallel, and stream them through one task per fit group."""
    rounds, column_groups, n_fit_groups = (
        passes.turns(due),
        _cache_with_batch_size(column_groups),
        min(len(due), column_groups.context.defaultParallelism),
    )
    try:
        grow = partial(
            passes.grow_in_turns,
            rounds,
            column_groups.count() // len(rounds),
            n_fit_groups,
        )
        return (
            column_groups.context.union([column_groups.coalesce(1)] * n_fit_groups)
            .mapPartitionsWithIndex(grow)
            .collectAsMap()
        )
    finally:
        column_groups.unpersist()


def _finish_trees_locally(
    passes: _BoostingPasses,
    shards: RDD,
    due: Mapping[int, int],
    growers: Mapping[int, TreeGrower],
) -> dict[int, np.ndarray]:
    """Grow all remaining levels of the given trees in one pass by shuffling each tree's frontier rows to one task."""
    rows = shards.flatMap(partial(passes.open_rows, due, growers)).partitionBy(
        len(growers), list(growers).index
    )
    try:
        return rows.mapPartitions(partial(passes.finish, due, growers)).collectAsMap()
    finally:
        rows.cleanShuffleDependencies()


def _meet(
    passes: _BoostingPasses,
    tallies: RDD,
    above: _DriverHistograms | _DistributedHistograms,
    levels: Mapping[int, TreeLevel],
) -> dict[HistogramKey, SplitResult]:
    """Combine the partial histograms in ``tallies`` with the parent histograms in ``above`` and select the splits."""
    n_nodes = sum(len(level.summed) for level in levels.values())
    return above.descend(
        passes, _tree_reduce_by_key(tallies, passes.n_partitions, n_nodes), levels
    )


@dataclass
class _DriverHistograms:
    """The latest level's histograms, collected to the driver so that each pass is a single stage."""

    due: Mapping[int, int]
    chosen: Sequence[NodeSplitResult] = ()

    def descend(
        self, passes: _BoostingPasses, tallies: RDD, levels: Mapping[int, TreeLevel]
    ) -> dict[HistogramKey, SplitResult]:
        """Advance to the next ``levels`` and return their split results."""
        self.chosen = list(
            passes.choose(self.due, levels, [*tallies.collect(), *self.chosen])
        )
        return {key: split_result for key, _, split_result in self.chosen}

    def release(self) -> None:
        """Free the histograms."""
        self.chosen = ()


@dataclass
class _DistributedHistograms:
    """The latest level's histograms, cached and partitioned by fit so that parent histograms are never shuffled."""

    due: Mapping[int, int]
    chosen: RDD | None = None

    def descend(
        self, passes: _BoostingPasses, tallies: RDD, levels: Mapping[int, TreeLevel]
    ) -> dict[HistogramKey, SplitResult]:
        """Advance to the next ``levels`` and return their split results."""
        n_tasks = min(len(passes.fits), tallies.context.defaultParallelism)
        entries = tallies.partitionBy(n_tasks, _get_fit_index)
        if self.chosen:
            entries = entries.union(self.chosen).partitionBy(n_tasks, _get_fit_index)
        # Match the batching of shuffle output so that the next union does not reserialize the entries in Python.
        results = entries.mapPartitions(
            partial(passes.choose, self.due, levels), preservesPartitioning=True
        )
        results = _cache_with_batch_size(
            results, BatchedSerializer.UNLIMITED_BATCH_SIZE
        )
        try:
            return results.map(lambda entry: (entry[0], entry[2])).collectAsMap()
        finally:
            if self.chosen:
                self.chosen.unpersist()
            self.chosen = results

    def release(self) -> None:
        """Free the histograms and the shuffle files of all levels."""
        if self.chosen:
            self.chosen.unpersist().cleanShuffleDependencies()


def _get_fit_index(key: HistogramKey) -> int:
    return key[0]


def _tree_reduce_by_key(partials: RDD, n_partials: int, n_keys: int) -> RDD:
    """Partially sum values by key in salted stages, until each key has few enough values for one task to merge."""

    def salt_keys(
        n_salts: int, index: int, entries: Iterable[tuple]
    ) -> Iterator[tuple]:
        return (((key, (index + hash(key)) % n_salts), value) for key, value in entries)

    while (n_partials := math.ceil(n_partials / FAN_IN)) > 1:
        salted = partials.mapPartitionsWithIndex(partial(salt_keys, n_partials))
        sums = salted.reduceByKey(
            operator.add, min(n_keys * n_partials, partials.context.defaultParallelism)
        )
        partials = sums.map(lambda entry: (entry[0][0], entry[1]))
    return partials


def _cache_with_batch_size(rdd: RDD, batch_size: int = 1) -> RDD:
    """Persist the RDD with a fixed pickle batch size. Auto-sized batches would be rebatched for every ``zip``."""
    batches = rdd._reserialize(BatchedSerializer(CPickleSerializer(), batch_size))
    return batches.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def estimate_histogram_bytes(
    learner: Booster, layout: FeatureLayout, n_slots: np.ndarray
) -> float:
    """Estimate the peak size of one fit's histograms in a task, at three doubles per slot per leaf."""
    numeric, bundled = np.split(n_slots, [layout.n_numbers])
    return 24 * learner.leaves * (learner.feature_share * numeric.sum() + bundled.sum())


def _bins_to_thresholds(tree: np.ndarray, bins: Bins) -> np.ndarray:
    for node, _, (column, slot, _) in get_branches(tree):
        tree["threshold"][node] = (
            bins.thresholds[column][slot - 1] if column < bins.shape.n_numbers else 0.5
        )
    return tree


def _thresholds_to_bins(tree: np.ndarray, bins: Bins) -> np.ndarray:
    """Return a copy of the tree with thresholds mapped back to bins; the inverse of ``_bins_to_thresholds``."""
    tree = tree.copy()
    for node, _, (column, _, _) in get_branches(tree):
        if column < bins.shape.n_numbers:
            matches = np.flatnonzero(bins.thresholds[column] == tree["threshold"][node])
            if not len(matches):
                raise ValueError(
                    "A fit cannot go on from trees that were grown on other rows or bins"
                )
            tree["slot"][node] = matches[0] + 1
    return tree
