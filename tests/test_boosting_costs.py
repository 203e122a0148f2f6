"""Training cost of boosting: cells read, partition counts, passes over the data and shuffles."""

from dataclasses import replace

import numpy as np
import pytest

from tallyloom.learning import binning, boosting, histograms
from tallyloom.learning.features import FeatureLayout
from tallyloom.learning.histograms import (
    FeatureSubset,
    RowPartitioner,
    ColumnGroup,
    build_node_histograms,
)
from tallyloom.learning.learners import BoostedClassifier, BoostedRegressor
from tallyloom.learning.validation import PARTITION_CELLS_SETTING, TrainingSet
from tests.support import measure_job_metrics

LEARNER = BoostedRegressor(trees=1, leaves=6, min_leaf_rows=2)


def build_training_set(spark, value_expr="rand({})", n_features=10):
    columns = [f"c{index}" for index in range(n_features)]
    df = spark.range(0, 600, 1, 1).selectExpr(
        "id", *[f"{value_expr.format(i)} AS {c}" for i, c in enumerate(columns)]
    )
    return TrainingSet.build(df, "id", "exp(9 * c0) + 50 * c1", columns)


def fit_with_metrics(spark, training_set, learner):
    """Fit the learner and return its trees and Spark job metrics, excluding the cost of binning."""
    training_set.fit(replace(learner, trees=1, leaves=2))
    model, metrics = measure_job_metrics(spark, lambda: training_set.fit(learner))
    return np.concatenate(model.trees).tolist(), metrics


def build_passes_and_blocks(bins, n_bins, learner):
    """Return the boosting passes, labels and three (ColumnGroup, outputs) blocks for the given binned columns."""
    keys = np.arange(bins.shape[1], dtype=np.uint64)
    labels = (np.sin(bins[0]) + np.cos(bins[1]) + np.sin(keys) > 0) * 1.0
    folds = np.zeros(len(keys), int)
    passes = boosting._BoostingPasses(
        [boosting.FitSpec(learner, None, 0.5)],
        FeatureLayout(len(bins)),
        n_bins,
        2.0**-30,
        1,
        0,
    )
    chunks = np.array_split(keys, 3)
    blocks = [
        binning._build_block(
            rows, labels[rows], folds[rows], bins[:, rows].astype(np.uint16)
        )
        for rows in chunks
    ]
    return (
        passes,
        labels,
        [
            (
                ColumnGroup(np.arange(len(bins)), n_bins, block),
                np.zeros(len(block.keys)),
            )
            for block in blocks
        ],
    )


def test_passes_read_only_sampled_columns(spark, configure, monkeypatch):
    learner = replace(LEARNER, trees=3, leaves=3, feature_share=0.2)
    original_grow = boosting._grow
    column_counts = set()
    expected, _ = fit_with_metrics(spark, build_training_set(spark), learner)

    def spy_grow(passes, blocks_rdd, pending):
        column_counts.update(
            np.count_nonzero(np.diff(group.block.offsets))
            for group, _ in blocks_rdd.collect()
        )
        return original_grow(passes, blocks_rdd, pending)

    configure(PARTITION_CELLS_SETTING, 3000)
    monkeypatch.setattr(boosting, "_grow", spy_grow)
    assert fit_with_metrics(spark, build_training_set(spark), learner)[
        0
    ] == expected and column_counts == {2}


def test_parent_histograms_are_not_shuffled_and_are_recomputed_after_eviction(
    spark, configure, monkeypatch
):
    expected = fit_with_metrics(spark, build_training_set(spark), LEARNER)[0]
    original_meet = boosting._meet
    partition_counts = []

    def meet_after_eviction(passes, partial_histograms, parent_histograms, levels):
        partition_counts.append(passes.n_partitions)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_meet(passes, partial_histograms, parent_histograms, levels)

    configure(PARTITION_CELLS_SETTING, 10)
    monkeypatch.setattr(boosting, "COLLECTED_HISTOGRAM_BYTES", 0)
    monkeypatch.setattr(boosting, "_meet", meet_after_eviction)
    trees, metrics = fit_with_metrics(spark, build_training_set(spark), LEARNER)
    assert trees == expected and len(partition_counts) > 3
    # Each task shuffles one record per level with all its histograms, plus a final record with its losses.
    assert metrics.shuffled_rows == sum(partition_counts[1:]) + partition_counts[-1]


def test_small_histograms_need_no_shuffle(spark, configure):
    expected, _ = fit_with_metrics(spark, build_training_set(spark), LEARNER)
    configure(PARTITION_CELLS_SETTING, 10)
    trees, metrics = fit_with_metrics(spark, build_training_set(spark), LEARNER)
    # Only the losses are shuffled, once per partition.
    assert (
        trees == expected
        and metrics.jobs > 3
        and metrics.shuffled_rows <= max(2, spark.sparkContext.defaultParallelism)
    )


def test_sparse_data_is_partitioned_by_stored_cell_count(spark, configure):
    sparse_expr = "IF(id % 100 = {}, 1, 0)"
    learner = replace(LEARNER, trees=5)
    expected, baseline_metrics = fit_with_metrics(
        spark, build_training_set(spark, sparse_expr, 100), learner
    )
    configure(PARTITION_CELLS_SETTING, 15_000)
    training_set = build_training_set(spark, sparse_expr, 100)
    trees, metrics = fit_with_metrics(spark, training_set, learner)
    assert (
        training_set.rows.rdd.getNumPartitions() == 4
        and trees == expected
        and metrics.jobs == baseline_metrics.jobs
    )


@pytest.mark.parametrize(
    "draws", [{"row_share": 0.8}, {"bootstrap": True, "feature_share": 0.9}]
)
def test_deep_tree_levels_are_grown_in_one_pass(spark, configure, draws):
    learner = replace(LEARNER, leaves=200, **draws)
    expected, _ = fit_with_metrics(spark, build_training_set(spark), learner)
    depths = [0]
    for parent, *_ in expected[1:]:
        depths.append(depths[parent] + 1)
    configure(PARTITION_CELLS_SETTING, 4000)
    trees, metrics = fit_with_metrics(spark, build_training_set(spark), learner)
    assert trees == expected and 2 < metrics.jobs < max(depths)


def test_long_fit_on_all_columns_builds_column_groups_once(spark, monkeypatch):
    original_grow, block_types = boosting._grow, []

    def spy_grow(passes, blocks_rdd, pending):
        block_types.extend(type(block) for block, _ in blocks_rdd.collect())
        return original_grow(passes, blocks_rdd, pending)

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    build_training_set(spark).fit(replace(LEARNER, trees=boosting.LONE_STEP_TREES + 1))
    assert block_types == [ColumnGroup, ColumnGroup]


def test_row_partitioner_supports_more_than_256_leaves():
    bins = np.arange(301, dtype=np.uint16)
    splits = [(2 * i, 2 * i + 1, (0, i + 1, False)) for i in range(299)]
    partitioner = (
        RowPartitioner(len(bins), lambda _: bins, FeatureLayout(1))
        .descend(splits[:7])
        .descend(splits)
    )
    assert list(partitioner.look_up(np.arange(599))) == [598, *range(1, 598, 2), 598]
    assert list(np.flatnonzero(partitioner.is_in(598))) == [0, 300]


@pytest.mark.parametrize("n_bins", [20, 30_000])
def test_histograms_are_exact_with_full_scans_for_large_nodes_and_row_reads_for_small_nodes(
    monkeypatch, n_bins
):
    bins = np.random.default_rng(0).integers(1, n_bins, (3, 900))
    bins_per_column = np.full(3, n_bins)
    bins[:, :300], original_add_rows, row_counts = n_bins - 1, ColumnGroup.add_rows, []
    monkeypatch.setattr(histograms, "PORTION_CELLS", 64)
    monkeypatch.setattr(
        ColumnGroup,
        "add_rows",
        lambda *args: row_counts.append(len(args[1])) or original_add_rows(*args),
    )
    passes, labels, blocks = build_passes_and_blocks(
        bins, bins_per_column, BoostedClassifier()
    )
    sampled_rows = [passes._drawn_rows(0, 0, *block) for block in blocks]
    is_left = bins[0] <= n_bins // 10
    feature_subset = FeatureSubset(np.array([0, 2]), passes.shape, bins_per_column)
    split = (0, 1, (0, n_bins // 10, True))
    for node, rows in enumerate([slice(None), is_left, ~is_left]):
        (histogram,) = build_node_histograms(
            sampled_rows, feature_subset, [split], [node], weighted=True
        )
        for sums, values in zip(
            histogram, [labels - 0.5, np.ones(900), np.full(900, 0.25)], strict=True
        ):
            expected = [
                np.bincount(bins[column, rows], values[rows], n_bins)
                for column in (0, 2)
            ]
            assert np.array_equal(sums, np.concatenate(expected))
    assert sum(row_counts) == is_left.sum()


def test_trees_share_two_passes_when_sampled_columns_fit_in_one_task(
    spark, configure, monkeypatch
):
    learner = replace(
        LEARNER, trees=boosting.LONE_STEP_TREES + 2, feature_share=0.2, row_share=0.8
    )
    fit_requests = [(learner, None), (replace(learner, trees=3, leaves=3), None)]
    expected = build_training_set(spark).fit_all(fit_requests)
    configure(PARTITION_CELLS_SETTING, 3000)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 200)
    training_set = build_training_set(spark)
    training_set.fit(replace(learner, trees=1))
    models, metrics = measure_job_metrics(
        spark, lambda: training_set.fit_all(fit_requests)
    )
    for model, expected_model in zip(models, expected):
        assert (
            np.concatenate(model.trees).tolist()
            == np.concatenate(expected_model.trees).tolist()
        )
        assert model.losses == pytest.approx(expected_model.losses, nan_ok=True)
    assert metrics.jobs == 2 * 2 + 1


def test_single_task_tree_runs_no_unnecessary_split_searches(monkeypatch):
    learner = replace(LEARNER, leaves=20, min_leaf_rows=1)
    original_best_split = boosting.best_split
    calls = []
    passes, _, blocks = build_passes_and_blocks(
        np.random.default_rng(0).integers(1, 20, (3, 900)), np.full(3, 20), learner
    )
    monkeypatch.setattr(
        boosting,
        "best_split",
        lambda *args: calls.append(1) or original_best_split(*args),
    )
    tree = passes._lone_tree(
        0, 0, passes._draw(0, 0), boosting.TreeGrower(learner), blocks
    )
    assert len(tree) == 39 and len(calls) == len(tree) - 2


def test_deep_level_computes_gradients_only_for_its_rows(monkeypatch):
    bins = np.random.default_rng(0).integers(1, 20, (3, 900))
    original_gradients = BoostedClassifier.gradients
    row_counts = []
    monkeypatch.setattr(
        BoostedClassifier,
        "gradients",
        lambda *args: row_counts.append(len(args[1])) or original_gradients(*args),
    )
    learner = BoostedClassifier(row_share=0.5)
    is_left = bins[0] <= 2
    passes, _, blocks = build_passes_and_blocks(bins, np.full(3, 20), learner)
    level = boosting.TreeLevel([1, 2], [(0, 1, (0, 2, True))], [(0, 1, 2)])
    ((_, packed_histograms),) = passes.tally(
        {0: 0}, {0: level}, [(group, {0: (outputs, None)}) for group, outputs in blocks]
    )
    n_sampled = learner.draw_rows(0, np.arange(900, dtype=np.uint64))[is_left].sum()
    assert (
        sum(row_counts) == is_left.sum()
        and packed_histograms.sums[histograms.COUNT].sum() == 3 * n_sampled
    )


def test_uses_all_cores_when_row_data_is_larger_than_histograms(
    spark, configure, monkeypatch
):
    original_grow = boosting._grow
    n_cores = max(2, spark.sparkContext.defaultParallelism)
    partition_counts = []
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: partition_counts.append(args[0].n_partitions)
        or original_grow(*args),
    )
    configure(PARTITION_CELLS_SETTING, 1000 * n_cores)
    df = spark.range(400 * n_cores).selectExpr("id", "id % 2 AS flag", "0 AS zero")
    TrainingSet.build(df, "id", "flag", ["flag", *["zero"] * 19]).fit(
        replace(LEARNER, leaves=2)
    )
    assert partition_counts == [n_cores]


def test_binning_does_not_sort_or_count_zeros_in_sparse_column(monkeypatch):
    values = np.zeros(1000)
    keys = np.arange(1000, dtype=np.uint64)
    values[[10, 500, 999]] = np.nan, 7, 8
    (distinct_values, _), (sample_values, sample_priorities) = (
        binning._sketch_candidates(values, keys)
    )
    assert (
        list(distinct_values) == [0, 7, 0, 8]
        and len(sample_values) == len(sample_priorities) == 999
    )
    monkeypatch.delattr(np, "bincount")
    block = binning._build_block(
        keys, values, keys, [np.nan_to_num(values + 1).astype(np.uint8)]
    )
    assert list(block.commonest) == [1] and list(block.rows) == [10, 500, 999]
