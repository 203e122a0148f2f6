"""Helpers that validate tree nodes against a brute-force gradient boosting reference on unbinned feature values."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pytest

from tallyloom.learning.learners import Booster


def best_split_gain(
    columns: Iterable[np.ndarray], row_stats: np.ndarray, learner: Booster
) -> float:
    """Return the highest gain over all columns and thresholds, trying missing values on both sides of each split.

    ``row_stats`` has shape (3, n_rows) and holds the count, residual and weight of each training row.
    """
    total_stats = row_stats.sum(axis=1, keepdims=True)
    best_gain = 0.0
    for values in columns:
        left_mask = values[:, None] <= np.unique(values[~np.isnan(values)])
        left_stats = row_stats @ np.hstack(
            [left_mask, left_mask | np.isnan(values)[:, None]]
        )
        left_stats = left_stats[
            :,
            np.minimum(left_stats[0], total_stats[0] - left_stats[0])
            >= learner.min_leaf_rows,
        ]
        best_gain = (
            score(left_stats, learner)
            + score(total_stats - left_stats, learner)
            - score(total_stats, learner)
        ).max(initial=best_gain)
    return best_gain


def score(node_stats: np.ndarray, learner: Booster) -> np.ndarray:
    """Return the L2-regularized score of each node from its row count, residual sum and weight sum."""
    return node_stats[1] ** 2 / (node_stats[2] + learner.l2)


def assert_boosting_matches_reference(
    nodes: pd.DataFrame,
    features: pd.DataFrame,
    labels: np.ndarray,
    learner: Booster,
    get_sample_counts: Callable[[int], np.ndarray] | None = None,
) -> np.ndarray:
    """Assert that node sums, gains and leaf values are correct and splits are optimal, then return the raw predictions.

    The split search only covers features with no more distinct values than bins. ``get_sample_counts`` takes a tree
    index and returns how many times each row was sampled for that tree.
    """
    label_mean = labels.mean()
    approx = lambda value: pytest.approx(value, abs=1e-6)
    raw_predictions = np.full(
        len(labels),
        np.log(label_mean / (1 - label_mean)) if learner.is_classifier else label_mean,
    )
    feature_values = {name: values.to_numpy(float) for name, values in features.items()}
    unbinned_features = set(features.columns[features.nunique() <= learner.bins])
    assert list(nodes.base.unique()) == approx([raw_predictions[0]]) and sorted(
        set(nodes.tree)
    ) == list(range(learner.trees))

    for tree_index, tree_nodes in nodes.sort_values("node").groupby("tree"):
        tree, rows_by_node = tree_nodes.to_dict("records"), {0: np.arange(len(labels))}
        predictions = (
            1 / (1 + np.exp(-raw_predictions))
            if learner.is_classifier
            else raw_predictions
        )
        weights = (
            predictions * (1 - predictions)
            if learner.is_classifier
            else np.ones(len(labels))
        )
        row_stats = np.array([np.ones(len(labels)), labels - predictions, weights]) * (
            get_sample_counts(tree_index) if get_sample_counts else 1
        )
        sampled_features = set(
            feature_values if learner.feature_share == 1 else tree[0]["drawn_features"]
        )
        assert len(sampled_features) == round(
            learner.feature_share * len(feature_values)
        ) and sampled_features <= set(feature_values)

        def compute_best_gain(node_id: int) -> float:
            columns = (
                feature_values[name][rows_by_node[node_id]]
                for name in sampled_features & unbinned_features
            )
            return best_split_gain(
                columns, row_stats[:, rows_by_node[node_id]], learner
            )

        leaf_gains = {0: compute_best_gain(0)}
        for left_id in range(1, len(tree), 2):
            node_id = int(tree[left_id]["parent"])
            split, values = (
                tree[node_id],
                feature_values[tree[node_id]["feature"]][rows_by_node[node_id]],
            )
            assert (
                tree[left_id + 1]["parent"] == node_id
                and split["feature"] in sampled_features
                and np.isnan(split["leaf_value"])
            )
            assert (
                learner.min_gain < split["gain"] >= max(leaf_gains.values()) - 1e-6
                and split["threshold"] not in values
            )
            left_mask = np.where(
                np.isnan(values), split["missing_left"], values <= split["threshold"]
            )
            rows_by_node |= {
                left_id: rows_by_node[node_id][left_mask],
                left_id + 1: rows_by_node[node_id][~left_mask],
            }
            split_stats = np.column_stack(
                [
                    row_stats[:, rows_by_node[i]].sum(axis=1)
                    for i in (left_id, left_id + 1, node_id)
                ]
            )
            assert (
                split["gain"] == approx(score(split_stats, learner) @ [1, 1, -1])
                and min(split_stats[0]) >= learner.min_leaf_rows
            )
            del leaf_gains[node_id]
            leaf_gains |= {
                child_id: compute_best_gain(child_id)
                for child_id in (left_id, left_id + 1)
            }
        assert (
            len(leaf_gains) == learner.leaves
            or max(leaf_gains.values()) <= learner.min_gain + 1e-6
        )
        assert len(leaf_gains) <= learner.leaves

        for node_id, node in enumerate(tree):
            n_rows, residual, weight = row_stats[:, rows_by_node[node_id]].sum(axis=1)
            assert [
                node["n_rows"],
                node["residual"],
                node.get("weight", n_rows),
            ] == approx([n_rows, residual, weight])
            if node_id in leaf_gains:
                assert node["leaf_value"] == approx(
                    learner.rate * residual / (weight + learner.l2)
                )
                assert pd.isna(
                    [
                        node[name]
                        for name in ("feature", "threshold", "missing_left", "gain")
                    ]
                ).all()
                raw_predictions[rows_by_node[node_id]] += node["leaf_value"]
    return raw_predictions
