"""Fitted tree ensembles: batch and streaming prediction, and persistence as a table of nodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyloom.learning.features import FeatureLayout, to_feature_matrix
from tallyloom.learning.growth import NODE_DTYPE, get_branches
from tallyloom.learning.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Booster,
    sigmoid,
)
from tallyloom.sources import files
from tallyloom.sources.outputs import Outputs

NODES, MODEL = "nodes", "model.json"


@dataclass(frozen=True)
class Ensemble:
    """An additive model whose raw output is ``base`` plus one leaf value from each of the ``trees``.

    Boosted models also have ``losses``: one row per tree, with the training loss and any holdout loss after that tree.
    """

    shape: FeatureLayout
    is_classifier: bool
    base: float
    trees: Sequence[np.ndarray]
    losses: np.ndarray | None = None

    @classmethod
    def mean_of(cls, members: Sequence[Ensemble]) -> Ensemble:
        """Average regressors that share the same base."""
        trees = [tree.copy() for member in members for tree in member.trees]
        for tree in trees:
            tree["value"] /= len(members)
        return replace(members[0], trees=trees, losses=None)

    def predict(self, features: pa.Array) -> np.ndarray:
        """Return predicted values for a regressor, or probabilities of label 1 for a classifier."""
        columns = to_feature_matrix(features, self.shape)
        outputs = np.full(len(features), self.base)
        for tree in self.trees:
            rows_by_node = {0: np.arange(len(features))}
            for node, left, (column, slot, missing_left) in get_branches(tree):
                rows = rows_by_node.pop(node)
                threshold = tree["threshold"][node]
                values = columns[column].take(rows)
                if column >= self.shape.n_numbers:
                    goes_right = values == slot - 1
                else:
                    goes_right = (
                        values > threshold if missing_left else ~(values <= threshold)
                    )
                rows_by_node[left], rows_by_node[left + 1] = (
                    rows[~goes_right],
                    rows[goes_right],
                )
            for leaf, rows in rows_by_node.items():
                outputs[rows] += tree["value"][leaf]
        return sigmoid(outputs) if self.is_classifier else outputs


def with_prediction(df: DataFrame, model: Ensemble, output_col: str) -> DataFrame:
    """Add the model's prediction from ``features`` as ``output_col`` to a batch or streaming DataFrame."""
    predict = arrow_udf(lambda features: pa.array(model.predict(features)), "double")
    return df.withColumn(output_col, predict("features"))


def with_out_of_fold_prediction(
    df: DataFrame, models: Mapping[int, Ensemble], output_col: str
) -> DataFrame:
    """Like ``with_prediction``, but score each row with the model for its ``fold``, in a single scan."""

    def predict(folds: pa.Array, features: pa.Array) -> pa.Array:
        predictions = np.empty(len(folds))
        for fold, model in models.items():
            in_fold = folds.to_numpy() == fold
            predictions[in_fold] = model.predict(features.filter(in_fold))
        return pa.array(predictions)

    return df.withColumn(output_col, arrow_udf(predict, "double")("fold", "features"))


class StoredEnsemble(NamedTuple):
    """A loaded model, with the learner that trained it and the caller's metadata in ``details``."""

    ensemble: Ensemble
    learner: Booster
    details: dict[str, Any]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StoredEnsemble:
        """Load a model written by ``save_ensemble``."""
        metadata = files.read_json(spark, f"{folder}/{MODEL}")
        if metadata is None:
            raise FileNotFoundError(f"No complete model is saved in {folder}")
        nodes_df = read_model_nodes(spark, folder)
        layout = FeatureLayout(metadata["n_numbers"], tuple(metadata["bundles"]))
        table = (
            nodes_df.drop("drawn_features")
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        learner = (
            BoostedClassifier if metadata["is_classifier"] else BoostedRegressor
        )(**metadata["settings"])
        losses = np.outer(table["loss"].drop_null(), [1, np.nan])
        ensemble = Ensemble(
            layout,
            learner.is_classifier,
            table["base"][0].as_py(),
            _trees_from_table(table, layout),
            losses,
        )
        return cls(ensemble, learner, metadata["details"])


def read_model_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the node table of a saved model.

    Every node has ``tree``, ``node`` and ``parent``, the ``n_rows``, ``residual`` and ``weight`` of its sampled rows,
    and the model's ``base``. Split nodes have ``feature_no``, ``threshold``, ``missing_left`` and ``gain``; values less
    than or equal to the threshold go to the left (first) child. Leaves have ``leaf_value``. Roots also have the
    training ``loss`` after their tree and, if features were subsampled, the tree's features in ``drawn_features``.
    """
    return Outputs(spark, folder).load(NODES)


def save_ensemble(
    outputs: Outputs,
    model: Ensemble,
    learner: Booster,
    details: Mapping[str, Any],
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save a boosted model with its hyperparameters and the caller's extra ``details`` and ``tables``.

    The metadata file is invalidated first and written last, so a partially saved model is never loaded.
    """
    spark = outputs.spark
    files.write_json(spark, outputs.path(MODEL), None)
    outputs.store_all(
        {
            NODES: spark.createDataFrame(_build_node_table(model, learner)).coalesce(1),
            **(tables or {}),
        }
    )
    metadata = {
        "is_classifier": model.is_classifier,
        "settings": asdict(learner),
        "details": details,
    }
    files.write_json(spark, outputs.path(MODEL), model.shape._asdict() | metadata)


def _build_node_table(model: Ensemble, learner: Booster) -> pa.Table:
    nodes = np.concatenate(model.trees)
    sizes = list(map(len, model.trees))
    layout = model.shape
    tree_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_leaf = nodes["left"] == 0
    is_root = nodes["parent"] < 0
    features = layout.first_features()[nodes["column"]] + (
        nodes["column"] >= layout.n_numbers
    ) * (nodes["slot"] - 1)
    is_subsampled_root = is_root & (learner.feature_share < 1)
    sampled_features = [
        learner.draw_features(tree_id, layout.width) if include else None
        for tree_id, include in zip(tree_ids, is_subsampled_root)
    ]
    return pa.table(
        {
            "tree": pa.array(tree_ids, pa.int32()),
            "node": pa.array(np.concatenate(list(map(np.arange, sizes))), pa.int32()),
            "parent": pa.array(nodes["parent"].copy(), mask=is_root),
            "feature_no": pa.array(features, pa.int32(), mask=is_leaf),
            **{
                name: pa.array(nodes[name].copy(), mask=is_leaf)
                for name in ("threshold", "missing_left", "gain")
            },
            **{name: nodes[name].copy() for name in ("n_rows", "residual", "weight")},
            "leaf_value": pa.array(nodes["value"].copy(), mask=~is_leaf),
            "base": np.full(len(nodes), model.base),
            "drawn_features": pa.array(sampled_features, pa.list_(pa.int32())),
            "loss": pa.array(model.losses[tree_ids, 0], mask=~is_root),
        }
    )


def _trees_from_table(table: pa.Table, layout: FeatureLayout) -> list[np.ndarray]:
    nodes = np.zeros(len(table), NODE_DTYPE)
    for name in ("threshold", "gain", "n_rows", "residual", "weight"):
        nodes[name] = table[name].fill_null(0)
    nodes["value"], nodes["parent"] = table["leaf_value"].fill_null(0), table[
        "parent"
    ].fill_null(-1)
    nodes["missing_left"] = table["missing_left"].fill_null(False)
    nodes["column"], bundle_offsets = layout.locate(
        table["feature_no"].fill_null(0).to_numpy()
    )
    nodes["slot"] = bundle_offsets + 1
    trees = np.split(nodes, np.flatnonzero(nodes["parent"] < 0)[1:])
    for tree in trees:
        tree["left"][tree["parent"][1::2]] = np.arange(1, len(tree), 2)
    return trees
