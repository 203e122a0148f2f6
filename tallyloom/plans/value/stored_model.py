"""Train and persist the value model, inspect its trees, and use the saved model to score new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from tallyloom.functions.names import string_array_literal
from tallyloom.learning.ensembles import (
    Ensemble,
    StoredEnsemble,
    read_model_nodes,
    with_prediction,
)
from tallyloom.learning.features import assemble_features
from tallyloom.learning.learners import BoostedRegressor
from tallyloom.learning.metrics import regression_errors
from tallyloom.operators.reshape import union_all
from tallyloom.plans.value.features import feature_names, features_of
from tallyloom.plans.value.inputs import read_parsed_train, read_split
from tallyloom.plans.value.models import (
    VALUE_MODEL,
    ModelInputs,
    predict_values,
    save_value_model,
)
from tallyloom.runtime import run_concurrently
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, TARGET
from tallyloom.sources.tables import InputDirs, InputError


def value_model_trees(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    leaves: int = VALUE_MODEL.leaves,
    rate: float = VALUE_MODEL.rate,
    trees: int = VALUE_MODEL.trees,
    min_gain: float = VALUE_MODEL.min_gain,
    min_leaf_rows: int = VALUE_MODEL.min_leaf_rows,
    row_shares: Sequence[float] = (VALUE_MODEL.row_share, 1.0),
    seed: int = VALUE_MODEL.seed,
) -> DataFrame:
    """Train and save a value model for each subsample ratio in ``row_shares``, and return the saved tree nodes.

    Each model is saved to ``models/row_share_SHARE`` along with its selected columns. Training error is computed with
    the reloaded models and added to the job report.
    """
    outputs = Outputs(spark, output_dir)
    base = replace(
        VALUE_MODEL,
        leaves=leaves,
        rate=rate,
        trees=trees,
        min_gain=min_gain,
        min_leaf_rows=min_leaf_rows,
    )
    learners = [
        replace(base, row_share=ratio, seed=seed)
        for ratio in dict.fromkeys(map(float, row_shares))
    ]
    selected_columns, training_set, _ = ModelInputs.of(
        {"train": read_parsed_train(input_dir, outputs)}, outputs
    )
    models = training_set.fit_all([(learner, None) for learner in learners])

    def save_and_evaluate(
        learner: BoostedRegressor, model: Ensemble
    ) -> tuple[DataFrame, float]:
        model_dir = outputs.path(f"models/row_share_{learner.row_share}")
        save_value_model(Outputs(spark, model_dir), selected_columns, learner, model)
        scored_df = with_prediction(
            training_set.rows, StoredEnsemble.load(spark, model_dir).ensemble, "output"
        )
        error = regression_errors(scored_df, [], "output", "label").first().mse
        return (
            read_model_nodes(spark, model_dir).withColumn(
                "row_share", lit(learner.row_share)
            ),
            error,
        )

    node_dfs, errors = zip(
        *run_concurrently(
            spark, [partial(save_and_evaluate, *pair) for pair in zip(learners, models)]
        )
    )
    outputs.report(
        train_msle={
            learner.row_share: error for learner, error in zip(learners, errors)
        }
    )
    feature_name = get(
        string_array_literal(feature_names(selected_columns)), "feature_no"
    ).alias("feature")
    split_columns = [feature_name, "threshold", "missing_left", "gain"]
    stat_columns = ["n_rows", "residual", "leaf_value", "base"]
    return union_all(node_dfs).select(
        "row_share", "tree", "node", "parent", *split_columns, *stat_columns
    )


def apply_value_model(
    spark: SparkSession, input_dir: InputDirs, model_dir: str
) -> DataFrame:
    """Predict the test table's targets with the model saved in ``model_dir``. The training table is not required."""
    saved_model = StoredEnsemble.load(spark, model_dir)
    test_df = read_split(spark, input_dir, "test")
    selected_columns = saved_model.details["selected_columns"]
    if missing_columns := sorted(set(selected_columns).difference(test_df.columns)):
        raise InputError(
            f"The test table lacks the model's columns {', '.join(missing_columns)}"
        )
    features_df = assemble_features(
        features_of({"test": test_df}, selected_columns),
        [ROW_ID],
        feature_names(selected_columns),
    )
    return predict_values(features_df, saved_model.ensemble, TARGET)
