"""Check metrics against their definitions, and models on synthetic data with known signals."""

import math
import random
from dataclasses import replace

import pytest
from tallyloom.learning.ensembles import with_prediction
from tallyloom.learning.learners import BoostedRegressor
from tallyloom.learning.validation import FoldConfig, TrainingSet, cross_validate
from tests.support import create_df, collect_sorted_rows

SMALL_REGRESSOR = BoostedRegressor(
    trees=3, leaves=4, rate=0.8, min_leaf_rows=2, bins=16
)


@pytest.fixture
def scored_groups():
    rng = random.Random(2)
    labels = [rng.randrange(2) for _ in range(400)]
    return {
        "hand": [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None)],
        "smooth": [(label, rng.random() * 0.8 + 0.2 * label) for label in labels],
        "tied": [(label, rng.randrange(4 + label) / 5) for label in labels],
        "crowded": [(label, 0.5 + (rng.random() + label) * 1e-9) for label in labels],
        "outside": [(label, rng.random() * 1e6 - 5e5 * label) for label in labels],
        "one class": [(1, 0.2), (1, 0.3)],
        "no score": [(0, None), (1, None)],
    }


def compute_auc_by_group(spark, groups, metric_fn):
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    auc_df = metric_fn(
        create_df(spark, "name string, label int, score double", rows),
        ["name"],
        "score",
        "label",
    )
    return {row.name: row.auc for row in auc_df.collect()}


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    df = spark.range(90).selectExpr("id", "id AS x", "IF(id < 30, 100, 0) AS y")
    training_set = TrainingSet.build(df, "id", "y", ["x"], FoldConfig(3))
    result = cross_validate(training_set, {"model": SMALL_REGRESSOR}, refit=True)[
        "model"
    ]
    held_out = dict(result.predictions.select("id", "held_out").collect())
    assert training_set.fold_sizes == {0: 30, 1: 30, 2: 30} and len(held_out) == 90
    assert {held_out[i] for i in range(30)} == {0.0}
    assert with_prediction(
        training_set.rows.where("id = 0"), result.model, "p"
    ).first().p == pytest.approx(100, abs=5)


def test_seeded_fit_is_independent_of_partitioning_and_folds(spark, configure):
    df = spark.range(200).selectExpr("id", "id * 37 % 50 AS x", "sin(id) AS y")
    learner = replace(SMALL_REGRESSOR, row_share=0.5)
    with_folds = TrainingSet.build(df, "id", "y", ["x"], FoldConfig(3))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned = TrainingSet.build(df.repartition(3), "id", "y", ["x"])
    prediction_dfs = [
        with_prediction(with_folds.rows, training_set.fit(learner), "p").select(
            "id", "p"
        )
        for training_set in (with_folds, repartitioned)
    ]
    assert collect_sorted_rows(prediction_dfs[0]) == collect_sorted_rows(
        prediction_dfs[1]
    )


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no training rows"):
        TrainingSet.build(spark.range(0), "id", "id", ["id"])
