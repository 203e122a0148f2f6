"""Tests for the tree learner against exhaustive search, and for its passes over single and multiple partitions."""

import pickle
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyloom.learning import binning, boosting, search
from tallyloom.learning.binning import find_bins
from tallyloom.learning.features import FeatureLayout
from tallyloom.learning.histograms import ColumnGroup
from tallyloom.learning.learners import BoostedRegressor
from tallyloom.learning.validation import TrainingSet
from tests.support import stop

REGRESSOR = BoostedRegressor(trees=3, leaves=11, rate=0.3, min_leaf_rows=6)
PARAM_GRID = {"leaves": [3, 6], "trees": [2, 3], "row_share": [0.7, 1.0]}


@pytest.fixture(scope="module")
def table():
    """Build data with missing-when-high, missing-when-low, sparse, duplicate, all-missing and categorical features."""
    rng, n = np.random.default_rng(1), 360
    a = rng.integers(0, 30, n) * 1.0
    b = rng.normal(size=n).round(1)
    job = rng.choice(list("pqrst"), n)
    sparse = rng.integers(-3, 4, n) * (rng.random(n) < 0.2) * 1.0
    amount = (
        np.sin(a / 4)
        + b * (a > 12)
        + sparse
        + 2 * (job == "r")
        + rng.normal(size=n) / 3
    )
    columns = {
        "a": np.where(a > 25, np.nan, a),
        "b": np.where(b < -1, np.nan, b),
        "sparse": sparse,
        "copy": sparse,
    }
    pdf = pd.DataFrame(
        {
            "id": np.arange(n),
            **columns,
            "void": np.nan,
            "job": np.where(job == "t", None, job),
        }
    )
    return pdf.assign(amount=amount, bad=(amount > 1).astype(int))


@pytest.fixture
def grown(monkeypatch):
    """Spy on ``boosting._grow`` and record every tree grown during the test."""
    trees, original_grow = [], boosting._grow

    def spy_grow(*args):
        result = original_grow(*args)
        trees.extend(tree for new_trees in result.values() for tree in new_trees)
        return result

    monkeypatch.setattr(boosting, "_grow", spy_grow)
    return trees


def trees_equal(left, right):
    return left.base == right.base and [tree.tolist() for tree in left.trees] == [
        t.tolist() for t in right.trees
    ]


def test_missing_value_direction_is_learned_and_defaults_to_majority_branch(spark):
    for missing_target, expected in [(9, [9, 0, 9, 9]), (0, [0, 0, 9, 9])]:
        df = spark.range(100).selectExpr("id", "nullif(id % 10, 4) AS x")
        training_set = TrainingSet.build(
            df, "id", f"IF(x IS NULL, {missing_target}, 9 * int(x > 6))", ["x"]
        )
        model = training_set.fit(
            BoostedRegressor(trees=1, leaves=2, rate=1, min_leaf_rows=1)
        )
        assert model.predict(
            pa.array([[None], [-1e300], [8.0], [np.inf]])
        ) == pytest.approx(expected, abs=1e-9)
    non_null_set = TrainingSet.build(spark.range(100), "id", "int(id > 20)", ["id"])
    model = non_null_set.fit(BoostedRegressor(trees=1, leaves=2, rate=1))
    assert model.predict(pa.array([[np.nan], [3.0]])) == pytest.approx([1, 0], abs=1e-9)


def test_subsampling_matches_configured_rate_and_differs_between_trees():
    keys = np.arange(20_000, dtype=np.uint64)
    learner = replace(REGRESSOR, row_share=0.6, feature_share=0.2)
    first_sample = learner.draw_rows(0, keys)
    second_sample = learner.draw_rows(1, keys)
    assert [
        first_sample.mean(),
        (first_sample * second_sample).mean(),
    ] == pytest.approx([0.6, 0.36], abs=0.02)
    bootstrap_weights = replace(learner, bootstrap=True).draw_rows(0, keys)
    assert [bootstrap_weights.mean(), bootstrap_weights.var()] == pytest.approx(
        [1, 1], abs=0.05
    )
    assert len({tuple(learner.draw_features(tree, 100)) for tree in range(5)}) == 5


def test_unpickled_weights_are_added_without_a_cast(monkeypatch):
    rows = np.arange(4)
    weights = pickle.loads(pickle.dumps(np.ones(4)))
    sums = np.zeros(12)
    dtypes = []
    column_group = ColumnGroup(
        np.array([0]),
        np.array([4]),
        binning._build_block(rows, weights, rows, [rows.astype(np.uint8)]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            np, "add", SimpleNamespace(at=lambda *args: dtypes.append(args[-1].dtype))
        )
        column_group.add_rows(rows, [weights], [sums])
    assert len(dtypes) == 1 and dtypes[0] is sums.dtype


def test_bins_respect_requested_count_and_are_independent_of_partitioning(spark):
    columns = "id, id % 7, IF(id % 10 = 0, id, 0), NULL, 0.3D + id % 2 * 5e-17, double('inf') * (id % 3 - 1)"
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS key", f"CAST(array({columns}) AS ARRAY<DOUBLE>) AS features"
    )
    thresholds, multi_partition_thresholds = (
        find_bins(df.repartition(n), FeatureLayout(6), 50).thresholds for n in (1, 5)
    )
    assert list(map(list, thresholds)) == list(
        map(list, multi_partition_thresholds)
    ) and list(map(len, thresholds)) == [50, 7, 50, 1, 1, 2]
    assert (
        np.bincount(np.searchsorted(thresholds[0], np.arange(20_000))).max() < 1200
        and np.isfinite(thresholds[5]).all()
    )
