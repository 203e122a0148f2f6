"""Tree ensemble learners, with their hyperparameters and loss functions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from tallyloom.learning.features import fmix64

# Poisson(1) CDF: the probability that a bootstrap samples a row at most 0, 1, 2, ... times.
BOOTSTRAP_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# Probability floor that keeps the log-odds finite when a class is absent from the training data.
MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees.

    Trees grow leaf-wise, taking the highest-gain split until they have ``leaves`` leaves or no split has at least
    ``min_leaf_rows`` rows per child and a gain above ``min_gain``. A node's score is ``residual^2 / (weight + l2)``, and
    a leaf's value is ``rate * residual / (weight + l2)``. Each tree samples ``row_share`` of the rows and
    ``feature_share`` of the features; with ``bootstrap``, rows are sampled with replacement instead. Numeric features
    are discretized into at most ``bins`` bins.
    """

    is_classifier: ClassVar[bool]

    trees: int = 100
    leaves: int = 31
    rate: float = 0.1
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    bootstrap: bool = False
    bins: int = 255
    seed: int = 0

    def __post_init__(self) -> None:
        minimums = {
            "trees": 1,
            "leaves": 2,
            "min_leaf_rows": 1,
            "bins": 2,
            "min_gain": 0,
            "l2": 0,
            "seed": 0,
        }
        for name, minimum in minimums.items():
            if not getattr(self, name) >= minimum:
                raise ValueError(f"{name} must be at least {minimum}")
        for name in ("rate", "row_share", "feature_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")

    def draw_features(self, tree_index: int, n_features: int) -> np.ndarray:
        """Return the sorted indices of the features sampled for a tree."""
        if self.feature_share == 1:
            return np.arange(n_features)
        size = max(1, round(self.feature_share * n_features))
        return np.sort(
            np.random.default_rng([self.seed, tree_index]).choice(
                n_features, size, replace=False
            )
        )

    def draw_rows(self, tree_index: int, keys: np.ndarray) -> np.ndarray:
        """Return each row's sample count for a tree. Counts derive from row keys, so partitioning has no effect."""
        if self.row_share == 1 and not self.bootstrap:
            return np.ones(len(keys))
        salt = fmix64(np.array([(self.seed << 32 | tree_index + 1) % 2**64], np.uint64))
        # A double has 53 bits of precision, and signed integers convert much faster than unsigned ones.
        uniforms = (fmix64(keys ^ salt) >> np.uint64(11)).view(np.int64) * 2.0**-53
        return (
            np.searchsorted(BOOTSTRAP_POISSON_CDF, uniforms)
            if self.bootstrap
            else uniforms < self.row_share
        ) * 1.0


@dataclass(frozen=True)
class BoostedRegressor(BoostingParams):
    """Boosted trees that minimise squared error. Each row has residual ``label - output`` and weight 1."""

    is_classifier = False

    def base(self, mean_label: float) -> float:
        """Return the initial prediction, before any trees are added."""
        return mean_label

    def gradients(self, labels: np.ndarray, outputs: np.ndarray) -> list[np.ndarray]:
        """Return the per-row residuals."""
        return [labels - outputs]

    def losses(self, labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the per-row squared error."""
        return np.square(labels - outputs)


@dataclass(frozen=True)
class BoostedClassifier(BoostingParams):
    """Boosted trees that output the log-odds of label 1. A row with probability p has weight ``p (1 - p)``."""

    is_classifier = True

    l2: float = 1.0

    def base(self, mean_label: float) -> float:
        """Return the initial log-odds, before any trees are added."""
        return math.log(
            max(mean_label, MIN_PROBABILITY) / max(1 - mean_label, MIN_PROBABILITY)
        )

    def gradients(self, labels: np.ndarray, outputs: np.ndarray) -> list[np.ndarray]:
        """Return the per-row residuals and weights (Hessians)."""
        probabilities = sigmoid(outputs)
        return [labels - probabilities, probabilities * (1 - probabilities)]

    def losses(self, labels: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the per-row cross-entropy loss."""
        return _softplus(outputs) - labels * outputs


@dataclass(frozen=True)
class ForestRegressor:
    """A seeded random forest that averages trees, each trained on a bootstrap sample and a subset of the features."""

    trees: int = 100
    leaves: int = 64
    min_leaf_rows: int = 5
    feature_share: float = 1 / 3
    bins: int = 32
    seed: int = 0

    def members(self) -> list[BoostedRegressor]:
        """Return one learner per tree. The trees are independent, so they all train in the same passes."""
        shared_params = {
            name: getattr(self, name)
            for name in ("leaves", "min_leaf_rows", "feature_share", "bins")
        }
        seeds = (
            np.random.default_rng(self.seed).integers(2**32, size=self.trees).tolist()
        )
        return [
            BoostedRegressor(
                trees=1, rate=1, bootstrap=True, seed=seed, **shared_params
            )
            for seed in seeds
        ]


Booster = BoostedClassifier | BoostedRegressor
Learner = Booster | ForestRegressor


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-_softplus(-log_odds))


def _softplus(values: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp(0, values)`` using functions that NumPy vectorises."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
