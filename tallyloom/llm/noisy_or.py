"""Noisy-OR multiple-instance learning: fit logistic instance scores to bag labels by maximum likelihood."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Log odds of an instance with no features: about one in a million, so bag size alone does not inflate a bag's score.
BIAS = -14.0
# At BIAS a new feature has almost no gradient, so the bias is annealed from this value over the first half of training.
INITIAL_BIAS = -5.0
NUM_STEPS = 400
LEARNING_RATE = 0.3
MOMENTUM, SCALE_MEMORY = 0.8, 0.98


class Bags(NamedTuple):
    """Labelled bags in sparse form, with instance counts in ``sizes``.

    Only instances with at least one feature are listed. Each hit is one (instance, feature) pair.
    """

    labels: np.ndarray
    sizes: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_hit: np.ndarray
    feature_of_hit: np.ndarray


def hazard(log_odds: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` for a logistic score. Hazards are additive under noisy-OR, avoiding product underflow."""
    return np.logaddexp(0, log_odds)


def fit_noisy_or(bags: Bags, penalties: np.ndarray) -> np.ndarray:
    """Fit non-negative feature weights relative to ``BIAS`` using projected Adam with per-feature L1 penalties.

    Every bag has one extra instance, the leak term, whose log odds are also fitted. It absorbs positive labels that no
    feature explains, which would otherwise be attributed to unrelated features.
    """
    lower_bounds = np.append(np.zeros(len(penalties)), BIAS)
    parameters = np.append(lower_bounds[:-1], INITIAL_BIAS)
    first_moment = np.zeros_like(lower_bounds)
    second_moment = np.zeros_like(lower_bounds)
    for step in range(1, NUM_STEPS + 1):
        bias = np.interp(step, [0, NUM_STEPS / 2], [INITIAL_BIAS, BIAS])
        gradient = loss_gradient(
            bags, parameters[:-1], parameters[-1], bias
        ) + np.append(penalties, 0)
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = SCALE_MEMORY * second_moment + (1 - SCALE_MEMORY) * gradient**2
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-8)
        )
        parameters = np.maximum(
            lower_bounds,
            parameters - LEARNING_RATE * (1 - step / NUM_STEPS) * direction,
        )
    return parameters[:-1]


def loss_gradient(
    bags: Bags, weights: np.ndarray, leak: float, bias: float
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, followed by the leak term."""
    n_bags = len(bags.labels)
    n_featureless = bags.sizes - np.bincount(bags.bag_of_instance, minlength=n_bags)
    instance_hazards = hazard(
        bias
        + np.bincount(
            bags.instance_of_hit,
            weights[bags.feature_of_hit],
            len(bags.bag_of_instance),
        )
    )
    bag_hazards = (
        np.bincount(bags.bag_of_instance, instance_hazards, n_bags)
        + n_featureless * hazard(bias)
        + hazard(leak)
    )
    grad_bag_hazards = np.where(
        bags.labels, -1 / np.expm1(np.minimum(bag_hazards, 50)), 1
    )
    grad_log_odds = grad_bag_hazards[bags.bag_of_instance] * -np.expm1(
        -instance_hazards
    )
    grad_leak = grad_bag_hazards.sum() * -np.expm1(-hazard(leak))
    return np.append(
        np.bincount(
            bags.feature_of_hit, grad_log_odds[bags.instance_of_hit], len(weights)
        ),
        grad_leak,
    )
