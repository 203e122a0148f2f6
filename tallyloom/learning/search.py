"""Resumable grid search that cross-validates many hyperparameter combinations per pass over the data."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import cache, partial
from itertools import chain, product, takewhile
from statistics import fmean, pstdev
from typing import Any

import numpy as np

from tallyloom.learning.boosting import Trees
from tallyloom.learning.ensembles import Ensemble
from tallyloom.learning.learners import Booster
from tallyloom.learning.validation import TrainingSet
from tallyloom.sources import files
from tallyloom.sources.outputs import Outputs

ParamGrid = Mapping[str, Sequence[Any]]
Scores = dict[str, float]

SCORE_NAMES = (
    "mean_train_score",
    "std_train_score",
    "mean_test_score",
    "std_test_score",
)
# Models trained together per batch, each on every fold. An interruption loses at most one batch, including all of its
# split-constraint variants.
MODELS_PER_PASS = 32


class GridSearch:
    """Evaluate every hyperparameter combination in ``param_grid`` on ``base``, scored by negative mean loss.

    Scores are saved under ``outputs`` with their hyperparameters, so other grids can reuse them. ``basis`` identifies
    the training data and its folds; results saved with a different ``basis`` are ignored.
    """

    def __init__(
        self,
        outputs: Outputs,
        base: Booster,
        param_grid: ParamGrid,
        basis: Mapping[str, Any],
    ):
        combinations = product(*map(dict.fromkeys, param_grid.values()))
        self.learners = [
            replace(base, **dict(zip(param_grid, values))) for values in combinations
        ]
        if not self.learners:
            raise ValueError("Every setting of a grid needs at least one value")
        self.spark = outputs.spark
        self.folder = outputs.path_for("search", [type(base).__name__, basis])

    def stored(self) -> dict[Booster, Scores]:
        """Load the scores of completed combinations, in grid order. Truncated records are treated as missing."""
        scores = {}
        for name in files.list_names(self.spark, self.folder):
            for record in files.read_json(self.spark, f"{self.folder}/{name}") or []:
                scores[replace(self.learners[0], **record["settings"])] = record[
                    "scores"
                ]
        return {
            learner: scores[learner] for learner in self.learners if learner in scores
        }

    def run(
        self,
        load_training_set: Callable[[], TrainingSet],
        max_models: int | None = None,
    ) -> set[Booster]:
        """Score and return the combinations that have no saved result, saving each batch as it completes.

        A boosted model contains every shorter one as a prefix, so combinations that differ only in ``trees`` count as
        one model. ``max_models`` limits the models in this run; a later run resumes from there. The training set is
        loaded only if needed.
        """
        completed = self.stored()
        models = defaultdict(list)
        get_training_set = cache(load_training_set)
        for learner in self.learners:
            if learner not in completed:
                models[replace(learner, trees=1)].append(learner)
        pending = list(models.values())[:max_models]
        by_base_learner = defaultdict(list)
        for variants in pending:
            by_base_learner[_get_base_learner(variants[0])].append(variants)
        groups = list(by_base_learner.values())
        for start in range(0, len(groups), MODELS_PER_PASS):
            scores = _compute_cv_scores(
                get_training_set(),
                list(chain(*groups[start : start + MODELS_PER_PASS])),
            )
            records = [
                {"settings": asdict(learner), "scores": cv_scores}
                for learner, cv_scores in scores.items()
            ]
            files.write_json(
                self.spark, f"{self.folder}/{uuid.uuid4().hex}.json", records
            )
        return {learner for variants in pending for learner in variants}


def _compute_cv_scores(
    training: TrainingSet, models: Sequence[Sequence[Booster]]
) -> dict[Booster, Scores]:
    """Return the mean and population standard deviation of the fold scores, for each tree count of each model."""
    longest_learners = [
        max(variants, key=lambda learner: learner.trees) for variants in models
    ]
    fitted = _fit_folds(training, longest_learners)
    scores = {}
    for longest, variants in zip(longest_learners, models):
        for learner in variants:
            train_test = zip(
                *(
                    -fitted[longest, fold].losses[learner.trees - 1]
                    for fold in training.fold_sizes
                )
            )
            scores[learner] = dict(
                zip(
                    SCORE_NAMES,
                    (agg(values) for values in train_test for agg in (fmean, pstdev)),
                )
            )
    return scores


def _fit_folds(
    training: TrainingSet, learners: Sequence[Booster]
) -> dict[tuple[Booster, int], Ensemble]:
    """Return a model for each learner and held-out fold. It may be a longer model with the requested one as a prefix.

    A minimum gain or leaf size has no effect until it first rejects a split. The loosest constraints are therefore
    fitted first, and each stricter model warm-starts from the trees before that point. On large tables, where gains and
    leaves are large, this often reuses the entire model.
    """
    fitted, by_base_learner = {}, defaultdict(list)

    def get_reusable_trees(learner: Booster, model: Ensemble | None) -> Trees:
        return list(
            takewhile(
                partial(_satisfies_split_constraints, learner),
                model.trees if model else [],
            )
        )

    def find_warm_start(learner: Booster, fold: int) -> Ensemble | None:
        candidates = [
            fitted[other, fold]
            for other in by_base_learner[_get_base_learner(learner)]
            if other.min_leaf_rows <= learner.min_leaf_rows
        ]
        return max(
            candidates,
            key=lambda model: len(get_reusable_trees(learner, model)),
            default=None,
        )

    for constraints in sorted(set(map(_get_split_constraints, learners))):
        batch = [
            learner
            for learner in learners
            if _get_split_constraints(learner) == constraints
        ]
        models = {
            fit: find_warm_start(*fit) for fit in product(batch, training.fold_sizes)
        }
        initial_trees = {
            fit: trees
            for fit, model in models.items()
            if len(trees := get_reusable_trees(fit[0], model)) < fit[0].trees
        }
        fitted |= models | dict(
            zip(initial_trees, training.fit_all(list(initial_trees), initial_trees))
        )
        for learner in batch:
            by_base_learner[_get_base_learner(learner)].append(learner)
    return fitted


def _satisfies_split_constraints(learner: Booster, tree: np.ndarray) -> bool:
    return all(tree["gain"][tree["left"] > 0] > learner.min_gain) and all(
        tree["n_rows"][1:] >= learner.min_leaf_rows
    )


def _get_split_constraints(learner: Booster) -> tuple[float, int]:
    return learner.min_gain, learner.min_leaf_rows


def _get_base_learner(learner: Booster) -> Booster:
    return replace(learner, trees=1, min_gain=0, min_leaf_rows=1)
