"""Model fitting and cross-validation on a shared, materialized training set."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, xxhash64

from tallyloom.functions.names import double_array, quote
from tallyloom.learning.binning import Bins, find_bins, build_binned_blocks
from tallyloom.learning.boosting import (
    FitSpec,
    Trees,
    train_boosted_trees,
    estimate_histogram_bytes,
)
from tallyloom.learning.ensembles import Ensemble, with_out_of_fold_prediction
from tallyloom.learning.features import FeatureLayout
from tallyloom.learning.folds import assign_folds
from tallyloom.learning.learners import Booster, ForestRegressor, Learner
from tallyloom.operators.joins import attach
from tallyloom.runtime import collect_metadata, materialize, get_shuffle_partitions

# Target cells per partition. Every task shuffles its histograms regardless of its row count, so partitions are added
# only at this rate, and only until all cores are used. Binned rows are much smaller and are coalesced to the same bytes.
PARTITION_CELLS_SETTING = "spark.tallyloom.trainingPartitionCells"
DEFAULT_PARTITION_CELLS = 8_000_000
CELL_BYTES = 8
MAX_FOLDS = 10_000
# Sum labels as decimals so that the total does not depend on row order.
_FOLD_SUMMARY_EXPRS = (
    "count(*) AS size",
    "sum(try_cast(label AS DECIMAL(38, 15))) AS total",
    "count_if(try_cast(label AS DECIMAL(38, 15)) IS NULL) AS n_unusable",
    "min(label) AS low",
    "max(label) AS high",
)


class FoldConfig(NamedTuple):
    """The number of unshuffled folds, assigned by ascending ID, and whether to stratify by label."""

    n_folds: int
    stratified: bool = False


class _BinnedData(NamedTuple):
    """Materialized ``blocks`` and the bytes read per pass, which is None if they have a single partition."""

    blocks: DataFrame
    bins: Bins
    n_bytes: int | None

    @classmethod
    def of(cls, df: DataFrame, bins: Bins, n_rows: int) -> _BinnedData:
        """Bin and materialize the rows. Each pass reads the blocks plus one model output per row."""
        blocks = build_binned_blocks(df, bins)
        if blocks.rdd.getNumPartitions() == 1:
            return cls(blocks, bins, None)
        return cls(
            blocks,
            bins,
            blocks.agg(F.sum(length("block"))).first()[0] + CELL_BYTES * n_rows,
        )

    def regrouped(self, fits: Sequence[FitSpec]) -> DataFrame:
        """Coalesce the blocks to a partition count suited to ``fits``.

        Each parallel group of fits rereads all rows, and each partition shuffles all histograms. Data that exceeds one
        partition is therefore split further as long as it is larger than the histograms. Tasks stream their blocks, so
        one partition per core is enough.
        """
        if self.n_bytes is None:
            return self.blocks
        spark = self.blocks.sparkSession
        n_cores = max(2, spark.sparkContext.defaultParallelism)
        n_partitions = min(
            n_cores, _get_num_partitions(spark, self.n_bytes // CELL_BYTES)
        )
        if n_partitions > 1:
            shuffle_bytes = sum(
                estimate_histogram_bytes(
                    fit.learner, self.bins.shape, self.bins.n_slots
                )
                for fit in fits
            )
            max_partitions = n_cores // math.ceil(
                n_cores / self.blocks.rdd.getNumPartitions()
            )
            n_partitions = max(
                n_partitions, min(max_partitions, int(self.n_bytes / shuffle_bytes))
            )
        # Leftover cores that cannot run another group of fits are used for extra row partitions.
        return self.blocks.coalesce(n_cores // (n_cores // n_partitions))


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows with their ``row_id``, ``label``, ``fold`` and ``features``. All fits share one binned copy."""

    rows: DataFrame
    row_id: str
    shape: FeatureLayout
    folds: Sequence[Row]
    _binned: dict[int, _BinnedData] = field(default_factory=dict, repr=False)

    @classmethod
    def build(
        cls,
        df: DataFrame,
        row_id: str,
        label_expr: str,
        feature_cols: Sequence[str],
        fold_config: FoldConfig | None = None,
    ) -> TrainingSet:
        """Build from numeric ``feature_cols`` and a SQL ``label_expr``. Without ``fold_config``, all rows get fold 0."""
        vectors_df = df.selectExpr(
            quote(row_id),
            f"{label_expr} AS label",
            f"{double_array(feature_cols)} AS features",
        )
        return cls.from_vectors(
            vectors_df, row_id, FeatureLayout(len(feature_cols)), fold_config
        )

    @classmethod
    def from_vectors(
        cls,
        vectors_df: DataFrame,
        row_id: str,
        layout: FeatureLayout,
        fold_config: FoldConfig | None = None,
    ) -> TrainingSet:
        """Build from rows that already have a ``label``, ``features`` in the given layout, and optionally a ``fold``."""
        df = vectors_df.withColumn("label", col("label").cast("double"))
        if fold_config:
            strata = ["label"] if fold_config.stratified else []
            folds_df = assign_folds(
                df.select(quote(row_id), "label"), [row_id], fold_config.n_folds, strata
            )
            df = attach(df, folds_df.drop("label"), [row_id])
        else:
            folds_df = df = (
                df if "fold" in df.columns else df.withColumn("fold", lit(0))
            )
        folds = sorted(
            collect_metadata(
                folds_df.groupBy("fold").agg(*map(expr, _FOLD_SUMMARY_EXPRS)),
                MAX_FOLDS,
                "folds",
            )
        )
        if not folds or not layout.width:
            raise ValueError(f"There are no {'features' if folds else 'training rows'}")
        if any(fold.n_unusable for fold in folds):
            raise ValueError("Every training row needs a finite label")
        n_partitions = _get_num_partitions(
            df.sparkSession, sum(fold.size for fold in folds) * layout.n_columns
        )
        return cls(
            materialize(df.repartition(n_partitions, quote(row_id))),
            row_id,
            layout,
            folds,
        )

    @property
    def fold_sizes(self) -> dict[int, int]:
        """The number of rows in each fold."""
        return {fold.fold: fold.size for fold in self.folds}

    def fit(self, learner: Learner, holdout_fold: int | None = None) -> Ensemble:
        """Fit on all rows, excluding ``holdout_fold`` if given."""
        return self.fit_all([(learner, holdout_fold)])[0]

    def fit_all(
        self,
        requests: Sequence[tuple[Learner, int | None]],
        initial_trees: Mapping[tuple[Booster, int | None], Trees] | None = None,
    ) -> list[Ensemble]:
        """Fit each (learner, held-out fold) pair. Learners with the same ``bins`` share every pass over the data.

        ``initial_trees`` warm-starts some of the fits: those trees are applied in one pass and only the rest are grown.
        """
        members = [
            learner.members() if isinstance(learner, ForestRegressor) else [learner]
            for learner, _ in requests
        ]
        fits = [
            (member, holdout_fold)
            for group, (_, holdout_fold) in zip(members, requests)
            for member in group
        ]
        models = {}
        for n_bins in sorted({learner.bins for learner, _ in fits}):
            batch = list(dict.fromkeys(fit for fit in fits if fit[0].bins == n_bins))
            models |= zip(
                batch,
                self._boost(
                    batch, [(initial_trees or {}).get(fit, ()) for fit in batch], n_bins
                ),
            )
        fitted = map(models.get, fits)
        return [
            (
                Ensemble.mean_of(list(islice(fitted, len(group))))
                if isinstance(learner, ForestRegressor)
                else next(fitted)
            )
            for group, (learner, _) in zip(members, requests)
        ]

    def _boost(
        self,
        requests: Sequence[tuple[Booster, int | None]],
        initial_trees: Sequence[Trees],
        n_bins: int,
    ) -> list[Ensemble]:
        sizes = self.fold_sizes
        n_rows = sum(self.fold_sizes.values())
        low = min(fold.low for fold in self.folds)
        high = max(fold.high for fold in self.folds)
        if any(sizes.get(holdout_fold) == n_rows for _, holdout_fold in requests):
            raise ValueError(
                "Cross-validation needs training rows in at least two folds"
            )
        if any(learner.is_classifier for learner, _ in requests):
            if low < 0 or high > 1:
                raise ValueError("A classifier needs labels of 0 and 1")
            low, high = 0, 1

        def get_mean_label(holdout_fold: int | None) -> float:
            total = sum(fold.total for fold in self.folds if fold.fold != holdout_fold)
            return float(total / (n_rows - sizes.get(holdout_fold, 0)))

        if n_bins not in self._binned:
            keyed_df = self.rows.select(
                xxhash64(quote(self.row_id)).alias("key"), "label", "fold", "features"
            )
            self._binned[n_bins] = _BinnedData.of(
                keyed_df, find_bins(keyed_df, self.shape, n_bins), n_rows
            )
        fits = [
            FitSpec(learner, holdout_fold, get_mean_label(holdout_fold))
            for learner, holdout_fold in requests
        ]
        binned = self._binned[n_bins]
        task_bytes = CELL_BYTES * _get_cells_per_partition(self.rows.sparkSession)
        models = train_boosted_trees(
            binned.regrouped(fits),
            binned.bins,
            fits,
            initial_trees,
            n_rows,
            n_rows * (high - low),
            task_bytes,
        )
        split_sizes = [
            [n_rows - sizes.get(holdout_fold, 0), sizes.get(holdout_fold, np.nan)]
            for _, holdout_fold in requests
        ]
        return [
            replace(model, losses=model.losses / row_counts)
            for model, row_counts in zip(models, split_sizes)
        ]


class CrossValidationResult(NamedTuple):
    """A learner's out-of-fold predictions (column ``held_out``), training time, refitted model and per-fold models."""

    predictions: DataFrame
    seconds: float
    model: Ensemble | None
    fold_models: Mapping[int, Ensemble]

    def loss_curve(self) -> list[float]:
        """Return a boosted learner's held-out loss after each tree, averaged over the folds."""
        return np.mean(
            [model.losses[:, 1] for model in self.fold_models.values()], axis=0
        ).tolist()


def cross_validate(
    training: TrainingSet, learners: Mapping[str, Learner], refit: bool = False
) -> dict[str, CrossValidationResult]:
    """Fit every learner with each fold held out and, if ``refit`` is set, also on all rows.

    A learner's fits share their passes over the data, so extra folds add no Spark jobs. Bins are computed from the
    features of all rows, but held-out labels never leak into a fit. Learners run sequentially so that their training
    times are comparable.
    """
    holdout_folds = [None, *training.fold_sizes] if refit else list(training.fold_sizes)

    def validate_learner(learner: Learner) -> CrossValidationResult:
        start_time = time.perf_counter()
        models = dict(
            zip(
                holdout_folds,
                training.fit_all([(learner, fold) for fold in holdout_folds]),
            )
        )
        final_model = models.pop(None, None)
        seconds = time.perf_counter() - start_time
        return CrossValidationResult(
            with_out_of_fold_prediction(training.rows, models, "held_out"),
            seconds,
            final_model,
            models,
        )

    return {name: validate_learner(learner) for name, learner in learners.items()}


def _get_num_partitions(spark: SparkSession, n_cells: int) -> int:
    max_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return min(max_partitions, math.ceil(n_cells / _get_cells_per_partition(spark)))


def _get_cells_per_partition(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_CELLS_SETTING, str(DEFAULT_PARTITION_CELLS)))
