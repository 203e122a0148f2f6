"""Feature vectors for model input: one array of doubles per row, with missing values kept as null."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.functions.names import double_array, quote_all

# Feature values are clipped to this magnitude so that every threshold is finite.
MAX_FEATURE_VALUE = 1e300


class FeatureLayout(NamedTuple):
    """Layout of the feature array: ``n_numbers`` numeric features followed by one column per entry in ``bundles``.

    Each entry is the size of a bundle of mutually exclusive one-hot features. Its column holds the zero-based offset of
    the active feature, or null, so the size of a row does not depend on the cardinality of its categorical features.
    """

    n_numbers: int
    bundles: tuple[int, ...] = ()

    @property
    def n_columns(self) -> int:
        """The length of the feature array."""
        return self.n_numbers + len(self.bundles)

    @property
    def width(self) -> int:
        """The number of features, counting each one-hot feature separately."""
        return self.n_numbers + sum(self.bundles)

    def locate(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's column and its offset within the bundle (-1 for numeric features)."""
        starts = self.first_features()
        columns = np.searchsorted(starts, features, "right") - 1
        return columns, np.where(
            columns < self.n_numbers, -1, features - starts[columns]
        )

    def first_features(self) -> np.ndarray:
        """Return the index of each column's first feature, followed by ``width``."""
        return np.append(
            np.arange(self.n_numbers), self.n_numbers + np.cumsum([0, *self.bundles])
        )


def assemble_features(
    df: DataFrame, passthrough_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and assemble the numeric ``feature_cols`` into the array column ``features``."""
    return df.selectExpr(
        *quote_all(passthrough_cols), f"{double_array(feature_cols)} AS features"
    )


def to_feature_matrix(features: pa.Array, layout: FeatureLayout) -> np.ndarray:
    """Convert a batch to an (n_columns, n_rows) matrix, with nulls as NaN and values clipped to ``MAX_FEATURE_VALUE``."""
    values = (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), layout.n_columns)
    )
    return np.clip(values.T, -MAX_FEATURE_VALUE, MAX_FEATURE_VALUE, order="C")


def fmix64(values: np.ndarray) -> np.ndarray:
    """Deterministically hash unsigned 64-bit integers with the MurmurHash3 finalizer."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)
