"""Fit robust outlier bounds for numeric columns and flag the rows outside them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from tallyloom.functions.names import quote
from tallyloom.functions.statistics import build_feature_specs
from tallyloom.operators.aggregates import spread_group_statistics
from tallyloom.operators.reshape import unpivot_columns
from tallyloom.runtime import collect_metadata

OutlierBounds = Mapping[str, tuple[float, float]]


def fit_outlier_bounds(
    df: DataFrame, columns: Sequence[str], reach: float
) -> OutlierBounds:
    """Compute each column's bounds as its median plus or minus ``reach`` interquartile ranges (IQR).

    The median and IQR are exact and computed on the asinh scale, which is logarithmic for large values and linear
    near 0. Columns with an IQR of zero get no bounds.
    """
    scaled_df = unpivot_columns(df, [], columns).selectExpr(
        "column_no", "asinh(cell) AS cell"
    )
    stats_df = spread_group_statistics(
        scaled_df,
        ["column_no"],
        build_feature_specs(["median", "iqr"], ["cell"], "{stat}"),
    )
    return {
        columns[column_no]: (
            math.sinh(median - reach * iqr),
            math.sinh(median + reach * iqr),
        )
        for column_no, median, iqr in sorted(
            collect_metadata(stats_df, len(columns), "columns")
        )
        if iqr
    }


def mark_outliers(df: DataFrame, bounds: OutlierBounds) -> DataFrame:
    """Add ``outlying_columns``, a comma-separated list of the out-of-bounds columns, empty if there are none.

    Null values are never flagged as outliers.
    """
    outlier_exprs = [
        when(~col(quote(column)).between(*column_bounds), column)
        for column, column_bounds in bounds.items()
    ]
    return df.withColumn("outlying_columns", concat_ws(",", *outlier_exprs))
