"""Unshuffled folds for cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyloom.functions.names import quote_all
from tallyloom.operators.ordering import with_row_numbers


def assign_folds(
    df: DataFrame, order_by: Sequence[str], n_folds: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add ``fold`` by splitting each stratum, sorted by ``order_by``, into near-equal contiguous folds, largest first."""
    fold_expr = fold_index_expr(n_folds)
    return with_row_numbers(df, order_by, strata).selectExpr(
        *quote_all(df.columns), f"{fold_expr} AS fold"
    )


def fold_index_expr(n_folds: int) -> str:
    """Return the SQL expression for the fold index of a row numbered by ``with_row_numbers``."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    base_size = f"(n_rows div {n_folds})"
    remainder = f"(n_rows % {n_folds})"
    return f"int(IF(row_no < {remainder} * ({base_size} + 1), row_no div ({base_size} + 1), (row_no - {remainder}) div {base_size}))"
