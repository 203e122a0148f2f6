"""Per-key summary statistics that can be updated incrementally, without rescanning old rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyloom.functions.names import alias_expressions, quote_all
from tallyloom.functions.statistics import build_feature_specs
from tallyloom.operators.aggregates import compute_group_statistics
from tallyloom.operators.joins import attach

_MERGED_COUNT_SQL = "(count_new + coalesce(count_old, 0))"
_MERGED_SUM_SQL = "(sum_new + coalesce(sum_old, 0))"
# Parallel variance formula: squared deviations within each part, plus those between the parts' means. Unlike a
# running sum of squares, this is numerically stable when the values are large and close together.
_MERGED_SQUARED_DEVIATIONS_SQL = f"""coalesce(var_new * (count_new - 1), 0) + coalesce(var_old * (count_old - 1), 0)
    + coalesce(try_divide(pow(mean_new - mean_old, 2) * count_new * count_old, {_MERGED_COUNT_SQL}), 0)"""

_MERGE_EXPRESSIONS = {
    "size": "size_new + coalesce(size_old, 0)",
    "count": _MERGED_COUNT_SQL,
    "mean": f"try_divide({_MERGED_SUM_SQL}, {_MERGED_COUNT_SQL})",
    "min": "least(min_new, min_old)",
    "max": "greatest(max_new, max_old)",
    "sum": _MERGED_SUM_SQL,
    "var": f"IF({_MERGED_COUNT_SQL} > 1, ({_MERGED_SQUARED_DEVIATIONS_SQL}) / ({_MERGED_COUNT_SQL} - 1), NULL)",
}


def summarize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute per-key ``size`` and the ``count``, ``mean``, ``min``, ``max``, ``sum`` and ``var`` of a column."""
    return compute_group_statistics(
        df, keys, build_feature_specs(_MERGE_EXPRESSIONS, [column], "{stat}")
    )


def merge_summaries(
    new_df: DataFrame,
    old_df: DataFrame,
    keys: Sequence[str],
    extra_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge the summaries for the keys in ``new_df``, as if computed from the source rows of both tables.

    ``extra_exprs`` merges additional columns, as SQL expressions over ``NAME_new`` and ``NAME_old``.
    """
    joined_df = attach(new_df, old_df, keys, suffixes=("_new", "_old"))
    return joined_df.selectExpr(
        *quote_all(keys),
        *alias_expressions({**_MERGE_EXPRESSIONS, **(extra_exprs or {})}),
    )
