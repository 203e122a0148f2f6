"""Row-wise statistics across columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyloom.functions.names import alias_expressions, double_array, quote_all
from tallyloom.functions.scalar import array_sum, safe_divide, sorted_quantile

# Intermediate array columns in dependency order; Spark prunes the unused ones. They are derived from the non-zero
# values and the zero count, so the cost of a sparse row depends mostly on its number of non-zero values.
_INTERMEDIATE_ARRAYS = {
    "_nonzero": "array_compact(_occupied)",
    "_positive": "filter(_nonzero, v -> v > 0)",
    "_known": "concat(_nonzero, array_repeat(0D, _zeros))",
    "_sorted": "sort_array(_known)",
}
_MEAN_LOG_SQL = safe_divide(array_sum("_positive", "log1p(v)"), "size(_positive)")

# Nulls are ignored. If no values remain, the sum and the counts are 0 and the other statistics are null.
ROW_STATISTICS = {
    "min": "array_min(_known)",
    "max": "array_max(_known)",
    "sum": array_sum("_nonzero"),
    "mean": safe_divide(array_sum("_nonzero"), "size(_nonzero) + _zeros"),
    "median": sorted_quantile("_sorted", 0.5),
    "n_zeros": "_zeros",
    "n_nonzero": "size(_nonzero)",
    "nonzero_min": "array_min(_nonzero)",
    "nonzero_max": "array_max(_nonzero)",
    "nonzero_mean": safe_divide(array_sum("_nonzero"), "size(_nonzero)"),
    "positive_log_mean": f"expm1({_MEAN_LOG_SQL})",
}


def compute_row_statistics(
    df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    statistics: Mapping[str, str],
) -> DataFrame:
    """Return ``keep_cols`` plus row-wise ``statistics``, a mapping of output names to ``ROW_STATISTICS`` keys."""
    arrays_df = df.selectExpr(
        *quote_all(keep_cols), f"array_remove({double_array(columns)}, 0D) AS _occupied"
    )
    for expr in alias_expressions(
        {"_zeros": f"{len(columns)} - size(_occupied)", **_INTERMEDIATE_ARRAYS}
    ):
        arrays_df = arrays_df.selectExpr("*", expr)
    stat_exprs = {name: ROW_STATISTICS[stat] for name, stat in statistics.items()}
    return arrays_df.selectExpr(*quote_all(keep_cols), *alias_expressions(stat_exprs))
