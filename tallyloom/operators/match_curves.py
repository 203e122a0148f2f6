"""Coverage and error curves for target matching as the maximum lag increases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallyloom.operators.joins import attach
from tallyloom.operators.reshape import counter, union_all
from tallyloom.runtime import collect_metadata

SCORE_TOLERANCE = 1e-9


def compute_coverage_curve(
    first_matches_df: DataFrame, n_lags: int, targets_df: DataFrame | None = None
) -> DataFrame:
    """For each ``max_lag``, count the rows matched at or below that lag and the fraction that equal the target.

    ``first_matches_df`` holds each row's first match, and ``targets_df`` holds ``(id, target)`` if targets are known.
    """
    labeled_df = (
        first_matches_df.withColumn("target", lit(None))
        if targets_df is None
        else attach(first_matches_df, targets_df, ["id"])
    )
    per_lag_df = labeled_df.groupBy("lag").agg(
        count("*").alias("found"), expr("sum(int(value = target)) AS correct")
    )
    exploded_df = per_lag_df.selectExpr(
        "found", "correct", f"explode(sequence(lag, {n_lags - 1})) AS max_lag"
    )
    return (
        union_all(
            [exploded_df, counter(first_matches_df.sparkSession, n_lags, "max_lag")]
        )
        .groupBy("max_lag")
        .agg(
            expr("coalesce(sum(found), 0) AS leaky_count"),
            expr("try_divide(sum(correct), sum(found)) AS leaky_correct"),
        )
    )


def compute_error_curve(df: DataFrame, n_lags: int) -> DataFrame:
    """For each ``cutoff``, compute the root mean squared log error (RMSLE) using only matches below that lag.

    ``df`` has the ``target``, the first match's ``lag`` and ``value``, and ``fallback``, the log prediction used
    when there is no match. Errors are pre-aggregated by first-match lag, so one scan covers all cutoffs.
    """
    per_lag_df = df.groupBy("lag").agg(
        count("*").alias("n_rows"),
        expr("sum(pow(log1p(value) - log1p(target), 2)) AS matched"),
        expr("sum(pow(fallback - log1p(target), 2)) AS unmatched"),
    )
    exploded_df = per_lag_df.selectExpr(
        "*", f"explode(sequence(0, {n_lags - 1})) AS cutoff"
    )
    return (
        union_all([exploded_df, counter(df.sparkSession, n_lags, "cutoff")])
        .groupBy("cutoff")
        .agg(
            expr(
                "sqrt(try_divide(sum(IF(lag < cutoff, matched, unmatched)), sum(n_rows))) AS score"
            )
        )
    )


def select_best_cutoff(curve_df: DataFrame, n_lags: int) -> tuple[int, float | None]:
    """Return the smallest cutoff within ``SCORE_TOLERANCE`` of the lowest score, along with the lowest score."""
    rows = collect_metadata(curve_df.where("score IS NOT NULL"), n_lags, "cutoffs")
    best_score = min((row.score for row in rows), default=None)
    return (
        min(
            (row.cutoff for row in rows if row.score <= best_score + SCORE_TOLERANCE),
            default=0,
        ),
        best_score,
    )
