"""Late payment and overpayment features computed from applicants' installment payments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tallyloom.functions.scalar import flag
from tallyloom.functions.statistics import FeatureSpec, build_feature_specs
from tallyloom.operators.aggregates import (
    approximate_quartiles,
    compute_group_statistics,
    spread_group_statistics,
    filter_unique_keys,
)
from tallyloom.operators.cleaning import with_expressions
from tallyloom.operators.joins import attach
from tallyloom.operators.ordering import top_n_rows
from tallyloom.operators.recency import ALL_ROWS, last_k_features, last_k_statistics
from tallyloom.operators.sampling import sample_rows
from tallyloom.operators.skew import apply_skew_aware
from tallyloom.operators.user_code import (
    Aggregator,
    aggregate_value_counts,
    aggregate_groups,
)
from tallyloom.plans.risk.loans import measures_of, rollup
from tallyloom.sources.schemas import APPLICANT_ID, LOAN_ID, SCHEMAS
from tallyloom.sources.tables import InputDirs, read_table

TABLE = "installments_payments"
INSTALMENT_KEY = [
    APPLICANT_ID,
    LOAN_ID,
    "num_instalment_version",
    "num_instalment_number",
]

# Payments have no primary key and due dates can tie, so all other columns are tiebreakers.
# Rows that still tie are exact duplicates.
PAYMENT_ORDER = [
    "days_instalment",
    *[c for c in SCHEMAS[TABLE] if c not in (APPLICANT_ID, "days_instalment")],
]

DAYS_LATE = "instalment_paid_late_in_days"
IS_LATE = "instalment_paid_late"
OVERPAID = "instalment_paid_over_amount"
IS_OVERPAID = "instalment_paid_over"
GAPS = {
    DAYS_LATE: "days_entry_payment - days_instalment",
    IS_LATE: flag("days_entry_payment > days_instalment"),
    OVERPAID: "amt_payment - amt_instalment",
    IS_OVERPAID: flag("amt_payment > amt_instalment"),
}

# Statistics computed per numeric measure, and window sizes (in rows) for the last-k statistics and trends.
MEASURE_STATS = ("sum", "mean", "max", "min", "std", "median", "skew", "kurt", "iqr")
RECENT_COUNTS = (1, 5, 10, 20, 50, 100)
TREND_COUNTS = (10, 50, 100, 500)


def _build_payment_features(
    flag_stats: tuple[str, ...], skew: str
) -> list[FeatureSpec]:
    return [
        FeatureSpec(f"{measure}_{stat}", skew if stat == "skew" else stat, measure)
        for measure in ("num_instalment_version", *GAPS)
        for stat in (flag_stats if measure in (IS_LATE, IS_OVERPAID) else MEASURE_STATS)
    ]


def _with_strict_shape_stats(
    features: list[FeatureSpec], strict: bool
) -> list[FeatureSpec]:
    return [
        f._replace(strict=strict and f.stat in ("skew_pop", "kurt", "iqr"))
        for f in features
    ]


HISTORY_FEATURES = _build_payment_features(("sum", "mean"), skew="skew")
RECENT_FEATURES = _build_payment_features(("count", "mean"), skew="skew_pop")
TREND_FEATURES = {
    k: build_feature_specs(
        ["trend"], [DAYS_LATE, OVERPAID], f"last_{k}_period_trend_{{column}}"
    )
    for k in TREND_COUNTS
}


def with_payment_gaps(payments_df: DataFrame) -> DataFrame:
    """Add columns for days late and amount overpaid, each with a flag marking positive values."""
    return with_expressions(payments_df, GAPS)


def summarize_installments(payments_df: DataFrame) -> DataFrame:
    """Return one row per applicant with 30 statistics of the raw columns."""
    return compute_group_statistics(
        payments_df, [APPLICANT_ID], rollup("installments", sorted(measures_of(TABLE)))
    )


def summarize_payment_history(
    payments_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per applicant with 31 statistics over their full payment history."""
    return compute_group_statistics(
        with_payment_gaps(payments_df),
        [APPLICANT_ID],
        _with_strict_shape_stats(HISTORY_FEATURES, strict),
    )


def summarize_payments(payments_df: DataFrame) -> DataFrame:
    """Return one row per applicant with 31 full-history statistics, 186 last-k statistics and 8 trends.

    All features share one shuffle and one ranking. Only for hot keys are the full-history and last-k features
    computed separately and then joined.
    """
    features_by_k = {
        k: [f._replace(name=f"last_{k}_{f.name}") for f in RECENT_FEATURES]
        for k in RECENT_COUNTS
    }
    for k, trend_features in TREND_FEATURES.items():
        features_by_k.setdefault(k, []).extend(trend_features)

    def aggregate_regular_keys(df: DataFrame) -> DataFrame:
        return last_k_features(
            df,
            [APPLICANT_ID],
            PAYMENT_ORDER,
            {ALL_ROWS: HISTORY_FEATURES, **features_by_k},
        )

    def aggregate_hot_keys(df: DataFrame) -> DataFrame:
        history_df = spread_group_statistics(df, [APPLICANT_ID], HISTORY_FEATURES)
        return attach(
            history_df,
            last_k_features(df, [APPLICANT_ID], PAYMENT_ORDER, features_by_k),
            [APPLICANT_ID],
        )

    return apply_skew_aware(
        with_payment_gaps(payments_df),
        [APPLICANT_ID],
        aggregate_regular_keys,
        aggregate_hot_keys,
    )


def installment_payment_gaps(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Return every payment row with its days late, amount overpaid and the corresponding flags."""
    return with_payment_gaps(read_table(spark, input_dir, TABLE))


def installment_rollup(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Aggregate the raw installment amount, day and number columns per applicant."""
    return summarize_installments(read_table(spark, input_dir, TABLE))


def installment_history_stats(
    spark: SparkSession, input_dir: InputDirs, strict: bool = False
) -> DataFrame:
    """Compute moments and exact quartile statistics of days late, overpayment and schedule version per applicant.

    Skewness is bias-corrected. With ``strict``, kurtosis and IQR are null if any input value is missing.
    """
    return summarize_payment_history(read_table(spark, input_dir, TABLE), strict)


def installment_last_k_stats(
    spark: SparkSession, input_dir: InputDirs, strict: bool = False
) -> DataFrame:
    """Compute 31 payment statistics over each applicant's latest 1, 5, 10, 20, 50 and 100 rows.

    Skewness is not bias-corrected. With ``strict``, skewness, kurtosis and IQR are null if any input value is missing.
    """
    payments_df = installment_payment_gaps(spark, input_dir)
    features = _with_strict_shape_stats(RECENT_FEATURES, strict)
    return last_k_statistics(
        payments_df, [APPLICANT_ID], PAYMENT_ORDER, RECENT_COUNTS, features
    )


def installment_trends(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Fit linear trends of days late and overpayment over each applicant's latest 10, 50, 100 and 500 rows.

    Rows are numbered from newest to oldest, so a positive slope means that the measure has been decreasing.
    """
    return last_k_features(
        installment_payment_gaps(spark, input_dir),
        [APPLICANT_ID],
        PAYMENT_ORDER,
        TREND_FEATURES,
    )


def approx_lateness_quartiles(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Estimate each applicant's quartiles of days late in a single pass, with at most 0.1% rank error."""
    return approximate_quartiles(
        installment_payment_gaps(spark, input_dir), [APPLICANT_ID], DAYS_LATE
    )


def sample_installments(
    spark: SparkSession, input_dir: InputDirs, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of payment rows for prototyping features on a small table."""
    return sample_rows(read_table(spark, input_dir, TABLE), size, seed)


def single_row_installments(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Keep installments with exactly one payment row, dropping all rows of split or duplicate payments."""
    return filter_unique_keys(read_table(spark, input_dir, TABLE), INSTALMENT_KEY)


def top_late_payments(
    spark: SparkSession, input_dir: InputDirs, size: int = 100
) -> DataFrame:
    """Return the top ``size`` payments by days late."""
    payments_df = read_table(spark, input_dir, TABLE)
    days_late_df = with_expressions(payments_df, {"days_late": GAPS[DAYS_LATE]}).where(
        "days_late IS NOT NULL"
    )
    return top_n_rows(
        days_late_df, [desc("days_late"), *map(asc_nulls_last, SCHEMAS[TABLE])], size
    )


def user_group_aggregate(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute the IQR of days late with a custom Python aggregation. It is null for applicants with unpaid rows."""
    payments_df = installment_payment_gaps(spark, input_dir).select(
        APPLICANT_ID, DAYS_LATE
    )
    builtin_features = [
        FeatureSpec("n_rows", "size", DAYS_LATE),
        FeatureSpec("mean_days_late", "mean", DAYS_LATE),
    ]
    return aggregate_value_counts(
        payments_df,
        [APPLICANT_ID],
        DAYS_LATE,
        {"strict_iqr": _strict_iqr},
        builtin_features,
    )


def largest_payments_share(
    spark: SparkSession, input_dir: InputDirs, k: int = 3
) -> DataFrame:
    """Compute the share of each applicant's total made up by their ``k`` largest payments, to spot lump-sum repayment.

    Uses a custom Python aggregator whose state is the top ``k`` payments and the total. Null if the total is 0.
    """

    def build_state(amounts: np.ndarray, total: float) -> tuple[np.ndarray, float]:
        return np.sort(amounts[~np.isnan(amounts)])[-k:], total

    aggregator = Aggregator(
        partial=lambda amounts: build_state(amounts, np.nansum(amounts)),
        merge=lambda left, right: build_state(
            np.append(left[0], right[0]), left[1] + right[1]
        ),
        finish=lambda state: state[0].sum() / state[1] if state[1] else None,
    )
    return aggregate_groups(
        read_table(spark, input_dir, TABLE),
        [APPLICANT_ID],
        "amt_payment",
        {"largest_share": aggregator},
    )


def _strict_iqr(values: np.ndarray, counts: np.ndarray) -> float | None:
    if np.isnan(values[0]):
        return None
    end_ranks = np.cumsum(counts) - 1
    ranks = np.column_stack([end_ranks - counts + 1, end_ranks]).ravel()
    q1, q3 = np.interp(
        [0.25 * end_ranks[-1], 0.75 * end_ranks[-1]], ranks, np.repeat(values, 2)
    )
    return q3 - q1
