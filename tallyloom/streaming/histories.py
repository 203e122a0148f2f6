"""Per-applicant features computed from streams of history records.

No watermark is set, because late records must be included no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, size, struct

from tallyloom.functions.names import alias_expressions
from tallyloom.functions.statistics import FeatureSpec, build_feature_specs
from tallyloom.operators.aggregates import (
    GROUP_ROWS_COL,
    compute_group_statistics,
    compute_collected_statistics,
)
from tallyloom.operators.recency import last_k_members
from tallyloom.plans.risk.installments import (
    DAYS_LATE,
    IS_LATE,
    PAYMENT_ORDER,
    with_payment_gaps,
)
from tallyloom.plans.risk.prior_applications import DECISION_FLAGS, DECISION_ORDER
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.schemas import APPLICANT_ID, LOAN_ID
from tallyloom.streaming.sinks import StoredStream, upsert_stream

PAYMENT_TOTAL_FEATURES = [
    FeatureSpec("n_rows", "size", APPLICANT_ID),
    FeatureSpec("n_late", "sum", IS_LATE),
    FeatureSpec("late_share", "mean", IS_LATE),
    *build_feature_specs(["mean", "max", "var"], [DAYS_LATE], "{stat}_days_late"),
    FeatureSpec("total_paid", "sum", "amt_payment"),
]
RECENT_LATENESS_FEATURES = [
    FeatureSpec("late_share", "mean", IS_LATE),
    FeatureSpec("mean_days_late", "mean", DAYS_LATE),
    FeatureSpec("trend", "trend", DAYS_LATE),
]


def keep_payment_totals(
    payments: DataFrame, folder: str, interval: str | None = None
) -> StoredStream:
    """Maintain each applicant's late-payment statistics and total paid, using constant-size state per applicant."""
    totals_df = compute_group_statistics(
        with_payment_gaps(payments), [APPLICANT_ID], PAYMENT_TOTAL_FEATURES
    )
    return upsert_stream(totals_df, folder, [APPLICANT_ID], interval)


def keep_latest_decisions(
    applications: DataFrame, folder: str, interval: str | None = None
) -> StoredStream:
    """Maintain each applicant's latest decision and application count.

    Every application ID is retained in state, so duplicates are dropped no matter when they arrive.
    """
    latest_decision = F.max(struct(*DECISION_ORDER, "name_contract_status")).alias(
        "newest"
    )
    decisions_df = (
        applications.dropDuplicates([APPLICANT_ID, LOAN_ID])
        .groupBy(APPLICANT_ID)
        .agg(latest_decision, count("*").alias("n_applications"))
        .select(APPLICANT_ID, "newest.*", "n_applications")
    )
    columns = [
        APPLICANT_ID,
        LOAN_ID,
        "days_decision",
        "name_contract_status",
        *alias_expressions(DECISION_FLAGS),
        "n_applications",
    ]
    return upsert_stream(
        decisions_df.selectExpr(*columns), folder, [APPLICANT_ID], interval
    )


def keep_recent_lateness(
    payments: DataFrame, folder: str, interval: str | None = None, k: int = 10
) -> StoredStream:
    """Maintain late-payment statistics and their trend over each applicant's ``k`` latest installments.

    Those installments are stored alongside the features and ranked together with each micro-batch, so late-arriving
    rows are ordered correctly. Hot keys are limited to ``k`` rows per partition before the shuffle.
    """

    def merge_batch(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
        if table.exists():
            batch_df = batch_df.unionByName(
                table.lookup(batch_df)
                .select(APPLICANT_ID, inline(GROUP_ROWS_COL))
                .select(batch_df.columns)
            )
        latest_df = last_k_members(
            with_payment_gaps(batch_df),
            [APPLICANT_ID],
            PAYMENT_ORDER,
            k,
            [*PAYMENT_ORDER, DAYS_LATE, IS_LATE],
        )
        with_count_df = latest_df.withColumn("n_rows", size(GROUP_ROWS_COL))
        return compute_collected_statistics(
            with_count_df, with_count_df.columns, RECENT_LATENESS_FEATURES
        )

    stream_df = payments.select(APPLICANT_ID, *PAYMENT_ORDER)
    return upsert_stream(
        stream_df,
        folder,
        [APPLICANT_ID],
        interval,
        merge=merge_batch,
        bucketed=True,
        hidden=[GROUP_ROWS_COL],
    )
