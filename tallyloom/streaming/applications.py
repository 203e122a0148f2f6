"""Streaming enrichment and scoring of applications. Each row is processed independently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyloom.functions.scalar import safe_divide
from tallyloom.functions.statistics import FeatureSpec
from tallyloom.learning.classifier import TableClassifier
from tallyloom.operators.joins import attach
from tallyloom.operators.peers import PeerStatistics
from tallyloom.plans.risk.applications import RATIOS
from tallyloom.plans.risk.loans import summarize_bureau
from tallyloom.runtime import run_concurrently, new_checkpoint_path
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.schemas import APPLICANT_ID
from tallyloom.streaming.sinks import StoredStream, append_stream, upsert_stream

PEER_SCORE_FEATURES = {
    ("name_education_type", "occupation_type"): [
        FeatureSpec("peer_mean_score", "mean", "ext_source_2")
    ]
}


def enrich_applications(
    applications: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    train: DataFrame,
    bureau: DataFrame,
) -> StoredStream:
    """Enrich each application with its payment rate, training-set peer group score and bureau loan summary.

    Both static tables are aggregated once at startup, and each micro-batch looks up only its own applicants' loans.
    Each micro-batch is appended exactly once. If an applicant appears again later, reads return the latest row.
    """
    bureau_summary_df = summarize_bureau(bureau).selectExpr(
        APPLICANT_ID,
        "bureau_size_credit_active AS bureau_rows",
        "bureau_debt_credit_ratio AS debt_credit_ratio",
    )
    spark = train.sparkSession
    loan_table = KeyedTable(
        spark, new_checkpoint_path(spark, "loan-summary"), [APPLICANT_ID]
    )
    setup_tasks = [
        partial(PeerStatistics.fit, train, PEER_SCORE_FEATURES),
        partial(loan_table.upsert, bureau_summary_df, "all"),
    ]
    peer_stats, _ = run_concurrently(spark, setup_tasks)

    def enrich_batch(batch_df: DataFrame, _: KeyedTable) -> DataFrame:
        return attach(
            peer_stats.attach(batch_df), loan_table.lookup(batch_df), [APPLICANT_ID]
        ).selectExpr(
            APPLICANT_ID,
            f"{safe_divide(*RATIOS['payment_rate'])} AS payment_rate",
            "peer_mean_score",
            "ext_source_2 - peer_mean_score AS score_diff",
            "bureau_rows",
            "debt_credit_ratio",
        )

    return upsert_stream(
        applications, folder, [APPLICANT_ID], interval, merge=enrich_batch
    )


def score_applications(
    applications: DataFrame, folder: str, interval: str | None = None, *, model_dir: str
) -> StoredStream:
    """Write each incoming applicant's default probability, predicted by the classifier saved in ``model_dir``."""
    classifier = TableClassifier.load(applications.sparkSession, model_dir)
    return append_stream(
        classifier.score(applications, [APPLICANT_ID]), folder, interval
    )
