"""Feature store for card balance statistics, updated incrementally from monthly batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.operators.incremental import merge_summaries, summarize
from tallyloom.plans.risk.loans import ROLLUP_STATS
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.schemas import APPLICANT_ID


class CardFeatureStore:
    """Per-applicant balance statistics over all statements ingested so far."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [APPLICANT_ID])

    def merge(self, statements_df: DataFrame, delivery: int) -> bool:
        """Merge batch number ``delivery`` without rereading earlier batches, upserting only the affected applicants.

        Batches may arrive out of order. The merge is idempotent: an already applied batch is a no-op and returns False.
        """
        change_id = f"delivery-{delivery}"
        if self._table.has_applied(change_id):
            return False
        updates_df = summarize(statements_df, [APPLICANT_ID], "amt_balance").withColumn(
            "delivery", lit(delivery)
        )
        if self._table.exists():
            merge_exprs = {"delivery": "greatest(delivery_new, delivery_old)"}
            updates_df = merge_summaries(
                updates_df,
                self._table.lookup(statements_df),
                [APPLICANT_ID],
                merge_exprs,
            )
        return self._table.upsert(updates_df, change_id)

    def read(self) -> DataFrame:
        """Return the current features, one row per applicant."""
        stat_exprs = [f"{stat} AS {stat}_balance" for stat in ROLLUP_STATS]
        return self._table.read().selectExpr(
            APPLICANT_ID, "delivery AS last_delivery", "size AS n_rows", *stat_exprs
        )
