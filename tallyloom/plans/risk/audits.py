"""Pre-modelling input audits: distributions, table shapes, and join key cardinality and coverage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide
from pyspark.sql.types import NumericType, StringType

from tallyloom.functions.statistics import FeatureSpec
from tallyloom.operators.aggregates import compute_group_statistics
from tallyloom.operators.cleaning import select_column_names, sentinel_to_null
from tallyloom.operators.joins import DuplicateKeyError, join_one_to_one
from tallyloom.operators.profiling import (
    histograms,
    rows_per_key,
    table_shapes,
    value_counts,
)
from tallyloom.operators.reshape import union_with_source, union_all
from tallyloom.plans.risk.applications import (
    APPLICATION_TABLES,
    NUMERIC_SENTINELS,
    read_application_splits,
)
from tallyloom.runtime import run_concurrently
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import APPLICANT_ID, SPLIT, TARGET
from tallyloom.sources.tables import InputDirs, read_tables

HISTORY_TABLES = {
    "bureau": "bureau",
    "card": "credit_card_balance",
    "installments": "installments_payments",
    "pos": "pos_cash_balance",
    "previous": "previous_application",
}
CREDIT_TABLES = [*APPLICATION_TABLES.values(), *HISTORY_TABLES.values()]


def application_distribution_report(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    bins: int = 50,
) -> DataFrame:
    """Compute the raw value distribution of the target and every feature for the train and test splits.

    Numeric columns use equal-width bins over each split's own range, and string columns use value counts.
    Nulls are counted separately.
    """
    splits = read_application_splits(spark, input_dir)
    profiling_tasks = [
        partial(_compute_distributions, table, bins) for table in splits.values()
    ]
    shapes, *distributions = run_concurrently(
        spark, [partial(table_shapes, splits), *profiling_tasks]
    )
    Outputs(spark, output_dir).report(shapes=shapes)
    return union_with_source(dict(zip(splits, distributions)), SPLIT)


def _compute_distributions(table: DataFrame, bins: int) -> DataFrame:
    bins_df = histograms(
        table, select_column_names(table, NumericType, [APPLICANT_ID]), bins
    )
    categories_df = value_counts(table, select_column_names(table, StringType))
    counts_df = union_all(
        [
            bins_df.selectExpr("*", "'bin' AS kind", "string(bin) AS value"),
            categories_df.selectExpr("*", "'category' AS kind"),
        ]
    )
    return counts_df.selectExpr(
        "column_name",
        "IF(value IS NULL, 'missing', kind) AS kind",
        "coalesce(value, 'missing') AS bucket",
        "lower_edge",
        "n",
    )


def train_test_shared_bins(
    spark: SparkSession, input_dir: InputDirs, bins: int = 50
) -> DataFrame:
    """Compute train and test histograms on shared bins for every numeric feature to reveal distribution shift."""
    splits = read_application_splits(spark, input_dir)
    combined_df = sentinel_to_null(union_with_source(splits, SPLIT), NUMERIC_SENTINELS)
    columns = select_column_names(combined_df, NumericType, [APPLICANT_ID, TARGET])
    counts_df = histograms(
        combined_df,
        columns,
        bins,
        {f"n_{split}": f"{SPLIT} = '{split}'" for split in splits},
    )
    window = Window.partitionBy("column_name")
    shares = {
        f"{split}_share": try_divide(f"n_{split}", F.sum(f"n_{split}").over(window))
        for split in splits
    }
    return counts_df.where("bin IS NOT NULL").withColumns(shares)


def input_table_audit(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Report each credit table's shape, its duplicate and orphaned applicant IDs, and whether it joins one-to-one."""
    tables = read_tables(spark, input_dir, [*CREDIT_TABLES, "risk_template"])
    is_orphan = " + ".join(APPLICATION_TABLES.values()) + " = 0"
    audit_exprs = [
        f"""struct('{name}' AS table_name, coalesce(sum({name}), 0) AS n_rows, {len(table.columns)} AS n_columns,
            count_if({name} > 0) AS n_keys, count_if({name} > 1) AS n_repeated_keys,
            coalesce(max({name}), 0) AS max_rows_per_key, count_if({name} > 0 AND {is_orphan}) AS n_unknown_keys,
            count_if({name} > 1) = 0 AS one_to_one)"""
        for name, table in tables.items()
    ]
    audits_df = rows_per_key(tables, APPLICANT_ID).selectExpr(
        f"array({', '.join(audit_exprs)}) AS audits"
    )
    return audits_df.selectExpr("inline(audits)")


def history_coverage(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Return every applicant ID in the credit tables, with its split and a presence flag per history table."""
    counts_df = rows_per_key(read_tables(spark, input_dir, CREDIT_TABLES), APPLICANT_ID)
    split_cases = " ".join(
        f"WHEN {table} > 0 THEN '{split}'"
        for split, table in APPLICATION_TABLES.items()
    )
    presence_flags = [
        f"{table} > 0 AS in_{label}" for label, table in HISTORY_TABLES.items()
    ]
    return counts_df.selectExpr(
        APPLICANT_ID,
        f"CASE {split_cases} ELSE 'unknown' END AS {SPLIT}",
        *presence_flags,
    )


def validated_feature_join(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Join bureau (``_x``) and previous application (``_y``) annuity features with one-to-one validation.

    ``raw_join_refused`` indicates whether a join with the unaggregated bureau table fails the same validation.
    """
    train_df, bureau_df, previous_df = read_tables(
        spark, input_dir, ["application_train", "bureau", "previous_application"]
    ).values()
    applicants_df = train_df.select(APPLICANT_ID)
    features = [
        FeatureSpec("n_rows", "size", APPLICANT_ID),
        FeatureSpec("mean_annuity", "mean", "amt_annuity"),
    ]

    def join_annuity_features() -> DataFrame:
        joined_df = applicants_df
        for history_df in (bureau_df, previous_df):
            joined_df = join_one_to_one(
                joined_df,
                compute_group_statistics(history_df, [APPLICANT_ID], features),
                [APPLICANT_ID],
            )
        return joined_df

    def raw_join_has_duplicate_keys() -> bool:
        try:
            join_one_to_one(applicants_df, bureau_df, [APPLICANT_ID])
        except DuplicateKeyError:
            return True
        return False

    annuities_df, has_duplicate_keys = run_concurrently(
        spark, [join_annuity_features, raw_join_has_duplicate_keys]
    )
    return annuities_df.withColumn("raw_join_refused", lit(has_duplicate_keys))
