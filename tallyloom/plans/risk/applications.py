"""Features derived from the application tables alone: ratios, external scores and peer group statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.scalar import flag, safe_divide, weighted_sum
from tallyloom.functions.statistics import FeatureSpec
from tallyloom.operators.cleaning import sentinel_to_null, with_expressions
from tallyloom.operators.peers import DEVIATIONS, PeerStatistics, with_deviations
from tallyloom.operators.reshape import union_with_source, unpivot_column_groups
from tallyloom.operators.rowwise import compute_row_statistics
from tallyloom.sources.schemas import APPLICANT_ID, SPLIT
from tallyloom.sources.tables import InputDirs, read_tables

APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
APPLICANT_KEYS = [SPLIT, APPLICANT_ID]

# Sentinel values that the source system uses for "not applicable".
NUMERIC_SENTINELS = {"days_employed": 365243}
SENTINELS = {**NUMERIC_SENTINELS, "organization_type": "XNA"}

# Ratio name -> (numerator, denominator).
RATIOS = {
    "annuity_income_percentage": ("amt_annuity", "amt_income_total"),
    "car_to_birth_ratio": ("own_car_age", "days_birth"),
    "car_to_employ_ratio": ("own_car_age", "days_employed"),
    "children_ratio": ("cnt_children", "cnt_fam_members"),
    "credit_to_annuity_ratio": ("amt_credit", "amt_annuity"),
    "credit_to_goods_ratio": ("amt_credit", "amt_goods_price"),
    "credit_to_income_ratio": ("amt_credit", "amt_income_total"),
    "days_employed_percentage": ("days_employed", "days_birth"),
    "income_credit_percentage": ("amt_income_total", "amt_credit"),
    "income_per_child": ("amt_income_total", "1D + cnt_children"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "payment_rate": ("amt_annuity", "amt_credit"),
    "phone_to_birth_ratio": ("days_last_phone_change", "days_birth"),
    "phone_to_employ_ratio": ("days_last_phone_change", "days_employed"),
}

# Weights of the external scores, and the row-wise statistics computed across them.
SCORE_WEIGHTS = {"ext_source_1": 2, "ext_source_2": 3, "ext_source_3": 4}
SCORE_SUMMARIES = {
    "external_sources_min": "min",
    "external_sources_max": "max",
    "external_sources_sum": "sum",
    "external_sources_mean": "mean",
    "external_sources_nanmedian": "median",
}

# Categorical columns that define peer groups, keyed by the alias used in feature names.
PEER_KEYS = {
    "gender": "code_gender",
    "education": "name_education_type",
    "occupation": "occupation_type",
    "organization": "organization_type",
    "commuter": "reg_city_not_work_city",
}

# Statistics to compute for each combination of grouping keys.
PEER_GROUPS = {
    "gender_education": """max_amt_annuity max_amt_credit mean_ext_source_1 mean_ext_source_2
        max_own_car_age sum_own_car_age""",
    "gender_organization": "mean_amt_annuity mean_amt_income_total mean_days_registration mean_ext_source_1",
    "gender_commuter": "mean_amt_annuity mean_cnt_children mean_days_id_publish",
    "gender_education_occupation_commuter": "mean_ext_source_1 mean_ext_source_2",
    "education_occupation": """mean_amt_credit mean_amt_req_credit_bureau_year mean_apartments_avg
        mean_basementarea_avg mean_ext_source_1 mean_ext_source_2 mean_ext_source_3
        mean_nonlivingarea_avg mean_own_car_age mean_years_build_avg""",
    "education_occupation_commuter": "mean_elevators_avg mean_ext_source_1",
    "occupation": """mean_amt_annuity mean_cnt_children mean_cnt_fam_members mean_days_birth
        mean_days_employed mean_days_id_publish mean_days_registration
        mean_ext_source_1 mean_ext_source_2 mean_ext_source_3""",
}

PEER_RECIPES = {
    (SPLIT, *map(PEER_KEYS.get, group.split("_"))): [
        FeatureSpec(f"{group}_{measure}", *measure.split("_", 1))
        for measure in measures.split()
    ]
    for group, measures in PEER_GROUPS.items()
}
PEER_FEATURES = [feature for features in PEER_RECIPES.values() for feature in features]

# Day columns are negative offsets from the application date, so a higher value is more recent.
AGE_FLAGS = {
    "employed_under_2000_days": flag("days_employed > -2000"),
    "younger_than_14000_days": flag("days_birth > -14000"),
}


def read_application_splits(
    spark: SparkSession, input_dir: InputDirs
) -> dict[str, DataFrame]:
    """Read the train and test application tables, keyed by split."""
    return select_application_splits(
        read_tables(spark, input_dir, list(APPLICATION_TABLES.values()))
    )


def select_application_splits(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Select the train and test application tables from ``tables``, keyed by split."""
    return {split: tables[name] for split, name in APPLICATION_TABLES.items()}


def clean_applications(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits and replace sentinel values with null."""
    return sentinel_to_null(union_with_source(splits, SPLIT), SENTINELS)


def with_applicant_features(applications_df: DataFrame) -> DataFrame:
    """Add the ratios and external score statistics to cleaned applications."""
    feature_exprs = {name: safe_divide(*operands) for name, operands in RATIOS.items()}
    feature_exprs["external_sources_weighted"] = weighted_sum(SCORE_WEIGHTS)
    features_df = with_expressions(applications_df, feature_exprs)
    return compute_row_statistics(
        features_df, features_df.columns, list(SCORE_WEIGHTS), SCORE_SUMMARIES
    )


def with_peer_statistics(applications_df: DataFrame) -> DataFrame:
    """Add each applicant's peer group statistics, computed within the same split."""
    return PeerStatistics.fit(applications_df, PEER_RECIPES).attach(applications_df)


def with_peer_deviations(applications_df: DataFrame) -> DataFrame:
    """Add the deviations from the peer statistics and the two age flags. Requires the peer statistic columns."""
    return with_expressions(with_deviations(applications_df, PEER_FEATURES), AGE_FLAGS)


def application_features(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute 14 ratios and six external score statistics for each applicant.

    A ratio with a zero denominator is null, so that no feature is infinite.
    """
    features_df = with_applicant_features(
        clean_applications(read_application_splits(spark, input_dir))
    )
    return features_df.selectExpr(
        *APPLICANT_KEYS, *RATIOS, "external_sources_weighted", *SCORE_SUMMARIES
    )


def peer_group_stats(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute 37 peer group statistics for each applicant, grouping by split and categorical columns."""
    features_df = with_peer_statistics(
        clean_applications(read_application_splits(spark, input_dir))
    )
    return features_df.selectExpr(
        *APPLICANT_KEYS, *[feature.name for feature in PEER_FEATURES]
    )


def peer_group_deviation(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute each applicant's deviations from the peer statistics: one row of signed and one of absolute differences."""
    features_df = with_peer_deviations(
        with_peer_statistics(
            clean_applications(read_application_splits(spark, input_dir))
        )
    )
    cols_by_kind = {
        kind: {f.name: f"{f.name}_{kind}" for f in PEER_FEATURES} for kind in DEVIATIONS
    }
    return unpivot_column_groups(
        features_df, APPLICANT_KEYS, "kind", cols_by_kind, repeat=list(AGE_FLAGS)
    )
