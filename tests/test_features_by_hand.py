"""Check each feature table against hand-computed values on a few synthetic rows."""

import pytest

from tallyloom.plans.risk import applications, installments
from tests.support import table_of

APPLICATION_COLUMNS = """sk_id_curr code_gender name_education_type occupation_type organization_type
    reg_city_not_work_city amt_annuity days_employed ext_source_1 ext_source_2 ext_source_3 amt_income_total
    amt_credit amt_goods_price cnt_children cnt_fam_members own_car_age days_birth days_last_phone_change"""
INPUT_TABLES = {
    "application_train": (
        APPLICATION_COLUMNS,
        [
            (
                1,
                "F",
                "school",
                "cook",
                "inn",
                0,
                10,
                -1000,
                0.1,
                0.2,
                0.6,
                100,
                200,
                160,
                1,
                4,
                5,
                -10_000,
                -500,
            ),
            (2, "F", "school", "cook", "XNA", 1, 30, 365243, 0.5, None, None, 0),
            (3, "M", "college", "cook", "inn", 0, 50, -3000),
        ],
    ),
    "application_test": (APPLICATION_COLUMNS, [(4, "F", "school", None, "inn", 0, 70)]),
    "bureau": (
        """sk_id_curr credit_active credit_type days_credit days_credit_enddate amt_credit_sum amt_credit_sum_debt
        amt_credit_sum_overdue cnt_credit_prolong""",
        [
            (1, "Closed", "car", -10, -5, 100, 0, 0, 0),
            (1, "Active", "car", -20, 30, 300, 80, 20, 2),
            (1, None, "home", -60, None, None, None, None, 1),
            (1, "closed", None, None, 0, None, None, None, None),
        ],
    ),
    "credit_card_balance": (
        """sk_id_curr sk_id_prev amt_credit_limit_actual amt_balance cnt_instalment_mature_cum sk_dpd
        amt_drawings_atm_current amt_drawings_current""",
        [
            (1, 7, 100, 20, 1, 0, 5, 10),
            (1, 7, 100, 50, 2, 8, 5, 30),
            (1, 7, 200, 200, 3, 0, None, None),
            (1, 8, 0, 10, 5, 0, None, None),
        ],
    ),
    "pos_cash_balance": (
        "sk_id_curr months_balance sk_dpd",
        [(1, -1, 0), (1, -2, 6), (1, -3, None)],
    ),
    "previous_application": (
        "sk_id_curr sk_id_prev days_decision name_contract_status cnt_payment",
        [
            (1, 7, -9, "Approved", 6),
            (1, 8, -9, "Refused", 12),
            (1, 5, -30, "Approved", 18),
            (1, 6, None, None, 4),
        ],
    ),
    "installments_payments": (
        "sk_id_curr days_instalment days_entry_payment amt_instalment amt_payment",
        [(1, -30, -32, 10, 10), (1, -20, -20, 10, 13), (1, -10, -2, 10, 4)],
    ),
}

PEER_FEATURE_NAMES = """
    gender_education_max_amt_annuity gender_education_max_amt_credit gender_education_mean_ext_source_1
    gender_education_mean_ext_source_2 gender_education_max_own_car_age gender_education_sum_own_car_age
    gender_organization_mean_amt_annuity gender_organization_mean_amt_income_total
    gender_organization_mean_days_registration gender_organization_mean_ext_source_1
    gender_commuter_mean_amt_annuity gender_commuter_mean_cnt_children gender_commuter_mean_days_id_publish
    gender_education_occupation_commuter_mean_ext_source_1 gender_education_occupation_commuter_mean_ext_source_2
    education_occupation_mean_amt_credit education_occupation_mean_amt_req_credit_bureau_year
    education_occupation_mean_apartments_avg education_occupation_mean_basementarea_avg
    education_occupation_mean_ext_source_1 education_occupation_mean_ext_source_2 education_occupation_mean_ext_source_3
    education_occupation_mean_nonlivingarea_avg education_occupation_mean_own_car_age
    education_occupation_mean_years_build_avg
    education_occupation_commuter_mean_elevators_avg education_occupation_commuter_mean_ext_source_1
    occupation_mean_amt_annuity occupation_mean_cnt_children occupation_mean_cnt_fam_members occupation_mean_days_birth
    occupation_mean_days_employed occupation_mean_days_id_publish occupation_mean_days_registration
    occupation_mean_ext_source_1 occupation_mean_ext_source_2 occupation_mean_ext_source_3
""".split()


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: table_of(spark, name, columns, rows)
        for name, (columns, rows) in INPUT_TABLES.items()
    }


def collect_by_applicant(df):
    return {row["sk_id_curr"]: row for row in df.toArrow().to_pylist()}


def assert_features_match(row, prefix="", **expected):
    assert {name: row[prefix + name] for name in expected} == pytest.approx(expected)


def test_application_ratios_and_scores(tables):
    rows = collect_by_applicant(
        applications.with_applicant_features(
            applications.clean_applications(
                applications.select_application_splits(tables)
            )
        )
    )
    assert_features_match(
        rows[1],
        annuity_income_percentage=0.1,
        car_to_birth_ratio=-0.0005,
        car_to_employ_ratio=-0.005,
    )
    assert_features_match(
        rows[1],
        children_ratio=0.25,
        credit_to_annuity_ratio=20,
        credit_to_goods_ratio=1.25,
        payment_rate=0.05,
    )
    assert_features_match(
        rows[1],
        credit_to_income_ratio=2,
        days_employed_percentage=0.1,
        income_credit_percentage=0.5,
    )
    assert_features_match(
        rows[1],
        income_per_child=50,
        income_per_person=25,
        phone_to_birth_ratio=0.05,
        phone_to_employ_ratio=0.5,
    )
    assert_features_match(
        rows[1],
        "external_sources_",
        weighted=3.2,
        min=0.1,
        max=0.6,
        sum=0.9,
        mean=0.3,
        nanmedian=0.2,
    )
    assert_features_match(
        rows[2],
        annuity_income_percentage=None,
        days_employed=None,
        external_sources_weighted=None,
    )
    assert_features_match(rows[3], "external_sources_", sum=0, mean=None)


def test_peer_statistics_and_deviations(tables):
    cleaned_df = applications.clean_applications(
        applications.select_application_splits(tables)
    )
    peer_stats_df = applications.with_peer_statistics(cleaned_df)
    assert peer_stats_df.columns == cleaned_df.columns + PEER_FEATURE_NAMES
    rows = collect_by_applicant(applications.with_peer_deviations(peer_stats_df))
    assert_features_match(
        rows[1],
        "gender_",
        education_max_amt_annuity=30,
        organization_mean_amt_annuity=10,
    )
    assert_features_match(
        rows[1],
        "gender_",
        commuter_mean_amt_annuity=10,
        education_occupation_commuter_mean_ext_source_1=0.1,
    )
    assert_features_match(
        rows[2],
        "education_occupation_",
        mean_ext_source_1=0.3,
        commuter_mean_ext_source_1=0.5,
    )
    assert_features_match(
        rows[1],
        "occupation_mean_",
        days_employed=-2000,
        amt_annuity_diff=-20,
        amt_annuity_abs_diff=20,
    )
    assert_features_match(
        rows[1], employed_under_2000_days=1, younger_than_14000_days=1
    )
    assert_features_match(
        rows[2], gender_organization_mean_amt_annuity=None, employed_under_2000_days=0
    )
    assert_features_match(
        rows[4],
        "gender_education_",
        max_amt_annuity=70,
        sum_own_car_age=0,
        max_own_car_age=None,
    )
    assert_features_match(rows[4], occupation_mean_amt_annuity=None)


def test_installment_features_for_increasingly_late_payments(tables):
    payments_df = tables["installments_payments"]
    late_prefix = "instalment_paid_late_in_days_"
    history = collect_by_applicant(installments.summarize_payment_history(payments_df))[
        1
    ]
    assert_features_match(
        history,
        late_prefix,
        sum=6,
        mean=2,
        min=-2,
        max=8,
        median=0,
        iqr=5,
        std=28**0.5,
        skew=1.457863,
        kurt=-1.5,
    )
    assert_features_match(
        history, "instalment_paid_", late_sum=1, over_mean=1 / 3, over_amount_sum=-3
    )
    recent = collect_by_applicant(installments.summarize_payments(payments_df))[1]
    assert_features_match(
        recent, late_prefix, sum=6, median=0, iqr=5, skew=1.457863, kurt=-1.5
    )
    assert_features_match(recent, f"last_1_{late_prefix}", mean=8, std=None, iqr=0)
    assert_features_match(recent, f"last_5_{late_prefix}", mean=2, skew=0.5951701)
    assert_features_match(
        recent, "last_10_period_trend_instalment_paid_", late_in_days=-5, over_amount=3
    )
    totals = collect_by_applicant(installments.summarize_installments(payments_df))[1]
    assert_features_match(
        totals, "installments_", mean_amt_payment=9, var_amt_payment=21
    )
