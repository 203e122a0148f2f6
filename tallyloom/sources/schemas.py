"""Required columns and data types for each input table."""

from __future__ import annotations

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
ROW_ID = "id"
TARGET = "target"
SPLIT = "split"


def _fields_of_type(type_name: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), type_name)


_APPLICATION_FIELDS = {
    **_fields_of_type(
        "string",
        """name_contract_type code_gender flag_own_car flag_own_realty name_education_type
        occupation_type organization_type""",
    ),
    **_fields_of_type(
        "int",
        "cnt_children reg_city_not_work_city days_birth days_employed days_id_publish",
    ),
    **_fields_of_type(
        "double",
        """amt_income_total amt_credit amt_annuity amt_goods_price amt_req_credit_bureau_year
        cnt_fam_members own_car_age days_registration days_last_phone_change
        ext_source_1 ext_source_2 ext_source_3
        apartments_avg basementarea_avg elevators_avg nonlivingarea_avg years_build_avg""",
    ),
}

_GROUP_FIELDS = {"group_no": "bigint", "origin": "string", "header_line": "string"}

SCHEMAS: dict[str, dict[str, str]] = {
    "application_train": {APPLICANT_ID: "bigint", TARGET: "int", **_APPLICATION_FIELDS},
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_FIELDS},
    "application_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "risk_template": {APPLICANT_ID: "bigint", TARGET: "double"},
    "bureau": {
        **_fields_of_type("bigint", "sk_id_bureau sk_id_curr"),
        **_fields_of_type("string", "credit_active credit_type"),
        **_fields_of_type(
            "double",
            """amt_annuity amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit
            amt_credit_sum_overdue amt_credit_max_overdue cnt_credit_prolong credit_day_overdue
            days_credit days_credit_enddate days_credit_update""",
        ),
    },
    "previous_application": {
        **_fields_of_type("bigint", "sk_id_prev sk_id_curr"),
        **_fields_of_type("string", "name_contract_status"),
        **_fields_of_type(
            "double",
            """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price cnt_payment
            days_decision hour_appr_process_start rate_down_payment days_first_drawing""",
        ),
    },
    "installments_payments": {
        **_fields_of_type("bigint", "sk_id_curr sk_id_prev"),
        **_fields_of_type(
            "double",
            """num_instalment_version num_instalment_number days_instalment days_entry_payment
            amt_instalment amt_payment""",
        ),
    },
    "pos_cash_balance": {
        **_fields_of_type("bigint", "sk_id_curr sk_id_prev"),
        **_fields_of_type("double", "months_balance sk_dpd sk_dpd_def"),
    },
    "credit_card_balance": {
        **_fields_of_type("bigint", "sk_id_curr sk_id_prev"),
        **_fields_of_type(
            "double",
            """months_balance amt_balance amt_credit_limit_actual amt_drawings_atm_current
            amt_drawings_current amt_drawings_other_current amt_drawings_pos_current
            amt_payment_current cnt_drawings_atm_current cnt_drawings_current
            cnt_drawings_other_current cnt_instalment_mature_cum sk_dpd sk_dpd_def""",
        ),
    },
    "value_train": {ROW_ID: "string", TARGET: "double"},
    "value_test": {ROW_ID: "string"},
    "column_groups": _GROUP_FIELDS,
    "ledger_windows": {"row_id": "bigint", "forecast": "double"},
    "ledger_groups": _GROUP_FIELDS,
}

# Tables with an arbitrary number of columns. Every column not declared above holds numeric amounts.
WIDE_TABLES = ("value_train", "value_test", "ledger_windows")
