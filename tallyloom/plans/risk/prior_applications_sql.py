"""DuckDB SQL queries for the prior application features."""

from tallyloom.plans.risk.loans_sql import rollup_sql

_RANKED_APPLICATIONS = """
SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_decision DESC NULLS LAST, sk_id_prev DESC)::INT
    AS recency
FROM previous_application
"""

PRIOR_APPLICATION_ROLLUP = rollup_sql(
    "previous_application",
    "previous_application",
    """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price cnt_payment days_decision
    hour_appr_process_start rate_down_payment""",
)

_RECENT_MEANS_TEMPLATE = """
    avg(cnt_payment) FILTER (recency <= {k}) AS previous_application_term_of_last_{k}_credits_mean,
    avg(days_decision) FILTER (recency <= {k}) AS previous_application_days_decision_about_last_{k}_credits_mean,
    avg(days_first_drawing) FILTER (recency <= {k}) AS previous_application_days_first_drawing_last_{k}_credits_mean
"""

PRIOR_APPLICATION_RECENCY = f"""
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS previous_application_number_of_prev_application,
    max(if(recency = 1 AND name_contract_status = 'Approved', 1, 0)) AS previous_application_prev_was_approved,
    max(if(recency = 1 AND name_contract_status = 'Refused', 1, 0)) AS previous_application_prev_was_refused,
    {", ".join(_RECENT_MEANS_TEMPLATE.format(k=k) for k in (1, 3, 5))}
FROM ({_RANKED_APPLICATIONS}) GROUP BY sk_id_curr
"""

LAST_K_APPLICATIONS = f"SELECT * FROM ({_RANKED_APPLICATIONS}) WHERE recency <= 5"

LATEST_KNOWN_VALUES = f"""
SELECT sk_id_curr, arg_min(name_contract_status, recency) AS name_contract_status,
    arg_min(amt_annuity, recency) AS amt_annuity, arg_min(rate_down_payment, recency) AS rate_down_payment,
    arg_min(cnt_payment, recency) AS cnt_payment
FROM ({_RANKED_APPLICATIONS}) GROUP BY sk_id_curr
"""

SORTED_HISTORY_EXPORT = """
SELECT row_number() OVER (ORDER BY sk_id_curr, days_decision NULLS FIRST, sk_id_prev) - 1 AS row_no, *
FROM previous_application
"""
