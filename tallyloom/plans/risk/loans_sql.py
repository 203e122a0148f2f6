"""DuckDB SQL queries for the loan rollups."""

_STAT_TEMPLATES = {
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "sum": "coalesce(sum({}), 0)",
    "var": "var_samp({})",
}


def rollup_sql(table: str, prefix: str, columns: str) -> str:
    """Build SQL for the per-applicant mean, min, max, sum and variance of the whitespace-separated ``columns``."""
    agg_exprs = [
        f"{template.format(c)} AS {prefix}_{stat}_{c}"
        for stat, template in _STAT_TEMPLATES.items()
        for c in columns.split()
    ]
    return f"SELECT sk_id_curr, {', '.join(agg_exprs)} FROM {table} GROUP BY sk_id_curr"


def _row_per_statistic_sql(table: str, excluded_columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT sk_id_curr, '{stat}' AS stat, {template.format(f'COLUMNS(* EXCLUDE (sk_id_curr, {excluded_columns}))')} "
        f"FROM {table} GROUP BY sk_id_curr"
        for stat, template in _STAT_TEMPLATES.items()
    )


BUREAU_FEATURES = f"""
SELECT * FROM ({_row_per_statistic_sql("bureau", "sk_id_bureau, credit_active, credit_type")})
JOIN (
    SELECT sk_id_curr,
        count(days_credit) AS bureau_number_of_past_loans,
        count(DISTINCT credit_type) AS bureau_number_of_loan_types,
        count(days_credit) / nullif(count(DISTINCT credit_type), 0) AS bureau_average_of_past_loans_per_type,
        avg((credit_active IS DISTINCT FROM 'Closed')::INT) AS bureau_credit_active_binary,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_total_customer_debt,
        coalesce(sum(amt_credit_sum), 0) AS bureau_total_customer_credit,
        bureau_total_customer_debt / nullif(bureau_total_customer_credit, 0) AS bureau_debt_credit_ratio,
        coalesce(sum(amt_credit_sum_overdue), 0) AS bureau_total_customer_overdue,
        bureau_total_customer_overdue / nullif(bureau_total_customer_debt, 0) AS bureau_overdue_debt_ratio,
        coalesce(sum(cnt_credit_prolong), 0) AS bureau_total_prolongations,
        avg(if(days_credit_enddate > 0, 1, 0)) AS bureau_credit_enddate_percentage,
        count(credit_type) AS bureau_count_credit_type,
        count(*) AS bureau_size_credit_active
    FROM bureau GROUP BY sk_id_curr
) USING (sk_id_curr)
"""

GROUPED_USER_FEATURES = """
SELECT sk_id_curr, sk_id_prev, amt_credit_limit_actual, count(*) AS n_rows, max(amt_balance) AS max_balance,
    max(amt_balance) / nullif(amt_credit_limit_actual, 0) AS limit_loading
FROM credit_card_balance WHERE amt_credit_limit_actual IS NOT NULL
GROUP BY sk_id_curr, sk_id_prev, amt_credit_limit_actual
"""

CARD_BALANCE_FEATURES = f"""
WITH statements AS (
    SELECT * EXCLUDE (months_balance, sk_dpd, sk_dpd_def), months_balance, sk_dpd, sk_dpd_def FROM credit_card_balance
), per_loan AS (
    SELECT sk_id_curr, max(cnt_instalment_mature_cum) AS paid FROM credit_card_balance GROUP BY sk_id_curr, sk_id_prev
), loans AS (
    SELECT sk_id_curr, count(*) AS credit_card_number_of_loans,
        coalesce(sum(paid), 0) AS credit_card_total_instalments,
        coalesce(sum(paid), 0) / count(*) AS credit_card_installments_per_loan
    FROM per_loan GROUP BY sk_id_curr
), loading AS (
    SELECT sk_id_curr, avg(limit_loading) AS credit_card_avg_loading_of_credit_limit
    FROM ({GROUPED_USER_FEATURES}) GROUP BY sk_id_curr
), drawings AS (
    SELECT sk_id_curr, avg(sk_dpd) AS credit_card_average_of_days_past_due,
        coalesce(sum(amt_drawings_atm_current), 0) AS credit_card_drawings_atm,
        coalesce(sum(amt_drawings_current), 0) AS credit_card_drawings_total,
        credit_card_drawings_atm / nullif(credit_card_drawings_total, 0) AS credit_card_cash_card_ratio
    FROM credit_card_balance GROUP BY sk_id_curr
)
SELECT * FROM ({_row_per_statistic_sql("statements", "sk_id_prev")})
JOIN loans USING (sk_id_curr) LEFT JOIN loading USING (sk_id_curr) JOIN drawings USING (sk_id_curr)
"""

POS_BALANCE_FEATURES = rollup_sql(
    "pos_cash_balance", "pos_cash", "months_balance sk_dpd sk_dpd_def"
)
