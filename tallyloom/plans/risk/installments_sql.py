"""DuckDB SQL queries for the installment features."""

from tallyloom.plans.risk.loans_sql import rollup_sql

INSTALLMENT_PAYMENT_GAPS = """
SELECT *, days_entry_payment - days_instalment AS instalment_paid_late_in_days,
    if(instalment_paid_late_in_days > 0, 1, 0) AS instalment_paid_late,
    amt_payment - amt_instalment AS instalment_paid_over_amount,
    if(instalment_paid_over_amount > 0, 1, 0) AS instalment_paid_over
FROM installments_payments
"""

RANKED_PAYMENTS = f"""
SELECT *, row_number() OVER (
    PARTITION BY sk_id_curr
    ORDER BY days_instalment DESC NULLS LAST, sk_id_prev DESC, num_instalment_version DESC NULLS LAST,
        num_instalment_number DESC NULLS LAST, days_entry_payment DESC NULLS LAST,
        amt_instalment DESC NULLS LAST, amt_payment DESC NULLS LAST
) AS place
FROM ({INSTALLMENT_PAYMENT_GAPS})
"""

INSTALLMENT_ROLLUP = rollup_sql(
    "installments_payments",
    "installments",
    "amt_instalment amt_payment days_entry_payment days_instalment num_instalment_number num_instalment_version",
)

_NUMERIC_COLUMNS = (
    "num_instalment_version",
    "instalment_paid_late_in_days",
    "instalment_paid_over_amount",
)

# Central moments are computed in two passes, using the deviations from the mean in ``{x}_d``.
_STATS_TEMPLATE = """
    coalesce(sum({x}), 0) AS {x}_sum, avg({x}) AS {x}_mean, max({x}) AS {x}_max, min({x}) AS {x}_min,
    stddev_samp({x}) AS {x}_std, quantile_cont({x}, 0.5) AS {x}_median, {skew} AS {x}_skew,
    if(min({x}) < max({x}), avg({x}_d ** 4) / avg({x}_d ** 2) ** 2 - 3, NULL) AS {x}_kurt,
    quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25) AS {x}_iqr
"""
_POPULATION_SKEW = (
    "if(min({x}) < max({x}), avg({x}_d ** 3) / avg({x}_d ** 2) ** 1.5, NULL)"
)
_SKEW_CORRECTION = (
    "if(count({x}) < 3, NULL, sqrt(count({x}) * (count({x}) - 1)) / (count({x}) - 2))"
)
_CORRECTED_SKEW = f"coalesce({_POPULATION_SKEW}, 0) * {_SKEW_CORRECTION}"


def _payment_statistics_sql(
    query: str, keys: str, skew_template: str, flag_stat: str
) -> str:
    version_stats, days_stats, amount_stats = (
        _STATS_TEMPLATE.format(x=x, skew=skew_template.format(x=x))
        for x in _NUMERIC_COLUMNS
    )
    late_flag_stats, overpaid_flag_stats = (
        f"{flag_stat}({x})::BIGINT AS {x}_{flag_stat}, avg({x}) AS {x}_mean"
        for x in ("instalment_paid_late", "instalment_paid_over")
    )
    shifted_exprs = ", ".join(
        f"{x} - min({x}) OVER (PARTITION BY {keys}) AS {x}_s" for x in _NUMERIC_COLUMNS
    )
    centered_exprs = ", ".join(
        f"{x}_s - avg({x}_s) OVER (PARTITION BY {keys}) AS {x}_d"
        for x in _NUMERIC_COLUMNS
    )
    return f"""
        SELECT {keys}, {version_stats}, {days_stats}, {late_flag_stats}, {amount_stats}, {overpaid_flag_stats}
        FROM (SELECT *, {centered_exprs} FROM (SELECT *, {shifted_exprs} FROM ({query}))) GROUP BY {keys}
    """


INSTALLMENT_HISTORY_STATS = _payment_statistics_sql(
    INSTALLMENT_PAYMENT_GAPS, "sk_id_curr", _CORRECTED_SKEW, "sum"
)

INSTALLMENT_LAST_K_STATS = _payment_statistics_sql(
    f"SELECT * FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS k FROM ({RANKED_PAYMENTS})) WHERE place <= k",
    "sk_id_curr, k",
    _POPULATION_SKEW,
    "count",
)

_TREND_TEMPLATE = """
    CASE WHEN count(*) FILTER (place <= {k} AND {x} IS NULL) > 0 THEN NULL WHEN count(*) = 1 THEN 0
        ELSE regr_slope({x}, place) FILTER (place <= {k}) END AS last_{k}_period_trend_{x}
"""

INSTALLMENT_TRENDS = f"""
SELECT sk_id_curr, {", ".join(_TREND_TEMPLATE.format(k=k, x=x) for k in (10, 50, 100, 500) for x in _NUMERIC_COLUMNS[1:])}
FROM ({RANKED_PAYMENTS}) GROUP BY sk_id_curr
"""

SINGLE_ROW_INSTALLMENTS = """
SELECT * FROM installments_payments
QUALIFY count(*) OVER (PARTITION BY sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number) = 1
"""

TOP_LATE_PAYMENTS = """
SELECT row_number() OVER (
    ORDER BY days_late DESC, sk_id_curr, sk_id_prev, num_instalment_version NULLS LAST,
        num_instalment_number NULLS LAST, days_instalment, days_entry_payment,
        amt_instalment NULLS LAST, amt_payment NULLS LAST
)::INT AS place, *
FROM (SELECT *, days_entry_payment - days_instalment AS days_late FROM installments_payments)
WHERE days_late IS NOT NULL QUALIFY place <= 100
"""

USER_GROUP_AGGREGATE = """
SELECT sk_id_curr, count(*) AS n_rows, avg(late) AS mean_days_late,
    if(count(late) = count(*), quantile_cont(late, 0.75) - quantile_cont(late, 0.25), NULL) AS strict_iqr
FROM (SELECT sk_id_curr, days_entry_payment - days_instalment AS late FROM installments_payments)
GROUP BY sk_id_curr
"""

LARGEST_PAYMENTS_SHARE = """
SELECT sk_id_curr, list_sum(max(amt_payment, 3)) / nullif(sum(amt_payment), 0) AS largest_share
FROM installments_payments GROUP BY sk_id_curr
"""
