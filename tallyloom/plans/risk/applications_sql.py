"""DuckDB SQL reference implementation of the application features."""

from tallyloom.plans.risk.applications import PEER_FEATURES, PEER_RECIPES

APPLICATIONS = """
SELECT 'train' AS split, * FROM application_train UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test
"""

CLEAN_APPLICATIONS = f"""
SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed, nullif(organization_type, 'XNA') AS organization_type)
FROM ({APPLICATIONS})
"""

APPLICATION_FEATURES = f"""
SELECT split, sk_id_curr,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_percentage,
    own_car_age / nullif(days_birth, 0) AS car_to_birth_ratio,
    own_car_age / nullif(days_employed, 0) AS car_to_employ_ratio,
    cnt_children / nullif(cnt_fam_members, 0) AS children_ratio,
    amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity_ratio,
    amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods_ratio,
    amt_credit / nullif(amt_income_total, 0) AS credit_to_income_ratio,
    days_employed / nullif(days_birth, 0) AS days_employed_percentage,
    amt_income_total / nullif(amt_credit, 0) AS income_credit_percentage,
    amt_income_total / nullif(1 + cnt_children::DOUBLE, 0) AS income_per_child,
    amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
    amt_annuity / nullif(amt_credit, 0) AS payment_rate,
    days_last_phone_change / nullif(days_birth, 0) AS phone_to_birth_ratio,
    days_last_phone_change / nullif(days_employed, 0) AS phone_to_employ_ratio,
    2 * ext_source_1 + 3 * ext_source_2 + 4 * ext_source_3 AS external_sources_weighted,
    list_min(scores) AS external_sources_min,
    list_max(scores) AS external_sources_max,
    coalesce(list_sum(scores), 0) AS external_sources_sum,
    list_avg(scores) AS external_sources_mean,
    list_median(scores) AS external_sources_nanmedian
FROM (SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS scores FROM ({CLEAN_APPLICATIONS}))
"""


def _peer_window_sql(keys, feature) -> str:
    window_sql = (
        f"{feature.stat}({feature.column}) OVER (PARTITION BY {', '.join(keys)})"
    )
    if feature.stat == "sum":
        window_sql = f"coalesce({window_sql}, 0)"
    return f"if({' AND '.join(f'{key} IS NOT NULL' for key in keys)}, {window_sql}, NULL) AS {feature.name}"


_WITH_PEERS = f"""
SELECT *, {", ".join(_peer_window_sql(keys, f) for keys, features in PEER_RECIPES.items() for f in features)}
FROM ({CLEAN_APPLICATIONS})
"""

PEER_GROUP_STATS = f"SELECT split, sk_id_curr, {', '.join(f.name for f in PEER_FEATURES)} FROM ({_WITH_PEERS})"

_DEVIATIONS = ", ".join(
    f"if(kind = 'diff', {f.column} - {f.name}, abs({f.column} - {f.name})) AS {f.name}"
    for f in PEER_FEATURES
)

PEER_GROUP_DEVIATION = f"""
SELECT split, sk_id_curr, kind, {_DEVIATIONS},
    if(days_employed > -2000, 1, 0) AS employed_under_2000_days,
    if(days_birth > -14000, 1, 0) AS younger_than_14000_days
FROM (SELECT *, unnest(['diff', 'abs_diff']) AS kind FROM ({_WITH_PEERS}))
"""
