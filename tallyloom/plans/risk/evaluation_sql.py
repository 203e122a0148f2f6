"""DuckDB SQL queries for cross-validation folds, ROC AUC and default rates. AUC is computed from rank sums."""

from tallyloom.plans.risk.applications_sql import CLEAN_APPLICATIONS
from tallyloom.plans.risk.matrices_sql import NUMERIC_COLUMNS, cells


def _roc_auc_sql(query: str, group_key: str, score: str) -> str:
    return f"""
    SELECT {group_key}, count({score}) FILTER (target = 1) AS n_positive, count({score}) FILTER (target = 0) AS n_negative,
        (sum(mid_rank) FILTER (target = 1 AND {score} IS NOT NULL) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY {score} NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_key}, {score}) - 1) / 2 AS mid_rank
        FROM ({query})
    ) GROUP BY {group_key}
    """


_TRAIN_WITH_FOLDS = "SELECT *, (ntile(6) OVER (PARTITION BY target ORDER BY sk_id_curr) - 1)::INT AS fold FROM application_train"

STRATIFIED_FOLDS = f"SELECT sk_id_curr, target, fold FROM ({_TRAIN_WITH_FOLDS})"

FEATURE_ROC_AUC = _roc_auc_sql(
    f"SELECT * FROM ({cells(CLEAN_APPLICATIONS, NUMERIC_COLUMNS, 'DOUBLE')}) WHERE split = 'train'",
    "column_name",
    "cell",
)

_OUT_OF_FOLD_WINDOW = "ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"
_PEER_SCORES = f"""
SELECT fold, target, coalesce(
    if(name_education_type IS NULL OR occupation_type IS NULL, NULL, sum(target) OVER peers / count(*) OVER peers),
    sum(target) OVER everyone / count(*) OVER everyone
) AS score
FROM ({_TRAIN_WITH_FOLDS})
WINDOW peers AS (PARTITION BY name_education_type, occupation_type {_OUT_OF_FOLD_WINDOW}), everyone AS ({_OUT_OF_FOLD_WINDOW})
"""

PEER_RATE_CROSS_VALIDATION = f"""
SELECT fold, n_positive + n_negative AS n_rows, n_positive, auc, avg(auc) OVER () AS mean_auc
FROM ({_roc_auc_sql(_PEER_SCORES, "fold", "score")})
"""

DEFAULT_RATE_BY_LATENESS = """
SELECT coalesce(band, -1) AS band, count(*) AS n_applicants, sum(target)::BIGINT AS n_defaults,
    avg(target) AS default_rate
FROM application_train LEFT JOIN (
    SELECT sk_id_curr,
        least(floor(10 * count(*) FILTER (days_entry_payment > days_instalment) / count(*)), 9)::INT AS band
    FROM installments_payments GROUP BY sk_id_curr
) USING (sk_id_curr)
GROUP BY 1
"""
