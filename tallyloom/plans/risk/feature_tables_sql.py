"""DuckDB SQL queries for the two feature tables in long format, built from the individual feature queries."""

from tallyloom.plans.risk import (
    applications_sql,
    installments_sql,
    loans_sql,
    prior_applications_sql,
)
from tallyloom.plans.risk.applications_sql import APPLICATIONS, CLEAN_APPLICATIONS
from tallyloom.plans.risk.matrices_sql import NUMERIC_COLUMNS, STRING_COLUMNS, cells


def _unpivot_features_sql(query: str, keys: str, name_expr: str = "feature") -> str:
    """Build SQL that unpivots a feature query, keeping non-null values for applicants in the application tables.

    ``name_expr`` is the SQL expression that produces each feature's name.
    """
    unpivot_query = f"""
        UNPIVOT (SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
        ON COLUMNS(* EXCLUDE ({keys})) INTO NAME feature VALUE number_value
    """
    join_keys = "split, sk_id_curr" if "split" in keys else "sk_id_curr"
    return f"""
        SELECT DISTINCT split, sk_id_curr, {name_expr} AS column_name, number_value, NULL::VARCHAR AS text_value
        FROM ({unpivot_query}) JOIN (SELECT split, sk_id_curr FROM ({APPLICATIONS})) USING ({join_keys})
    """


def _unpivot_statistics_sql(query: str, prefix: str) -> str:
    name_expr = f"if(starts_with(feature, '{prefix}'), feature, '{prefix}' || stat || '_' || feature)"
    return _unpivot_features_sql(query, "sk_id_curr, stat", name_expr)


_OWN_NUMBERS = f"SELECT split, sk_id_curr, target, {', '.join(NUMERIC_COLUMNS)} FROM ({CLEAN_APPLICATIONS})"

RISK_FEATURES_STAGE_ONE = " UNION ALL ".join(
    [
        _unpivot_features_sql(_OWN_NUMBERS, "split, sk_id_curr"),
        f"""SELECT split, sk_id_curr, column_name, NULL, cell
        FROM ({cells(CLEAN_APPLICATIONS, STRING_COLUMNS, "VARCHAR")}) WHERE cell IS NOT NULL""",
        _unpivot_features_sql(
            applications_sql.APPLICATION_FEATURES, "split, sk_id_curr"
        ),
        _unpivot_features_sql(applications_sql.PEER_GROUP_STATS, "split, sk_id_curr"),
        _unpivot_statistics_sql(loans_sql.BUREAU_FEATURES, "bureau_"),
        _unpivot_statistics_sql(loans_sql.CARD_BALANCE_FEATURES, "credit_card_"),
        _unpivot_features_sql(installments_sql.INSTALLMENT_ROLLUP, "sk_id_curr"),
        _unpivot_features_sql(loans_sql.POS_BALANCE_FEATURES, "sk_id_curr"),
        _unpivot_features_sql(
            prior_applications_sql.PRIOR_APPLICATION_ROLLUP, "sk_id_curr"
        ),
    ]
)

RISK_FEATURES_STAGE_TWO = " UNION ALL ".join(
    [
        RISK_FEATURES_STAGE_ONE,
        _unpivot_features_sql(
            applications_sql.PEER_GROUP_DEVIATION,
            "split, sk_id_curr, kind",
            "if(ends_with(feature, '000_days'), feature, feature || '_' || kind)",
        ),
        _unpivot_features_sql(
            prior_applications_sql.PRIOR_APPLICATION_RECENCY, "sk_id_curr"
        ),
        _unpivot_features_sql(installments_sql.INSTALLMENT_HISTORY_STATS, "sk_id_curr"),
        _unpivot_features_sql(
            installments_sql.INSTALLMENT_LAST_K_STATS,
            "sk_id_curr, k",
            "'last_' || k || '_' || feature",
        ),
        _unpivot_features_sql(installments_sql.INSTALLMENT_TRENDS, "sk_id_curr"),
    ]
)
