"""DuckDB SQL queries for the input audits."""

from tallyloom.plans.risk.applications_sql import APPLICATIONS, CLEAN_APPLICATIONS
from tallyloom.plans.risk.matrices_sql import NUMERIC_COLUMNS, STRING_COLUMNS, cells

_TABLES = """application_train application_test bureau credit_card_balance installments_payments pos_cash_balance
    previous_application""".split()


def _binning_ctes(keys: str) -> str:
    """Build CTEs over ``numbers``: the ``ranges`` and ``bins`` of each ``keys`` group, and the ``binned`` values."""
    return f"""
    ranges AS (
        SELECT {keys}, if(min(cell) = max(cell), 0.5, 0) AS pad, min(cell) - pad AS low, max(cell) + pad AS high
        FROM numbers WHERE cell IS NOT NULL GROUP BY {keys}
    ), bins AS (
        SELECT {keys}, bin, low + bin * (high - low) / 50 AS lower_edge
        FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
    ), binned AS (
        SELECT numbers.*, least(floor(50 * (cell - low) / (high - low)), 49)::INT AS bin
        FROM numbers JOIN ranges USING ({keys}) WHERE cell IS NOT NULL
    )
    """


APPLICATION_DISTRIBUTION_REPORT = f"""
WITH numbers AS (
    SELECT split, column_name, cell FROM ({cells(APPLICATIONS, ["target", *NUMERIC_COLUMNS], "DOUBLE")})
    WHERE split = 'train' OR column_name <> 'target'
), texts AS ({cells(APPLICATIONS, STRING_COLUMNS, "VARCHAR")}), {_binning_ctes("split, column_name")}
SELECT split, column_name, 'bin' AS kind, bin::VARCHAR AS bucket, lower_edge, count(cell) AS n
FROM bins LEFT JOIN binned USING (split, column_name, bin) GROUP BY ALL
UNION ALL SELECT split, column_name, 'category', cell, NULL, count(*) FROM texts WHERE cell IS NOT NULL GROUP BY ALL
UNION ALL SELECT split, column_name, 'missing', 'missing', NULL, count(*) FROM texts WHERE cell IS NULL GROUP BY ALL
UNION ALL SELECT split, column_name, 'missing', 'missing', NULL, count(*) FROM numbers WHERE cell IS NULL GROUP BY ALL
"""

TRAIN_TEST_SHARED_BINS = f"""
WITH numbers AS (SELECT split, column_name, cell FROM ({cells(CLEAN_APPLICATIONS, NUMERIC_COLUMNS, "DOUBLE")})),
{_binning_ctes("column_name")}
SELECT *, n_train / nullif(sum(n_train) OVER (PARTITION BY column_name), 0) AS train_share,
    n_test / nullif(sum(n_test) OVER (PARTITION BY column_name), 0) AS test_share
FROM (
    SELECT column_name, bin, lower_edge, count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test
    FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY ALL
)
"""

INPUT_TABLE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
        (SELECT count(*)::INT FROM (DESCRIBE {table})) AS n_columns, count(*) AS n_keys,
        count(*) FILTER (n > 1) AS n_repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
        count(*) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM ({APPLICATIONS}))) AS n_unknown_keys,
        n_repeated_keys = 0 AS one_to_one
    FROM (SELECT sk_id_curr, count(*) AS n FROM {table} GROUP BY sk_id_curr)
    """ for table in [*_TABLES, "risk_template"])

HISTORY_COVERAGE = f"""
SELECT sk_id_curr,
    CASE WHEN sk_id_curr IN (SELECT sk_id_curr FROM application_train) THEN 'train'
        WHEN sk_id_curr IN (SELECT sk_id_curr FROM application_test) THEN 'test' ELSE 'unknown' END AS split,
    sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS in_bureau,
    sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance) AS in_card,
    sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS in_installments,
    sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance) AS in_pos,
    sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS in_previous
FROM ({" UNION ".join(f"SELECT sk_id_curr FROM {table}" for table in _TABLES)})
"""

VALIDATED_FEATURE_JOIN = """
SELECT sk_id_curr, n_rows_x, mean_annuity_x, n_rows_y, mean_annuity_y,
    (SELECT count(*) > count(DISTINCT sk_id_curr) FROM bureau) AS raw_join_refused
FROM application_train
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS n_rows_x, avg(amt_annuity) AS mean_annuity_x FROM bureau GROUP BY ALL
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS n_rows_y, avg(amt_annuity) AS mean_annuity_y FROM previous_application GROUP BY ALL
) USING (sk_id_curr)
"""
