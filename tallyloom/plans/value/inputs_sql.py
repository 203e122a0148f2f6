"""DuckDB SQL for unpivoting and matching the wide tables. Window heads and tails are compared as whole lists."""

_AMOUNTS_ARRAY = "list_value(*COLUMNS('^v_'))"

VALUE_COLUMNS = """
SELECT column_name, (row_number() OVER () - 1)::INT AS column_no
FROM (DESCRIBE value_train) WHERE starts_with(column_name, 'v_')
"""

GROUP_FIELDS = """
SELECT group_no, (generate_subscripts(fields, 1) - 1)::INT AS step,
    'v_' || replace(unnest(fields), '7.31E+32', '731054e27') AS column_name, origin = 'primary' AS is_primary
FROM (
    SELECT *, [f FOR f IN string_split(header_line, ',') IF f NOT IN ('', 'Unnamed: 0', 'value_count')] AS fields
    FROM column_groups
)
"""

BOTH_SPLITS = """
(SELECT 'train' AS split, * FROM value_train UNION ALL BY NAME SELECT 'test' AS split, * FROM value_test)
"""


def rows(table: str, passthrough_columns: str = "id") -> str:
    """Build a query that selects ``passthrough_columns`` and packs all value columns into an ``amounts`` list."""
    return f"SELECT {passthrough_columns}, {_AMOUNTS_ARRAY} AS amounts FROM {table}"


def cells(table: str, passthrough_columns: str = "id") -> str:
    """Build a query that unpivots the value columns to one row per cell, including zeros and nulls."""
    return f"""
    SELECT * FROM (
        SELECT {passthrough_columns}, (generate_subscripts(amounts, 1) - 1)::INT AS column_no, unnest(amounts) AS cell
        FROM ({rows(table, passthrough_columns)})
    ) JOIN ({VALUE_COLUMNS}) USING (column_no)
    """


def log_fallback_sql(table: str, passthrough_columns: str = "id") -> str:
    """Build a query that selects ``passthrough_columns`` and the log-scale ``fallback`` prediction."""
    return f"""
    SELECT {passthrough_columns}, coalesce(list_avg([ln(1 + x) FOR x IN amounts IF x > 0]), 14.49) AS fallback
    FROM ({rows(table, passthrough_columns)})
    """


def matches(table: str, n_lags: int = 38, groups: str = "true") -> str:
    """Build a query for the ``(id, lag, partner_id, value)`` matches at lags below ``n_lags``.

    ``groups`` is a SQL predicate that selects the column groups used in the join key.
    """
    return f"""
    WITH windows AS (
        SELECT id,
            coalesce(list((step, group_no, cell) ORDER BY step, group_no) FILTER (cell <> 0), []) AS filled,
            list(coalesce(cell, 0) ORDER BY step) FILTER (is_primary) AS main
        FROM ({cells(table)}) JOIN ({GROUP_FIELDS}) USING (column_name) WHERE {groups} GROUP BY id
    ), sides AS MATERIALIZED (
        SELECT id, lag, main[lag + 1] AS value, [c FOR c IN filled IF c[1] < 38 - lag] AS head,
            [(c[1] - lag - 2, c[2], c[3]) FOR c IN filled IF c[1] >= lag + 2] AS tail
        FROM (SELECT *, unnest(range({n_lags}))::INT AS lag FROM windows)
    )
    SELECT id, lag, partner_id, value
    FROM (SELECT lag, head AS overlap, min(id) AS id FROM sides GROUP BY ALL HAVING count(*) = 1)
    JOIN (
        SELECT lag, tail AS overlap, min(id) AS partner_id, min(value) AS value
        FROM sides GROUP BY ALL HAVING count(*) = 1
    ) USING (lag, overlap)
    """


def first_matches_sql(table: str, n_lags: int = 38, condition: str = "true") -> str:
    """Build a query for each row's lowest-lag non-zero match among those that satisfy ``condition``."""
    return f"""
    SELECT * FROM ({matches(table, n_lags)}) WHERE value <> 0 AND {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lag) = 1
    """
