"""DuckDB SQL queries for the numeric feature matrix and categorical encodings of the applications."""

from tallyloom.plans.risk.applications_sql import APPLICATIONS, CLEAN_APPLICATIONS
from tallyloom.sources.schemas import SCHEMAS

STRING_COLUMNS = [
    name for name, dtype in SCHEMAS["application_test"].items() if dtype == "string"
]
NUMERIC_COLUMNS = [
    name
    for name, dtype in SCHEMAS["application_test"].items()
    if dtype in ("int", "double")
]


def cells(query: str, columns: list[str], type_name: str) -> str:
    """Build SQL that unpivots ``columns`` of ``query``, adding ``place`` (index), ``column_name`` and ``cell`` (value)."""
    cast_exprs = ", ".join(f"{column}::{type_name}" for column in columns)
    return f"""
        SELECT *, unnest(range({len(columns)})) AS place, unnest({columns}) AS column_name, unnest([{cast_exprs}]) AS cell
        FROM ({query})
    """


NUMERIC_FEATURE_MATRIX = f"""
SELECT split, sk_id_curr, target AS label, {" + ".join(f"({c} IS NULL)::INT" for c in NUMERIC_COLUMNS)} AS n_filled,
    {", ".join(f"coalesce({c}, 0)::DOUBLE AS {c}" for c in NUMERIC_COLUMNS)}
FROM ({CLEAN_APPLICATIONS})
"""

_CATEGORY_CTES = f"""
WITH texts AS ({cells(APPLICATIONS, STRING_COLUMNS, "VARCHAR")}), levels AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) AS n_values
    FROM (SELECT DISTINCT place, column_name, cell FROM texts WHERE split = 'train')
)
"""

LABEL_ENCODE_BINARY = f"""
{_CATEGORY_CTES}
SELECT split, sk_id_curr, column_name, code
FROM texts LEFT JOIN (
    SELECT column_name, cell, (row_number() OVER (PARTITION BY column_name ORDER BY cell) - 1)::INT AS code
    FROM levels WHERE cell IS NOT NULL
) USING (column_name, cell)
WHERE column_name IN (SELECT column_name FROM levels WHERE n_values <= 2)
"""

ONE_HOT_ENCODE = f"""
{_CATEGORY_CTES}
SELECT split, sk_id_curr, feature_no, column_name || '_' || cell AS feature
FROM texts JOIN (
    SELECT column_name, cell, (row_number() OVER (ORDER BY place, cell) - 1)::INT AS feature_no
    FROM levels WHERE cell IS NOT NULL AND n_values > 2
) USING (column_name, cell)
"""
