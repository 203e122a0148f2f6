"""DuckDB SQL queries for CSV ingestion, type inference and export."""

from tallyloom.sources.schemas import SCHEMAS

_PARSED_LINES = r"""
SELECT line_id, (length(raw_line) - length(replace(raw_line, '"', ''))) % 2 = 0 AS closed, [
    if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
    FOR f IN regexp_extract_all(raw_line || ',', '((?:[^,"]|"[^"]*")*),', 1)
] AS fields
FROM application_lines WHERE raw_line <> ''
"""
_DATA_LINES = f"""
SELECT line_id, closed AND len(fields) = 30 AS whole, [if(f IN ('', 'NA', 'NaN', 'null'), NULL, f) FOR f IN fields] AS f
FROM ({_PARSED_LINES}) WHERE fields[1] IS DISTINCT FROM 'sk_id_curr'
"""
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _safe_cast_sql(field: str, type_name: str) -> str:
    if type_name == "string":
        return field
    pattern = _DECIMAL_PATTERN if type_name == "double" else _INTEGER_PATTERN
    cast_expr = f"TRY_CAST({field} AS {type_name})"
    return f"if(regexp_full_match({field}, '{pattern}') AND isfinite({cast_expr}::DOUBLE), {cast_expr}, NULL)"


_CAST_EXPRESSIONS = {
    name: _safe_cast_sql(f"f[{i}]", dtype)
    for i, (name, dtype) in enumerate(SCHEMAS["application_test"].items(), 1)
}
_HAS_CAST_ERROR = " OR ".join(
    f"(f[{i}] IS NOT NULL AND {expr} IS NULL)"
    for i, expr in enumerate(_CAST_EXPRESSIONS.values(), 1)
)

APPLICATION_CSV_INGEST = f"""
SELECT line_id, status, {", ".join(f"if(status = 'ok', {expr}, NULL) AS {name}" for name, expr in _CAST_EXPRESSIONS.items())}
FROM (
    SELECT *, CASE WHEN NOT whole THEN 'bad_field_count' WHEN {_HAS_CAST_ERROR} THEN 'bad_number'
        WHEN f[1] IS NULL THEN 'missing_id' ELSE 'ok' END AS status
    FROM ({_DATA_LINES})
)
"""

CSV_TYPE_INFERENCE = f"""
WITH fields AS (
    SELECT unnest(range(30))::INT AS column_no, unnest(f) AS field FROM ({_DATA_LINES}) WHERE whole
), counts AS (
    SELECT column_no, count(*) - count(field) AS n_missing, count({_safe_cast_sql("field", "bigint")}) AS n_integer,
        count(*) FILTER (regexp_full_match(field, '{_DECIMAL_PATTERN}')) - n_integer AS n_decimal,
        count(field) - n_integer - n_decimal AS n_text
    FROM fields GROUP BY column_no
)
SELECT column_no,
    (SELECT arg_min(fields, line_id) FROM ({_PARSED_LINES}) WHERE fields[1] = 'sk_id_curr')[column_no + 1] AS column_name,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END
        AS inferred_type,
    n_missing, n_integer, n_decimal, n_text
FROM counts
"""

_TEXT_COLUMNS = [
    name for name, dtype in SCHEMAS["application_train"].items() if dtype == "string"
]

CSV_EXPORT_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM application_train
"""
