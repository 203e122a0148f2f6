"""SQL expressions for strict parsing of raw CSV lines.

Spark's CSV reader is lenient: it trims numbers, pads short lines and closes unterminated quotes.
Reporting why a line was rejected requires the original field count and the exact text.
"""

from __future__ import annotations

# Field values that are treated as missing.
MISSING_TOKENS = ("", "NA", "NaN", "null")

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
)


def has_unclosed_quote(line: str) -> str:
    """Check whether the line has an unclosed double quote."""
    return f"""((octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1)"""


def split_fields(line: str) -> str:
    """Split the line into unquoted fields, or return null if it has an unclosed quote."""
    unquoted = (
        """IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN NOT {has_unclosed_quote(line)}
        THEN transform(regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'), f -> {unquoted})
    END"""


def is_missing(field: str) -> str:
    """Check whether the field is one of ``MISSING_TOKENS``."""
    return f"{field} IN ({', '.join(map(repr, MISSING_TOKENS))})"


def is_decimal(field: str) -> str:
    """Check whether the field is a number with an optional sign, fraction and exponent."""
    return f"{field} RLIKE r'{_DECIMAL_PATTERN}'"


def cast_field(field: str, type_name: str) -> str:
    """Cast the field to a string, integer or double. Missing, malformed and out-of-range values become null."""
    if type_name == "string":
        return f"IF({is_missing(field)}, NULL, {field})"
    cast_expr = f"try_cast({field} AS {type_name})"
    if type_name in ("tinyint", "smallint", "int", "bigint"):
        return f"IF({field} RLIKE r'{_INTEGER_PATTERN}', {cast_expr}, NULL)"
    if type_name == "double":
        return f"IF({is_decimal(field)} AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    raise ValueError(f"Cannot read CSV fields of type {type_name}")
