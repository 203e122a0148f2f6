"""Helpers for quoting and aliasing column names in SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quote(column: str) -> str:
    """Backtick-quote a column name so dots and spaces are preserved and ``731054e27`` is not parsed as a number."""
    return "`" + column.replace("`", "``") + "`"


def quote_all(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(column) for column in columns]


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert a ``{name: SQL}`` mapping to a list of aliased select expressions."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def double_array(columns: Iterable[str]) -> str:
    """Combine numeric columns into an array of doubles."""
    return f"CAST(array({', '.join(quote_all(columns))}) AS ARRAY<DOUBLE>)"


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an array literal from arbitrary strings, sending them to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
