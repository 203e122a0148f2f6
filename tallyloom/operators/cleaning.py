"""Select columns and convert between missing-value representations."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import DataType, DoubleType

from tallyloom.functions.names import alias_expressions, quote
from tallyloom.functions.scalar import flag


def select_column_names(
    df: DataFrame,
    data_type: type[DataType] = DataType,
    exclude: Collection[str] = (),
    containing: str = "",
) -> list[str]:
    """Return the column names that match a data type and a name substring, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and field.name not in exclude
        and containing in field.name
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace any number of columns, given as ``{name: SQL}``, in one projection."""
    if set(expressions).isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(expressions))
    return df.selectExpr(
        *alias_expressions(
            {column: quote(column) for column in df.columns} | dict(expressions)
        )
    )


def sentinel_to_null(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Replace each given column's sentinel value with null."""
    return df.withColumns(
        {name: nullif(quote(name), lit(value)) for name, value in sentinels.items()}
    )


def zero_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace zeros with null in the given columns."""
    return with_expressions(
        df, {c: f"IF({quote(c)} = 0, NULL, {quote(c)})" for c in columns}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Spark would otherwise sort NaN above every number."""
    return with_expressions(
        df, {c: f"nanvl({quote(c)}, NULL)" for c in select_column_names(df, DoubleType)}
    )


def fill_null(
    df: DataFrame, columns: Sequence[str], value: float, count_as: str | None = None
) -> DataFrame:
    """Cast the columns to double and fill nulls with ``value``. ``count_as`` names an optional per-row fill count."""
    exprs = {c: f"coalesce(double({quote(c)}), {float(value)!r}D)" for c in columns}
    if count_as:
        null_flags = ", ".join(flag(f"{quote(c)} IS NULL") for c in columns)
        exprs[count_as] = f"size(array_remove(array({null_flags}), 0))"
    return with_expressions(df, exprs)


def update_column_where(
    df: DataFrame, column: str, source_col: str, condition: str
) -> DataFrame:
    """Set ``column`` to the value of ``source_col`` in rows where the SQL ``condition`` is true."""
    return with_expressions(
        df, {column: f"IF({condition}, {quote(source_col)}, {quote(column)})"}
    )
