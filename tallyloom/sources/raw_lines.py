"""Parse and profile raw CSV data stored as one text line per row."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, min_by

from tallyloom.functions.csv_text import (
    is_decimal,
    is_missing,
    split_fields,
    cast_field,
)
from tallyloom.functions.names import (
    alias_expressions,
    quote,
    quote_all,
    string_array_literal,
)

LINE_ID, RAW_LINE = "line_id", "raw_line"
STATUSES = ("ok", "bad_field_count", "bad_number", "missing_id")
_FIELD_TYPE_COUNT_COLUMNS = ("n_missing", "n_integer", "n_decimal", "n_text")


def parse_lines(lines_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse each data line into typed columns and a validation ``status``, dropping empty lines and headers.

    ``schema`` maps field names to types; its first field is the required ID.
    All parsed fields are null for lines whose status is not 'ok'.
    """
    id_column = next(iter(schema))
    fields = {name: f"get(_fields, {position})" for position, name in enumerate(schema)}
    typed_df = _split_data_lines(lines_df, id_column).selectExpr(
        "*",
        *alias_expressions(
            {name: cast_field(field, schema[name]) for name, field in fields.items()}
        ),
    )
    cast_failed = " OR ".join(
        f"({quote(name)} IS NULL AND NOT {is_missing(field)})"
        for name, field in fields.items()
    )
    status = f"""CASE
        WHEN NOT array_size(_fields) <=> {len(schema)} THEN 'bad_field_count'
        WHEN {cast_failed} THEN 'bad_number'
        WHEN {quote(id_column)} IS NULL THEN 'missing_id'
        ELSE 'ok'
    END AS status"""
    valid_fields = {name: f"IF(status = 'ok', {quote(name)}, NULL)" for name in schema}
    return typed_df.selectExpr("*", status).selectExpr(
        *quote_all(lines_df.columns), "status", *alias_expressions(valid_fields)
    )


def infer_types(lines_df: DataFrame, first_column: str, n_fields: int) -> DataFrame:
    """Infer each column's type from its counts of missing, integer, decimal and text values.

    All data lines with exactly ``n_fields`` fields are counted. Lines whose first field is ``first_column`` are
    headers, and the earliest header provides the column names.
    """
    header_df = lines_df.where(_is_header(first_column)).agg(
        min_by(RAW_LINE, LINE_ID).alias(RAW_LINE)
    )
    column_names = header_df.selectExpr(split_fields(RAW_LINE)).first()[0] or []

    type_code = f"""CASE WHEN {is_missing("field")} THEN 0 WHEN {cast_field("field", "bigint")} IS NOT NULL THEN 1
        WHEN {is_decimal("field")} THEN 2 ELSE 3 END AS kind"""
    fields_df = (
        _split_data_lines(lines_df, first_column)
        .selectExpr(
            f"posexplode(IF(array_size(_fields) = {n_fields}, _fields, NULL)) AS (column_no, field)"
        )
        .selectExpr("column_no", type_code)
    )
    positions_df = lines_df.sparkSession.range(n_fields, numPartitions=1).selectExpr(
        "int(id) AS column_no"
    )
    counts_df = (
        fields_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            *[
                expr(f"count_if(kind = {code}) AS {name}")
                for code, name in enumerate(_FIELD_TYPE_COUNT_COLUMNS)
            ]
        )
    )
    inferred_type = """CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type"""
    column_name = get(string_array_literal(column_names), "column_no").alias(
        "column_name"
    )
    return counts_df.select(
        "column_no", column_name, expr(inferred_type), *_FIELD_TYPE_COUNT_COLUMNS
    )


def _is_header(first_column: str) -> Column:
    return col(RAW_LINE).rlike(rf'\A("?){re.escape(first_column)}\1(,|\z)')


def _split_data_lines(lines_df: DataFrame, first_column: str) -> DataFrame:
    data_df = lines_df.where((col(RAW_LINE) != "") & ~_is_header(first_column))
    return data_df.withColumn("_fields", expr(split_fields(RAW_LINE)))
