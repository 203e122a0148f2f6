"""Union and unpivot helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, get, inline, lit, struct
from pyspark.sql.types import NumericType

from tallyloom.functions.names import quote, quote_all, string_array_literal
from tallyloom.operators.cleaning import select_column_names


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's source name in the leading column ``source_col``."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def unpivot_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per value, including nulls: ``keep_cols``, ``column_no``, ``column_name`` and ``cell``.

    ``DataFrame.unpivot`` plans one projection per column, whereas exploding a single array keeps the plan small
    for any number of columns. Building the array in a separate projection keeps the explode in whole-stage codegen,
    and ``posexplode_outer`` stops Spark from building it a second time just to check that it is not empty.
    """
    array_sql = (
        f"CAST(array({', '.join(quote_all(columns))}) AS ARRAY<{value_type}>) AS _cells"
    )
    explode_func = "posexplode_outer" if columns else "posexplode"
    exploded_df = df.selectExpr(*quote_all(keep_cols), array_sql).selectExpr(
        *quote_all(keep_cols), f"{explode_func}(_cells) AS (column_no, cell)"
    )
    return with_column_names(exploded_df, columns)


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``column_name`` by looking up each row's ``column_no`` in ``columns``."""
    return df.withColumn("column_name", get(string_array_literal(columns), "column_no"))


def counter(spark: SparkSession, size: int, col_name: str) -> DataFrame:
    """Return the integers from 0 to ``size - 1``, used as a spine so that reports include empty groups."""
    return spark.range(size, numPartitions=1).selectExpr(
        f"int(id) AS {quote(col_name)}"
    )


def unpivot_non_null_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the non-key columns to one row per non-null value, stored in ``number_value`` or ``text_value``."""
    numeric_cols = select_column_names(df, NumericType, exclude=keys)
    text_cols = select_column_names(df, exclude=[*keys, *numeric_cols])
    return union_all(
        unpivot_columns(df, keys, columns, value_type)
        .where("cell IS NOT NULL")
        .selectExpr(*quote_all(keys), "column_name", f"cell AS {value_col}")
        for columns, value_type, value_col in [
            (numeric_cols, "double", "number_value"),
            (text_cols, "string", "text_value"),
        ]
    )


def unpivot_column_groups(
    df: DataFrame,
    keys: Sequence[str],
    variant_col: str,
    variants: Mapping[str, Mapping[str, str]],
    repeat: Sequence[str] = (),
) -> DataFrame:
    """Unpivot column groups to one row per input row and variant, with the variant name in ``variant_col``.

    Each variant maps output column names to its input columns. The ``repeat`` columns are copied to every output row.
    """
    structs = [
        struct(
            lit(variant).alias(variant_col),
            *[
                expr(f"{quote(source)} AS {quote(alias)}")
                for alias, source in column_map.items()
            ],
        )
        for variant, column_map in variants.items()
    ]
    return df.select(*quote_all(keys), inline(array(*structs)), *quote_all(repeat))
