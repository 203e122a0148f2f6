"""Read input tables by name from ``NAME.parquet`` or from ``NAME.csv`` with a header row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.names import quote
from tallyloom.operators.cleaning import nan_to_null, with_expressions
from tallyloom.runtime import (
    MANY_COLUMN_SETTINGS,
    WIDE_TABLE_SETTINGS,
    apply_defaults,
    run_concurrently,
)
from tallyloom.sources import files
from tallyloom.sources.csv_files import read_csv, read_header
from tallyloom.sources.packed import store_packed_csv, unpack_table
from tallyloom.sources.schemas import SCHEMAS, WIDE_TABLES

# One input directory, or several searched in order, e.g. so that a cleaned table takes precedence over the raw one.
InputDirs = str | PathLike | Sequence[str | PathLike]


class InputError(ValueError):
    """Raised when an input table is missing or does not meet a job's requirements."""


def normalize_input_dirs(input_dir: InputDirs) -> Sequence[str | PathLike]:
    """Return the input directories as a sequence, wrapping a single path in a list."""
    return [input_dir] if isinstance(input_dir, str | PathLike) else input_dir


def locate_table(spark: SparkSession, input_dir: InputDirs, name: str) -> str | None:
    """Return the path of a table, or None if it does not exist."""
    candidates = (
        f"{folder}/{name}.{suffix}"
        for folder in normalize_input_dirs(input_dir)
        for suffix in ("parquet", "csv")
    )
    return next((path for path in candidates if files.exists(spark, path)), None)


def read_table_columns(
    spark: SparkSession, input_dir: InputDirs, name: str
) -> list[str]:
    """Return a table's column names without scanning its rows. Fails if the table or a required column is missing."""
    path = _require_table(spark, input_dir, name)
    columns = (
        read_header(spark, path)
        if path.endswith(".csv")
        else unpack_table(spark.read.parquet(path)).columns
    )
    return _validate_column_names(name, columns)


def read_table(spark: SparkSession, input_dir: InputDirs, name: str) -> DataFrame:
    """Read a table with its declared schema, failing fast if the table or a required column is missing.

    Columns are matched by name, case-insensitively and in any order. Extra columns are preserved.
    """
    apply_defaults(
        spark,
        MANY_COLUMN_SETTINGS | (WIDE_TABLE_SETTINGS if name in WIDE_TABLES else {}),
    )
    path = _require_table(spark, input_dir, name)
    return (
        _read_csv_table(spark, path, name)
        if path.endswith(".csv")
        else _read_parquet_table(spark, path, name)
    )


def read_tables(
    spark: SparkSession, input_dir: InputDirs, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(read_table, spark, input_dir, name) for name in names]
            ),
        )
    )


def convert_csv_to_parquet(
    df: DataFrame,
    input_dir: InputDirs,
    name: str,
    write_fn: Callable[[DataFrame], object],
) -> None:
    """Write a CSV table as Parquet via ``write_fn``, packed if possible. ``read_table`` returns the same rows from it."""
    spark = df.sparkSession
    path = _require_table(df.sparkSession, input_dir, name)
    non_double_types = {
        column: type_name for column, type_name in df.dtypes if type_name != "double"
    }
    can_pack = (
        name in WIDE_TABLES
        and list(non_double_types.values()) == ["string"]
        and len(df.columns) > 1
    )
    if not (
        can_pack
        and store_packed_csv(spark, path, df.columns, *non_double_types, write_fn)
    ):
        write_fn(df)


def read_csv_columns(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns from a CSV, matching its header case-insensitively. Fails fast if one is missing."""
    canonical_names = {column.lower(): column for column in types}
    header = [
        canonical_names.get(column.lower(), column)
        for column in read_header(spark, path)
    ]
    if missing := [column for column in types if column not in header]:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")
    df = read_csv(spark, path, _schema(header, dict.fromkeys(header, "string") | types))
    return df.select(*map(quote, types))


def get_table_signatures(
    spark: SparkSession, input_dir: InputDirs, names: Sequence[str]
) -> dict[str, str]:
    """Return a signature for each existing table that changes whenever the table is rewritten."""
    paths = {name: locate_table(spark, input_dir, name) for name in names}
    return {name: files.signature(spark, path) for name, path in paths.items() if path}


def _require_table(spark: SparkSession, input_dir: InputDirs, name: str) -> str:
    path = locate_table(spark, input_dir, name)
    if path is None:
        raise InputError(
            f"Input table {name} is missing: no {name}.parquet or {name}.csv in {input_dir}"
        )
    return path


def _validate_column_names(name: str, columns: Sequence[str]) -> list[str]:
    """Check that all required columns are present and return the names, with required ones cased as in the schema."""
    normalized = [
        column.lower() if column.lower() in SCHEMAS[name] else column
        for column in columns
    ]
    if missing := [column for column in SCHEMAS[name] if column not in normalized]:
        raise InputError(f"Input table {name} lacks the columns {', '.join(missing)}")
    return normalized


def _read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = unpack_table(spark.read.parquet(path))
    declared_types = SCHEMAS[name]
    if declared_types.items() <= dict(df.dtypes).items():
        return df
    casts = {
        column: f"CAST({column} AS {type_name})"
        for column, type_name in declared_types.items()
    }
    return with_expressions(df.toDF(*_validate_column_names(name, df.columns)), casts)


def _read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    header = _validate_column_names(name, read_header(spark, path))
    declared_types = SCHEMAS[name]
    if name in WIDE_TABLES:
        types = dict.fromkeys(header, "double") | declared_types
        return read_csv(spark, path, _schema(header, types), null_token="NaN")
    types = declared_types
    if len(header) > len(declared_types):
        types = dict(read_csv(spark, path).dtypes) | declared_types
    return nan_to_null(read_csv(spark, path, _schema(header, types)))


def _schema(header: Sequence[str], types: Mapping[str, str]) -> str:
    return ", ".join(f"{quote(column)} {types[column]}" for column in header)
