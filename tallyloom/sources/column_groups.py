"""Parse the ordered column groups of a wide table from raw header lines."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    posexplode,
    split,
)

from tallyloom.functions.names import string_array_literal
from tallyloom.operators.matching import SeriesLayout
from tallyloom.runtime import collect_metadata
from tallyloom.sources.tables import InputError

# Header fields that do not refer to a data column.
IGNORED_FIELDS = ("", "Unnamed: 0", "value_count")
# Column names that a spreadsheet converted to numbers, mapped to their original spelling.
DEFAULT_FIELD_REPAIRS = {"7.31E+32": "731054e27"}
COLUMN_PREFIX = "v_"
MAX_GROUP_FIELDS = 500_000


def read_group_headers(
    spark: SparkSession, paths: Sequence[str], first_no: int = 0
) -> DataFrame:
    """Return ``(group_no, origin, header_line)`` for CSV files whose headers each define a column group.

    Data rows are not read. Group 0 is the primary group.
    """
    header_lines = string_array_literal(
        [spark.read.text(path).first().value for path in paths]
    )
    indexed_df = spark.range(1, numPartitions=1).select(
        posexplode(header_lines).alias("place", "header_line")
    )
    group_no = f"place + {first_no}L"
    return indexed_df.selectExpr(
        f"{group_no} AS group_no",
        f"IF({group_no} = 0, 'primary', 'file') AS origin",
        "header_line",
    )


def detect_column_prefix(columns: Collection[str]) -> str:
    """Return the prefix that header lines omit: ``COLUMN_PREFIX`` if every value column has it, otherwise ``""``."""
    return (
        COLUMN_PREFIX
        if all(column.startswith(COLUMN_PREFIX) for column in columns)
        else ""
    )


def parse_group_fields(
    headers_df: DataFrame,
    prefix: str = COLUMN_PREFIX,
    ignored_fields: Sequence[str] = IGNORED_FIELDS,
    repairs: Mapping[str, str] = DEFAULT_FIELD_REPAIRS,
) -> DataFrame:
    """Explode ``(group_no, origin, header_line)`` into ``(group_no, step, column_name, is_primary)``."""
    fields = F.filter(
        split("header_line", ","), lambda field: ~field.isin(*ignored_fields)
    )
    corrected_name = map_from_arrays(
        string_array_literal(list(repairs)),
        string_array_literal(list(repairs.values())),
    )[col("field")]
    return headers_df.select(
        "group_no", "origin", posexplode(fields).alias("step", "field")
    ).select(
        "group_no",
        "step",
        concat(lit(prefix), coalesce(corrected_name, "field")).alias("column_name"),
        (col("origin") == "primary").alias("is_primary"),
    )


def collect_series_layout(
    fields_df: DataFrame, columns: Collection[str]
) -> SeriesLayout:
    """Collect the output of ``parse_group_fields``, raising if it references a column that is not in ``columns``."""
    rows = sorted(
        collect_metadata(fields_df, MAX_GROUP_FIELDS, "fields in the column groups")
    )
    if unknown_columns := sorted({row.column_name for row in rows}.difference(columns)):
        raise InputError(
            f"The column groups name columns that the wide table lacks: {', '.join(unknown_columns)}"
        )
    primary_groups = {row.group_no for row in rows if row.is_primary}
    if len(primary_groups) != 1:
        raise InputError(
            f"Expected one primary column group, found {len(primary_groups)}"
        )
    groups: dict[int, list[str]] = {}
    for row in rows:
        groups.setdefault(row.group_no, []).append(row.column_name)
    return SeriesLayout(groups, primary=primary_groups.pop())
