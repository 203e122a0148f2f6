"""Read and write UTF-8 CSV files with headers. Quotes are doubled, whitespace is kept, and null is an empty field.

Parsing does not depend on file size. LF, CRLF and CR all terminate a row, blank lines are skipped, and large files
are split across tasks. Quoted line breaks require multiline mode, in which each file is read by a single task.
"""

from __future__ import annotations

import math
import re
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.functions.names import double_array, quote, quote_all
from tallyloom.sources import files

QUOTED_LINE_BREAKS_SETTING = "spark.tallyloom.csv.quotedLineBreaks"
MAX_FIELDS = 200_000
FIELDS_PER_FILE = 50_000_000
# With at least this many double columns, serializing them as arrays is cheaper than writing them field by field.
MANY_DOUBLES = 500

_LINE_BREAK = r"[\r\n]"
_PLAIN_NAME = r"\w+"
# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_NUMBERS = 1 << 33
_LINE_BREAKS_MARKER = "_QUOTED_LINE_BREAKS"
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxColumns": MAX_FIELDS,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with headers, adding a multiline marker file if any field has a line break."""
    string_values = concat_ws(
        "", *[quote(column) for column, type_name in df.dtypes if type_name == "string"]
    )
    observation = Observation()
    metrics = count("*").alias("rows"), count_if(
        string_values.rlike(_LINE_BREAK)
    ).alias("rows_with_breaks")
    observed_df = df.observe(observation, *metrics)
    options = {**_DIALECT, "emptyValue": "", "lineSep": "\n"}
    n_doubles = sum(type_name == "double" for _, type_name in df.dtypes)
    if n_doubles >= MANY_DOUBLES and all(
        re.fullmatch(_PLAIN_NAME, column) for column in df.columns
    ):
        _to_lines_with_header(observed_df).write.mode(mode).option(
            "maxRecordsPerFile", 0
        ).text(path)
        if not observation.get["rows"]:
            df.limit(0).write.mode("append").options(**options).csv(path)
    else:
        observed_df.write.mode(mode).options(**options).csv(path)
    if observation.get["rows_with_breaks"] or re.search(
        _LINE_BREAK, "".join(df.columns)
    ):
        files.write_json(df.sparkSession, f"{path}/{_LINE_BREAKS_MARKER}", True)


class CsvLines(NamedTuple):
    """A table too wide for a Spark schema.

    ``names`` holds each field's position (``place``) and ``name``. ``line`` formats each of ``rows`` as a CSV line.
    """

    names: DataFrame
    n_fields: int
    rows: DataFrame
    line: Column


def format_csv_fields(columns: list[str]) -> Column:
    """Format ``columns`` as a fragment of a CSV line, using the same dialect as ``write_csv``."""
    return to_csv(struct(*quote_all(columns)), {**_DIALECT, "emptyValue": ""})


def write_csv_lines(table: CsvLines, path: str, mode: str = "errorifexists") -> None:
    """Write a ``CsvLines`` table like ``write_csv``. Rows are expanded into lines only after the shuffle."""
    if table.n_fields > MAX_FIELDS:
        raise ValueError(
            f"A CSV file can have {MAX_FIELDS} columns, not {table.n_fields}; store the table sparsely"
        )
    n_files = max(1, math.ceil(table.rows.count() * table.n_fields / FIELDS_PER_FILE))
    header_fields = sort_array(
        collect_list(struct("place", format_csv_fields(["name"]).alias("field")))
    )["field"]
    header_df = table.names.agg(array_join(header_fields, ",").alias("_header"))
    file_headers_df = header_df.selectExpr(
        "_header", f"explode(sequence(0, {n_files - 1})) AS _file"
    )
    rows_df = table.rows.withColumn(
        "_file", pmod(F.hash("*", spark_partition_id()), lit(n_files))
    )
    partitioned_df = file_headers_df.unionByName(
        rows_df, allowMissingColumns=True
    ).repartitionById(n_files, "_file")
    lines_df = partitioned_df.sortWithinPartitions(isnull("_header")).select(
        coalesce("_header", table.line).alias("line")
    )

    observation = Observation()
    observed_df = lines_df.observe(
        observation, count_if(col("line").rlike(_LINE_BREAK)).alias("rows_with_breaks")
    )
    observed_df.write.mode(mode).option("maxRecordsPerFile", 0).text(path)
    if observation.get["rows_with_breaks"]:
        files.write_json(lines_df.sparkSession, f"{path}/{_LINE_BREAKS_MARKER}", True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_token: str = "",
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files, failing on a malformed row or a header that does not match ``schema``.

    Without a schema, types are inferred, which costs an extra pass. Empty fields and fields equal to ``null_token``
    are read as null. Multiline mode is enabled by ``quoted_line_breaks``, by a marker file from ``write_csv``, or for
    all files by the session setting ``spark.tallyloom.csv.quotedLineBreaks``.
    """
    reader = spark.read.options(
        **_DIALECT, nullValue=null_token, mode="FAILFAST", enforceSchema=False
    )
    multi_line = quoted_line_breaks or _has_multiline_marker(spark, path)
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, multiLine=multi_line
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header row."""
    return (
        spark.read.options(**_DIALECT)
        .csv(path, multiLine=_has_multiline_marker(spark, path))
        .columns
    )


def _to_lines_with_header(df: DataFrame) -> DataFrame:
    """Format rows as CSV lines, prepending the header to each partition. Column names must not require quoting."""
    parts, csv_fragments = [], []
    for is_double, group in groupby(df.dtypes, lambda dtype: dtype[1] == "double"):
        columns = [column for column, _ in group]
        alias = f"part_{len(parts)}"
        parts.append(
            (
                expr(double_array(columns))
                if is_double
                else _format_nullable_fields(columns)
            ).alias(alias)
        )
        csv_fragments.append(expr(_doubles_to_csv_sql(alias) if is_double else alias))
    lines_df = df.select(parts).select(concat_ws(",", *csv_fragments).alias("line"))
    header = when(
        monotonically_increasing_id() % _ROW_NUMBERS == 0, ",".join(df.columns)
    )
    return lines_df.select(concat_ws("\n", header, "line"))


def _format_nullable_fields(columns: list[str]) -> Column:
    """Format columns like ``format_csv_fields``, but allow an empty result.

    Spark fails on empty ``to_csv`` output, so a dummy field is prepended and then stripped.
    """
    return substr(
        to_csv(struct(lit(0), *quote_all(columns)), {**_DIALECT, "emptyValue": ""}),
        lit(3),
    )


def _doubles_to_csv_sql(array_column: str) -> str:
    """Build SQL that formats an array of doubles as CSV fields.

    Formatting is slow even for zeros, so 0.0 (but not -0.0) is emitted as a literal. Spark evaluates a lambda and its
    inputs in interpreted mode; referencing the column twice keeps the array construction in generated code.
    """
    formatted = f"transform({array_column}, (x, place) -> IF(x = 0 AND pow(x, -1) > 0, '0.0', string({array_column}[place])))"
    return f"array_join({formatted}, ',', '')"


def _has_multiline_marker(spark: SparkSession, path: str) -> bool:
    enabled_globally = (
        spark.conf.get(QUOTED_LINE_BREAKS_SETTING, "false").lower() == "true"
    )
    return enabled_globally or files.exists(spark, f"{path}/{_LINE_BREAKS_MARKER}")
