"""Parse and store wide CSV tables with one string column, packing the numeric columns into one array per row.

Spark's CSV reader and Parquet writer work field by field, which takes nearly twice as long for 1,000 columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, size, when

from tallyloom.functions.names import alias_expressions, quote
from tallyloom.sources.csv_files import read_header

# The array column's metadata lists all columns of the original table.
NUMBERS, COLUMNS = "_numbers", "packed_columns"


def store_packed_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    text_column: str,
    write_fn: Callable[[DataFrame], object],
) -> bool:
    """Parse CSV files with headers, write the packed rows with ``write_fn``, and return whether parsing was lossless.

    Empty fields and "NaN" are read as null.

    Parsing is lossless if all files share a header and contain only unquoted strings, finite numbers and nulls. If not,
    the caller must overwrite the output using ``read_csv``, which supports the full dialect and reports parse errors.
    """
    lines_df = spark.read.text(path)
    header_stats = Observation()
    row_stats = Observation()
    is_header = col("value") == ",".join(read_header(spark, path))
    flagged_df = lines_df.withColumn(
        "headed", when(is_header, col("_metadata.file_path"))
    )
    flagged_df = flagged_df.observe(
        header_stats,
        count("headed").alias("lines"),
        size(collect_set("headed")).alias("files"),
    )
    records_df = flagged_df.where("headed IS NULL AND value != ''").select("value")
    parsed_df = _parse_plain_lines(
        records_df, len(columns), columns.index(text_column)
    ).toDF(text_column, NUMBERS)
    packed_df = parsed_df.withMetadata(NUMBERS, {COLUMNS: list(columns)})
    write_fn(packed_df.observe(row_stats, count_if(isnull(NUMBERS)).alias("unparsed")))
    return not row_stats.get["unparsed"] and header_stats.get[
        "lines"
    ] == header_stats.get["files"] == len(lines_df.inputFiles())


def packed_columns(df: DataFrame) -> list[str]:
    """Return the original columns of a table written by ``store_packed_csv``, or an empty list for other tables."""
    return df.schema[NUMBERS].metadata.get(COLUMNS, []) if NUMBERS in df.columns else []


def unpack_table(df: DataFrame) -> DataFrame:
    """Restore the original columns of a table written by ``store_packed_csv``. Other tables are returned unchanged."""
    columns = packed_columns(df)
    if not columns:
        return df
    text_column = df.columns[0]
    numeric_columns = (column for column in columns if column != text_column)
    exprs = {
        column: f"nanvl(get({NUMBERS}, {index}), NULL)"
        for index, column in enumerate(numeric_columns)
    }
    # This always-true condition stops Spark from merging this projection with the next, which would be too large to compile.
    exprs[text_column] = f"IF(spark_partition_id() >= 0, {quote(text_column)}, NULL)"
    return df.selectExpr(
        *alias_expressions({column: exprs[column] for column in columns})
    )


def _parse_plain_lines(
    lines_df: DataFrame, n_fields: int, text_index: int
) -> DataFrame:
    """Parse each line into its string field and a numeric array, with NaN for null. Unsupported lines get a null array."""
    # Failed casts are slow, so fill empty fields first. The padding commas shift the first field to index 1.
    filled_line = "replace(replace(',' || value || ',', ',,', ',NaN,'), ',,', ',NaN,')"
    fields_df = lines_df.selectExpr(f"split({filled_line}, ',') AS fields").selectExpr(
        "size(fields) - 2 AS width",
        f"get(fields, {text_index + 1}) AS text",
        f"concat(slice(fields, 2, {text_index}), slice(fields, {text_index + 3}, {n_fields - text_index - 1})) AS cells",
    )
    is_supported = f"""width = {n_fields} AND NOT contains(text, '"') AND is_valid_utf8(text)
        AND array_contains(numbers, double('inf')) <=> false AND NOT array_contains(numbers, double('-inf'))
        AND (NOT array_contains(numbers, double('NaN'))
            OR size(array_remove(numbers, double('NaN'))) = size(array_remove(cells, 'NaN')))"""
    parsed_df = fields_df.selectExpr("*", "try_cast(cells AS ARRAY<DOUBLE>) AS numbers")
    return parsed_df.selectExpr(
        "nullif(text, 'NaN')", f"IF({is_supported}, numbers, NULL)"
    )
