"""Row-wise statistics for the wide tables, and baseline predictors built on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit

from tallyloom.functions.names import double_array
from tallyloom.functions.scalar import array_sum, safe_divide
from tallyloom.learning.metrics import regression_errors
from tallyloom.operators.column_selection import unpivot_nonzero_cells
from tallyloom.operators.profiling import table_shapes
from tallyloom.operators.reshape import unpivot_columns, union_with_source
from tallyloom.operators.rowwise import compute_row_statistics
from tallyloom.operators.user_code import apply_to_rows
from tallyloom.plans.value.inputs import read_split, read_splits, value_columns
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, SPLIT, TARGET
from tallyloom.sources.tables import InputDirs

# A typical log1p(target), used as the default prediction for rows with no positive values.
TYPICAL_LOG_TARGET = 14.49


def with_log_fallback(table: DataFrame, name: str) -> DataFrame:
    """Add the mean log1p of each row's positive values as a fallback prediction of its log target.

    Zeros are removed in a separate projection so that this step still uses Spark's code generation.
    """
    nonzero_df = table.selectExpr(
        "*", f"array_remove({double_array(value_columns(table))}, 0D) AS _occupied"
    )
    positive_expr = "filter(_occupied, v -> v > 0)"
    mean_expr = safe_divide(
        array_sum(positive_expr, "log1p(v)"), f"size({positive_expr})"
    )
    return nonzero_df.withColumn(
        name, expr(f"coalesce({mean_expr}, {TYPICAL_LOG_TARGET}D)")
    ).drop("_occupied")


def row_nonzero_stats(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute each row's zero count, the mean, min and max of its non-zero values, and its positive log mean."""
    statistics = {
        "n_zeros": "n_zeros",
        "nz_mean": "nonzero_mean",
        "nz_max": "nonzero_max",
        "nz_min": "nonzero_min",
        "nz_log_mean": "positive_log_mean",
    }
    splits = read_splits(spark, input_dir)
    columns = value_columns(splits["train"])
    stats_by_split = {
        split: compute_row_statistics(table, [ROW_ID], columns, statistics)
        for split, table in splits.items()
    }
    return union_with_source(stats_by_split, SPLIT)


def union_train_test(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Write the union of train and test, imputing test targets with the training mean, and return row statistics."""
    outputs = Outputs(spark, output_dir)
    train, test = read_splits(spark, input_dir).values()
    imputed_test = test.select(
        "*", lit(_mean_target(train)).cast("double").alias(TARGET)
    )
    combined_df = outputs.store(
        "stacked", union_with_source({"train": train, "test": imputed_test}, SPLIT)
    )
    outputs.report(shapes=table_shapes({"stacked": combined_df}))
    statistics = {"n_nonzero": "n_nonzero", "cell_sum": "sum"}
    return compute_row_statistics(
        combined_df, [SPLIT, ROW_ID, TARGET], value_columns(train), statistics
    )


def regression_metrics(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Evaluate three baseline predictors: the mean target, each row's non-zero mean, and its positive log mean."""
    train = read_split(spark, input_dir, "train")
    row_means = {
        "nonzero_mean": "nonzero_mean",
        "nonzero_log_mean": "positive_log_mean",
    }
    predictions = (
        compute_row_statistics(train, [TARGET], value_columns(train), row_means)
        .fillna(float(np.expm1(TYPICAL_LOG_TARGET)), list(row_means))
        .withColumn("train_mean", lit(_mean_target(train)))
    )
    unpivoted_df = unpivot_columns(predictions, [TARGET], ["train_mean", *row_means])
    return regression_errors(
        unpivoted_df.withColumnRenamed("column_name", "predictor"),
        ["predictor"],
        "cell",
        TARGET,
    )


def user_row_function(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute the median of each test row's non-zero values with a row-wise Python function."""
    test = read_split(spark, input_dir, "test")
    return apply_to_rows(
        test, [ROW_ID], value_columns(test), {"nz_median": _median_amount}
    )


def store_cells(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    split: str = "test",
) -> DataFrame:
    """Unpivot a wide table of any width and write it in long format, with one row per non-zero cell."""
    table = read_split(spark, input_dir, split)
    cells = unpivot_nonzero_cells(table, [ROW_ID], value_columns(table))
    return Outputs(spark, output_dir).store(
        "cells",
        cells.selectExpr(ROW_ID, "column_name", "column_no", "cell AS cell_value"),
    )


def _mean_target(train: DataFrame) -> float | None:
    return train.agg(avg(TARGET)).first()[0]


def _median_amount(cells: np.ndarray) -> float | None:
    nonzero_values = cells[(cells != 0) & ~np.isnan(cells)]
    return np.median(nonzero_values) if len(nonzero_values) else None
