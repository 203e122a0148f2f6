"""Column profiling and feature selection for the wide tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.column_selection import (
    TargetMatchRule,
    column_occupancy,
    profile_columns,
    drop_columns,
    mark_duplicate_columns,
    get_profiled_columns,
)
from tallyloom.operators.joins import attach
from tallyloom.operators.reshape import union_with_source
from tallyloom.plans.value.inputs import (
    GROUPS_TABLE,
    read_parsed_splits,
    read_split,
    read_splits,
    value_columns,
)
from tallyloom.runtime import collect_metadata, run_concurrently
from tallyloom.sources.column_groups import (
    detect_column_prefix,
    parse_group_fields,
    collect_series_layout,
)
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, SPLIT, TARGET
from tallyloom.sources.tables import InputDirs, read_table

TARGET_MATCH = TargetMatchRule()


def select_columns(train: DataFrame, outputs: Outputs, target_like: bool) -> list[str]:
    """Return the names of the value columns that remain after dropping constant and duplicate columns.

    If ``target_like`` is set, also drop columns that fail the target match rule. Reports the row count and the
    column count after each step.
    """
    columns = value_columns(train)
    profiles = _profile_non_constant_columns(train).selectExpr(
        "column_no",
        "column_name",
        "n_rows",
        "duplicate_of",
        f"{TARGET_MATCH.relative()} AS is_target_like",
    )
    non_constant = sorted(collect_metadata(profiles, len(columns), "columns"))
    steps = {
        "without_constant": non_constant,
        "without_duplicates": [row for row in non_constant if row.duplicate_of is None],
    }
    if target_like:
        steps["target_like"] = [
            row for row in steps["without_duplicates"] if row.is_target_like
        ]
    column_counts = {
        "all": len(columns),
        **{step: len(selected) for step, selected in steps.items()},
    }
    outputs.report(
        train_rows=non_constant[0].n_rows if non_constant else train.count(),
        value_columns=column_counts,
    )
    return [row.column_name for row in list(steps.values())[-1]]


def drop_constant_columns(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Write train and test without the columns that are constant in train.

    Returns one row per value column with a ``dropped`` flag. Nulls do not count as a distinct value, so all-null
    columns are kept.
    """
    outputs = Outputs(spark, output_dir)
    splits = read_parsed_splits(input_dir, outputs)
    profiles = _profile_value_columns(splits["train"]).selectExpr(
        "column_name",
        "column_no",
        "constant_value IS NOT NULL AS dropped",
        "constant_value",
    )
    _write_selected_columns(outputs, splits, profiles.where("NOT dropped"))
    return profiles


def drop_duplicate_columns(
    spark: SparkSession, input_dir: InputDirs, output_dir: str | None = None
) -> DataFrame:
    """Write train and test without the columns that are constant or duplicate an earlier column in train.

    Returns one row per non-constant column with a ``dropped`` flag and the column it duplicates, if any.
    """
    outputs = Outputs(spark, output_dir)
    splits = read_parsed_splits(input_dir, outputs)
    profiles = _profile_non_constant_columns(splits["train"]).selectExpr(
        "*", "duplicate_of IS NOT NULL AS dropped"
    )
    _write_selected_columns(outputs, splits, profiles.where("NOT dropped"))
    return profiles.select("column_name", "duplicate_of", "dropped")


def target_match_columns(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Count each column's values equal to the target and below 105% of it, and flag columns passing both thresholds."""
    return _profile_value_columns(read_split(spark, input_dir, "train")).selectExpr(
        "column_name",
        "n_equal",
        "n_near",
        f"{TARGET_MATCH.absolute()} AS selected_absolute",
        f"{TARGET_MATCH.relative()} AS selected",
    )


def approx_column_cardinality(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute null, non-zero and approximate distinct counts for every value column in each split."""
    splits = read_splits(spark, input_dir)
    counts = run_concurrently(
        spark,
        [
            partial(column_occupancy, table, value_columns(table))
            for table in splits.values()
        ],
    )
    return union_with_source(dict(zip(splits, counts)), SPLIT).drop("column_no")


def header_column_groups(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Parse raw header lines into ordered column groups, with each column's non-zero count in train.

    Raises an error if a header references a column that is missing from the wide table.
    """
    train = read_split(spark, input_dir, "train")
    fields = parse_group_fields(
        read_table(spark, input_dir, GROUPS_TABLE),
        detect_column_prefix(value_columns(train)),
    )
    layout = collect_series_layout(fields, value_columns(train))
    group_columns = sorted(
        {column for group in layout.groups.values() for column in group}
    )
    counts = column_occupancy(train, group_columns).select("column_name", "n_nonzero")
    return attach(fields, counts, ["column_name"]).select(*fields.columns, "n_nonzero")


def _profile_value_columns(train: DataFrame) -> DataFrame:
    return profile_columns(train, value_columns(train), ROW_ID, TARGET, TARGET_MATCH)


def _profile_non_constant_columns(train: DataFrame) -> DataFrame:
    return mark_duplicate_columns(
        train, _profile_value_columns(train).where("constant_value IS NULL")
    )


def _write_selected_columns(
    outputs: Outputs, splits: Mapping[str, DataFrame], kept: DataFrame
) -> None:
    dropped_columns = set(value_columns(splits["train"])).difference(
        get_profiled_columns(kept)
    )
    outputs.store_all(
        {split: drop_columns(table, dropped_columns) for split, table in splits.items()}
    )
    outputs.report(dropped_columns=len(dropped_columns))
