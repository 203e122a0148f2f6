"""Readers and schema validation for the wide account tables and their column groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.matching import SeriesLayout
from tallyloom.sources import files
from tallyloom.sources.column_groups import (
    DEFAULT_FIELD_REPAIRS,
    detect_column_prefix,
    read_group_headers,
    parse_group_fields,
    collect_series_layout,
)
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, TARGET
from tallyloom.sources.stages import prepare_parquet_inputs
from tallyloom.sources.tables import (
    InputDirs,
    InputError,
    read_table,
    read_tables,
    read_table_columns,
    get_table_signatures,
)

WIDE_TABLES = {"train": "value_train", "test": "value_test"}
GROUPS_TABLE = "column_groups"


class GroupSource(NamedTuple):
    """Source of column group definitions: ``header_files`` (primary group first) if given, otherwise ``table``.

    ``repairs`` maps field names corrupted by spreadsheet auto-formatting to their correct spelling.
    """

    header_files: Sequence[str] = ()
    repairs: Mapping[str, str] = DEFAULT_FIELD_REPAIRS
    table: str = GROUPS_TABLE

    def layout(
        self, spark: SparkSession, input_dir: InputDirs, columns: Sequence[str]
    ) -> SeriesLayout:
        """Read and clean the column groups, and validate them against a wide table's value columns."""
        paths = self.header_files
        headers = (
            read_group_headers(spark, paths)
            if paths
            else read_table(spark, input_dir, self.table)
        )
        return collect_series_layout(
            parse_group_fields(
                headers, detect_column_prefix(columns), repairs=self.repairs
            ),
            columns,
        )

    def signature(self, spark: SparkSession, input_dir: InputDirs) -> list[Any]:
        """Return a fingerprint that changes whenever the group definitions may have changed."""
        file_signatures = [files.signature(spark, path) for path in self.header_files]
        return [
            self.header_files,
            file_signatures or get_table_signatures(spark, input_dir, [self.table]),
            dict(self.repairs),
        ]


# A spreadsheet auto-converted one column name to a date in the second bank's headers.
LEDGER_GROUPS = GroupSource(repairs={"2-Sep": "sep02"}, table="ledger_groups")


def value_columns(table: DataFrame) -> list[str]:
    """Return all column names except the id and target, in schema order."""
    return _amounts(table.columns)


def read_split(spark: SparkSession, input_dir: InputDirs, split: str) -> DataFrame:
    """Read the wide table for the 'train' or 'test' split."""
    return read_table(spark, input_dir, WIDE_TABLES[split])


def read_splits(spark: SparkSession, input_dir: InputDirs) -> dict[str, DataFrame]:
    """Read both wide tables, keyed by split. Raises ``InputError`` if their value columns differ."""
    splits = dict(
        zip(
            WIDE_TABLES,
            read_tables(spark, input_dir, list(WIDE_TABLES.values())).values(),
        )
    )
    _require_same_value_columns(*(table.columns for table in splits.values()))
    return splits


def read_parsed_splits(
    input_dir: InputDirs, root_outputs: Outputs
) -> dict[str, DataFrame]:
    """Read both splits, caching CSV inputs as Parquet under ``root_outputs`` so multi-pass jobs parse them once."""
    return read_splits(
        root_outputs.spark,
        prepare_parquet_inputs(input_dir, root_outputs, list(WIDE_TABLES.values())),
    )


def read_parsed_train(input_dir: InputDirs, root_outputs: Outputs) -> DataFrame:
    """Read only the training table, with the same Parquet caching as ``read_parsed_splits``."""
    return read_split(
        root_outputs.spark,
        prepare_parquet_inputs(input_dir, root_outputs, [WIDE_TABLES["train"]]),
        "train",
    )


def read_series_layout(
    spark: SparkSession,
    input_dir: InputDirs,
    table: DataFrame,
    groups: GroupSource = GroupSource(),
) -> SeriesLayout:
    """Read and clean the column groups, and validate them against the value columns of ``table``."""
    return groups.layout(spark, input_dir, value_columns(table))


def validate_inputs(
    spark: SparkSession, input_dir: InputDirs, groups: GroupSource | None
) -> None:
    """Run the checks of ``read_splits`` and ``read_series_layout`` using only the wide tables' headers."""
    train_columns, test_columns = (
        read_table_columns(spark, input_dir, name) for name in WIDE_TABLES.values()
    )
    _require_same_value_columns(train_columns, test_columns)
    if groups:
        groups.layout(spark, input_dir, _amounts(train_columns))


def _amounts(columns: list[str]) -> list[str]:
    return [column for column in columns if column not in (ROW_ID, TARGET)]


def _require_same_value_columns(train: list[str], test: list[str]) -> None:
    if _amounts(train) != _amounts(test):
        detail = (
            ", ".join(sorted(set(_amounts(train)) ^ set(_amounts(test))))
            or "their order"
        )
        raise InputError(f"Train and test differ in their value columns: {detail}")
