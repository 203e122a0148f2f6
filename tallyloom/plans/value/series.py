"""Infer which rows of the wide tables belong to the same account, and which columns form a time series."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, try_divide, xxhash64

from tallyloom.functions.names import quote
from tallyloom.operators.graphs import find_chain_ends, connected_components
from tallyloom.operators.group_discovery import discover_groups
from tallyloom.operators.joins import attach, salted_join
from tallyloom.operators.matching import (
    HORIZON,
    SeriesLayout,
    select_first_matches,
    compute_group_agreement,
    find_shifted_matches,
)
from tallyloom.plans.value.inputs import (
    GROUPS_TABLE,
    LEDGER_GROUPS,
    read_series_layout,
    read_split,
    read_splits,
    value_columns,
)
from tallyloom.runtime import materialize
from tallyloom.sources.column_groups import detect_column_prefix
from tallyloom.sources.outputs import Outputs
from tallyloom.sources.schemas import ROW_ID, TARGET
from tallyloom.sources.tables import InputDirs, read_table

_GROUP = pa.schema(
    {
        "group_no": pa.int64(),
        "columns": pa.list_(pa.string()),
        "search_pass": pa.int32(),
        "n_informative": pa.int64(),
        "n_agree": pa.int64(),
    }
)


def shared_window_join(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Return the test rows whose full primary series also occurs in train, with the matching rows' mean target.

    Train is aggregated to one row per window first, so frequent windows such as all zeros cause no join fan-out.
    """
    train, test = read_splits(spark, input_dir).values()
    layout = read_series_layout(spark, input_dir, train)
    cells_sql = ", ".join(
        f"coalesce({quote(column)}, 0D)" for column in layout.groups[layout.primary]
    )

    def build_join_keys(table: DataFrame, *passthrough_columns: str) -> DataFrame:
        # The hash comes first in the join key only to make sorting cheap; the cell values determine equality.
        return table.selectExpr(
            *passthrough_columns, f"array({cells_sql}) AS cells"
        ).withColumn("digest", xxhash64("cells"))

    train_windows = (
        build_join_keys(train, ROW_ID, TARGET)
        .groupBy("digest", "cells")
        .agg(
            count("*").alias("n_train_rows"),
            F.min(ROW_ID).alias("first_train_id"),
            avg(TARGET).alias("mean_target"),
        )
    )
    matched_df = salted_join(
        build_join_keys(test, ROW_ID), train_windows, ["digest", "cells"], "inner"
    )
    return matched_df.selectExpr(
        ROW_ID,
        "size(array_remove(cells, 0D)) AS n_nonzero",
        "n_train_rows",
        "first_train_id",
        "mean_target",
    )


def column_group_agreement(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Compute each column group's agreement rate per lag, over training pairs matched on the primary group only."""
    train = read_split(spark, input_dir, "train")
    layout = read_series_layout(spark, input_dir, train)
    counts = compute_group_agreement(
        train, find_shifted_matches(train, layout.primary_only()), layout.groups
    )
    agreement = try_divide("n_agree", "n_informative")
    return counts.withColumnRenamed("lag", "match_lag").withColumn(
        "agreement", agreement
    )


def series_components(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Group training rows into connected components of the match graph, each labelled with its smallest id."""
    train = read_split(spark, input_dir, "train")
    edges = find_shifted_matches(
        train, read_series_layout(spark, input_dir, train)
    ).where("value != 0")
    return attach(
        train.select(ROW_ID), connected_components(edges), [ROW_ID]
    ).selectExpr(
        ROW_ID,
        "coalesce(component, id) AS series_id",
        "coalesce(size, 1) AS series_size",
    )


def series_timeline(spark: SparkSession, input_dir: InputDirs) -> DataFrame:
    """Follow each test row's chain of first matches, and return the latest row reached and the distance to it.

    Chains that contain a cycle have no end row and return nulls.
    """
    test = read_split(spark, input_dir, "test")
    matches = find_shifted_matches(
        test, read_series_layout(spark, input_dir, test)
    ).where("id != partner_id")
    successors = select_first_matches(matches).selectExpr(
        ROW_ID, "partner_id AS next_id", f"lag + {HORIZON} AS steps"
    )
    chain_ends = find_chain_ends(materialize(successors)).withColumn(
        "linked", lit(True)
    )
    return attach(test.select(ROW_ID), chain_ends, [ROW_ID]).selectExpr(
        ROW_ID,
        "IF(linked, end_id, id) AS end_id",
        "IF(linked, n_hops, 0) AS n_hops",
        "IF(linked, n_steps, 0) AS n_steps",
    )


def column_group_discovery(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    min_agreement: float = 0.9,
) -> DataFrame:
    """Discover new column groups from the matched rows of both wide tables.

    Returns one row per group and step. Each ``discovered`` group includes the search pass that found it, the number of
    pairs tested and their agreement rate. Partial groups have a null column name at unknown steps, and their
    ``in_match_key`` is false. Complete groups are also written to ``column_groups``, for jobs that list this output
    directory before the raw input directory.
    """
    train, test = read_splits(spark, input_dir).values()
    layout = read_series_layout(spark, input_dir, train)
    return _run_group_discovery(
        Outputs(spark, output_dir), [train, test], layout, GROUPS_TABLE, min_agreement
    )


def ledger_group_discovery(
    spark: SparkSession,
    input_dir: InputDirs,
    output_dir: str | None = None,
    min_agreement: float = 0.9,
) -> DataFrame:
    """Discover new column groups in the second bank's ledger, as ``column_group_discovery`` does for the value tables.

    Many of its accounts have no activity in any listed series, so some series can only be detected after others have
    been added to the match key.
    """
    ledger = (
        read_table(spark, input_dir, "ledger_windows")
        .drop("forecast")
        .withColumnRenamed("row_id", ROW_ID)
    )
    layout = read_series_layout(spark, input_dir, ledger, LEDGER_GROUPS)
    return _run_group_discovery(
        Outputs(spark, output_dir), [ledger], layout, LEDGER_GROUPS.table, min_agreement
    )


def _run_group_discovery(
    outputs: Outputs,
    tables: Sequence[DataFrame],
    layout: SeriesLayout,
    output_table: str,
    min_agreement: float,
) -> DataFrame:
    columns = value_columns(tables[0])
    discovered_groups = discover_groups(tables, columns, layout, min_agreement)
    records = [
        {"group_no": group_no, "columns": names}
        for group_no, names in layout.groups.items()
    ] + [g._asdict() for g in discovered_groups]
    groups = outputs.spark.createDataFrame(
        pa.Table.from_pylist(records, _GROUP)
    ).selectExpr(
        "*",
        f"group_no = {layout.primary} AS is_primary",
        "search_pass IS NOT NULL AS discovered",
        "forall(columns, name -> name IS NOT NULL) AS in_match_key",
    )
    headers = groups.where("in_match_key").selectExpr(
        "group_no",
        "CASE WHEN is_primary THEN 'primary' WHEN discovered THEN 'discovered' ELSE 'listed' END AS origin",
        f"array_join(transform(columns, name -> substr(name, {len(detect_column_prefix(columns)) + 1})), ',') AS header_line",
    )
    outputs.store(output_table, headers)
    n_complete = sum(group.is_whole for group in discovered_groups)
    outputs.report(
        listed_groups=len(layout.groups),
        discovered_groups=n_complete,
        partial_groups=len(discovered_groups) - n_complete,
    )
    return groups.selectExpr(
        "group_no",
        "posexplode(columns) AS (step, column_name)",
        *["is_primary", "discovered", "in_match_key", "search_pass", "n_informative"],
        "n_agree / n_informative AS agreement",
    )
