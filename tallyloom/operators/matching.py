"""Match rows of a wide table that are time-shifted windows of the same series.

A column group lists the time steps of one series, newest first. At lag ``g`` the shift is ``g + HORIZON``.
A row's head is every group without its oldest ``shift`` steps, and its tail is every group without its newest
``shift`` steps. Row A matches row B if A's head equals B's tail, no other row has that head and no other row
has that tail. B is then the same series ``shift`` steps later, and step ``g`` of its primary group is the
value of A's series ``HORIZON`` steps after A ends. Null values are treated as 0.

Rows are identified by a unique ``id`` column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
)

from tallyloom.functions.names import alias_expressions, double_array, quote_all
from tallyloom.operators.bands import build_arrays_by_column_batch, split_column_batches
from tallyloom.operators.joins import attach
from tallyloom.operators.reshape import counter, union_all
from tallyloom.runtime import materialize

# Number of time steps between a window's newest value and its target.
HORIZON = 2
MATCH_KEY = ("key_high", "key_low", "lag")
# Target number of heads and tails per task. Far more would spill and trigger sort-based aggregation.
TASK_OVERLAPS = 2_000_000


@dataclass(frozen=True)
class SeriesLayout:
    """Numbered column groups of equal length, where ``primary`` identifies the target series."""

    groups: Mapping[int, Sequence[str]]
    primary: int

    def __post_init__(self) -> None:
        if {len(group) for group in self.groups.values()} != {
            self.length
        } or self.length <= HORIZON:
            raise ValueError(
                f"Column groups must have one common length above {HORIZON}"
            )

    @property
    def length(self) -> int:
        """The number of time steps in a window."""
        return len(self.groups[self.primary])

    @property
    def lags(self) -> range:
        """All lags at which two windows still overlap."""
        return range(self.length - HORIZON)

    def primary_only(self) -> SeriesLayout:
        """Return a layout containing only the primary group."""
        return SeriesLayout({self.primary: self.groups[self.primary]}, self.primary)


def compute_window_digests(
    df: DataFrame, layout: SeriesLayout, extras: Mapping[str, str] | None = None
) -> DataFrame:
    """Reduce each wide row to its ``id``, its ``primary`` values and a 128-bit digest per time step.

    ``extras`` maps output names to additional numeric SQL expressions to compute in the same scan.
    """
    groups, extras = (
        list(dict.fromkeys(map(tuple, layout.groups.values()))),
        extras or {},
    )
    # Streaming digests are persisted in the query state, so their encoding must not change.
    build_steps_sql = _sparse_steps_sql if df.isStreaming else _dense_steps_sql

    def hash_column_batch(step_slice: slice) -> DataFrame:
        array_exprs = {
            "primary": double_array(layout.groups[layout.primary][step_slice]),
            "steps": build_steps_sql([group[step_slice] for group in groups]),
            "extras": f"CAST(array({'' if step_slice.start else ', '.join(extras.values())}) AS ARRAY<DOUBLE>)",
        }
        hash_exprs = {
            name: f"array({', '.join(f'xxhash64({salt}, steps[{step}])' for step in range(len(groups[0][step_slice])))})"
            for name, salt in {"high": 1, "low": 2}.items()
        }
        return df.selectExpr("id", *alias_expressions(array_exprs)).selectExpr(
            "id", "primary", "extras", *alias_expressions(hash_exprs)
        )

    digests_df = build_arrays_by_column_batch(
        df, ["id"], split_column_batches(layout.length, len(groups)), hash_column_batch
    )
    return digests_df.withColumns(
        {name: col("extras")[index] for index, name in enumerate(extras)}
    ).drop("extras")


def materialize_digests(digests_df: DataFrame) -> DataFrame:
    """Materialize the digests with a numeric surrogate key, ``serial``, for each id."""
    return materialize(digests_df.withColumn("serial", monotonically_increasing_id()))


def count_overlaps(digests_df: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Return ``n_heads``, ``n_tails`` and one representative row of each side per distinct head or tail and lag.

    A head or tail of hundreds of values is shuffled as a 128-bit digest; with a trillion rows the probability
    of any collision at a given lag is below 1e-14. Both sides and all lags share one aggregation, so hot keys
    such as all-zero windows are counted map-side and their rows are never joined. Supports streaming input.
    """
    exploded_df = digests_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, lags))})) AS lag"
    ).selectExpr("*", "explode(array(true, false)) AS is_head")
    slice_args = f"IF(is_head, 1, lag + {HORIZON + 1}), size(primary) - lag - {HORIZON}"
    keyed_df = exploded_df.selectExpr(
        f"xxhash64(slice(high, {slice_args})) AS key_high",
        f"xxhash64(slice(low, {slice_args})) AS key_low",
        "lag",
        "IF(is_head, id, NULL) AS id",
        "IF(is_head, NULL, id) AS partner_id",
        "IF(is_head, NULL, coalesce(primary[lag], 0)) AS value",
    )
    return keyed_df.groupBy(*MATCH_KEY).agg(
        count("id").alias("n_heads"),
        count("partner_id").alias("n_tails"),
        *[F.max(column).alias(column) for column in ("id", "partner_id", "value")],
    )


def match_digests(digests_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return ``(id, lag, partner_id, value)`` for every match in the output of ``materialize_digests``.

    The value may be 0. The aggregation uses surrogate keys, because variable-length ids would force a sort-based
    aggregation of all heads and tails.
    """
    surrogate_df = digests_df.withColumn("id", col("serial"))
    n_partitions = math.ceil(2 * len(lags) * digests_df.count() / TASK_OVERLAPS)
    if n_partitions > digests_df.rdd.getNumPartitions():
        surrogate_df = surrogate_df.repartition(n_partitions, "id")
    matches_df = count_overlaps(surrogate_df, lags).where("n_heads = 1 AND n_tails = 1")
    for id_col in ("partner_id", "id"):
        id_lookup_df = digests_df.select("serial", col("id").alias(id_col))
        matches_df = attach(
            matches_df.withColumnRenamed(id_col, "serial"),
            id_lookup_df,
            ["serial"],
            "inner",
        ).drop("serial")
    return matches_df.select("id", "lag", "partner_id", "value")


def find_shifted_matches(
    df: DataFrame, layout: SeriesLayout, lags: Sequence[int] | None = None
) -> DataFrame:
    """Run ``match_digests`` on the rows of a wide table, at all lags by default."""
    lags = layout.lags if lags is None else lags
    if not lags or not set(lags) <= set(layout.lags):
        raise ValueError(f"Lags must lie between 0 and {layout.lags[-1]}")
    return match_digests(
        materialize_digests(compute_window_digests(df, layout)), sorted(set(lags))
    )


def select_first_matches(matches_df: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Return the non-zero match with the smallest lag for each id, limited to lags below ``cutoff`` if given."""
    eligible_df = matches_df.where(
        "value != 0" if cutoff is None else f"value != 0 AND lag < {cutoff}"
    )
    return eligible_df.groupBy("id").agg(
        F.min("lag").alias("lag"),
        *[min_by(column, "lag").alias(column) for column in ("partner_id", "value")],
    )


def pivot_matches_by_lag(
    ids: DataFrame, matches_df: DataFrame, lags: Sequence[int], cutoff: int
) -> DataFrame:
    """Pivot matches to one row per id, with a ``leaked_target_LAG`` column for each lag.

    ``compiled_leak`` is the first non-null value among the lags below ``cutoff``. A value of 0 is reported as null,
    the same as no match.
    """
    cols_by_lag = {lag: f"leaked_target_{lag}" for lag in lags}
    pivot_exprs = [
        expr(f"max(IF(lag = {lag}, value, NULL)) AS {name}")
        for lag, name in cols_by_lag.items()
    ]
    pivoted_df = matches_df.where("value != 0").groupBy("id").agg(*pivot_exprs)
    eligible_cols = [name for lag, name in cols_by_lag.items() if lag < cutoff]
    return attach(ids, pivoted_df, ["id"]).withColumn(
        "compiled_leak", coalesce(*eligible_cols, lit(None).cast("double"))
    )


def compute_group_agreement(
    df: DataFrame, pairs_df: DataFrame, groups: Mapping[int, Sequence[str | None]]
) -> DataFrame:
    """Count how many of the matched pairs in ``pairs_df`` also match in each of the numbered ``groups``.

    Returns one row per ``group_no`` and ``lag`` with ``n_pairs``; ``n_informative``, the pairs with a non-zero value
    in that group's overlap; and ``n_agree``, the informative pairs whose head and tail are equal element-wise.
    A step whose column is None is unknown and is excluded from the comparison.
    """
    window_length = len(next(iter(groups.values())))
    windows_sql = f"array({', '.join(double_array(column or '_gap' for column in group) for group in groups.values())})"
    series_df = df.withColumn("_gap", lit(float("nan"))).selectExpr(
        "id",
        f"""transform({windows_sql}, cells -> IF(array_max(cells) != 0 OR array_min(cells) != 0,
            transform(cells, cell -> coalesce(cell, 0)), NULL)) AS series""",
    )
    # A row belongs to at most two pairs per lag, so neither the join nor the aggregation has a hot key.
    pair_members_df = pairs_df.selectExpr(
        "id AS pair", "lag", "posexplode(array(id, partner_id)) AS (side, id)"
    )
    paired_series_df = (
        attach(pair_members_df, series_df, ["id"], "inner")
        .groupBy("pair", "lag")
        .agg(
            expr("any_value(IF(side = 0, series, NULL), true) AS earlier"),
            expr("any_value(IF(side = 1, series, NULL), true) AS later"),
        )
    )
    overlap_length_sql = f"{window_length - HORIZON} - lag"
    zeros_sql = f"array_repeat(0D, {overlap_length_sql})"
    comparison_df = paired_series_df.selectExpr(
        "lag", "posexplode(arrays_zip(earlier, later)) AS (group_index, both)"
    ).selectExpr(
        "group_index",
        "lag",
        f"coalesce(slice(both.earlier, 1, {overlap_length_sql}), {zeros_sql}) AS head",
        f"coalesce(slice(both.later, lag + {HORIZON + 1}, {overlap_length_sql}), {zeros_sql}) AS tail",
    )
    if any(None in group for group in groups.values()):
        mask_template = "zip_with(head, tail, (h, t) -> IF(isnan(h + t), 0D, {}))"
        comparison_df = comparison_df.withColumns(
            {
                "head": expr(mask_template.format("h")),
                "tail": expr(mask_template.format("t")),
            }
        )
    comparison_df = comparison_df.selectExpr(
        "group_index", "lag", "head = tail AS equal", f"head = {zeros_sql} AS blank"
    )
    spine_df = counter(df.sparkSession, len(groups), "group_index").selectExpr(
        "*", f"explode(sequence(0, {window_length - HORIZON - 1})) AS lag"
    )
    counts_df = (
        union_all([comparison_df, spine_df])
        .groupBy("group_index", "lag")
        .agg(
            expr("count(equal) AS n_pairs"),
            expr("count_if(NOT (equal AND blank)) AS n_informative"),
            expr("count_if(equal AND NOT blank) AS n_agree"),
        )
    )
    group_no_sql = f"array({', '.join(f'{group_no}L' for group_no in groups)})[group_index] AS group_no"
    return counts_df.selectExpr(
        group_no_sql, "lag", "n_pairs", "n_informative", "n_agree"
    )


def _dense_steps_sql(groups: Sequence[Sequence[str]]) -> str:
    """Build SQL for each time step's values across groups, with nulls as 0. Avoids lambdas, which have no codegen."""
    step_exprs = (
        ", ".join(f"coalesce(double({column}), 0D)" for column in quote_all(step_cols))
        for step_cols in zip(*groups)
    )
    return f"array({', '.join(f'array({values_sql})' for values_sql in step_exprs)})"


def _sparse_steps_sql(groups: Sequence[Sequence[str]]) -> str:
    """Build SQL for each time step's non-zero values with their group index. This encoding contains no nulls."""
    steps_sql = ", ".join(
        f"array({', '.join(quote_all(step_cols))})" for step_cols in zip(*groups)
    )
    nonzero_indices_sql = f"filter(sequence(0, {len(groups) - 1}), g -> cells[g] != 0)"
    return f"transform(array({steps_sql}), cells -> transform({nonzero_indices_sql}, g -> struct(g, double(cells[g]))))"
