"""Group-by aggregations that produce one row of features per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, percentile_approx
from pyspark.sql.types import IntegralType

from tallyloom.functions.names import alias_expressions, quote, quote_all
from tallyloom.functions.statistics import (
    ARRAY_INTERMEDIATE_EXPRS,
    QUARTILES,
    FeatureSpec,
)
from tallyloom.operators.joins import attach
from tallyloom.operators.ordering import with_running_total
from tallyloom.operators.reshape import unpivot_columns
from tallyloom.operators.skew import apply_skew_aware

# Column that holds the collected rows of a bounded-size group, as an array of structs.
GROUP_ROWS_COL = "members"


def drop_null_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, since they belong to no group."""
    return frame.where(" AND ".join(f"{key} IS NOT NULL" for key in quote_all(keys)))


def get_input_columns(features: Iterable[FeatureSpec]) -> list[str]:
    """Return the distinct input columns of the features."""
    return list(dict.fromkeys(feature.column for feature in features))


def build_agg_columns(features: Iterable[FeatureSpec]) -> list[Column]:
    """Build an aliased aggregate column for each mergeable feature, to pass to ``agg``."""
    return [
        expr(f"{feature.aggregate()} AS {quote(feature.name)}") for feature in features
    ]


def compute_group_statistics(
    frame: DataFrame, keys: Sequence[str], features: Sequence[FeatureSpec]
) -> DataFrame:
    """Compute exact features for groups of any size. Rows with a null key are dropped.

    Mergeable statistics need a single aggregation. Medians and interquartile ranges need sorted
    values: regular groups are sorted within a task, while hot keys use a distributed sort.
    """
    if any(feature.stat == "trend" for feature in features):
        raise ValueError(
            "A trend needs rows in time order; take it over the latest rows"
        )
    frame = drop_null_keys(frame, keys)
    if not any(feature.needs_quartiles for feature in features):
        return frame.groupBy(*quote_all(keys)).agg(*build_agg_columns(features))

    def collect_and_aggregate(df: DataFrame) -> DataFrame:
        return compute_collected_statistics(
            collect_group_rows(df, keys, get_input_columns(features)), keys, features
        )

    return apply_skew_aware(
        frame,
        keys,
        collect_and_aggregate,
        partial(spread_group_statistics, keys=keys, features=features),
    )


def collect_group_rows(
    frame: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each group's ``columns`` into ``GROUP_ROWS_COL``. Only use for groups known to fit in one task."""
    collected_rows = expr(
        f"collect_list(struct({', '.join(quote_all(columns))})) AS {GROUP_ROWS_COL}"
    )
    # Map-side aggregation does not shrink collect_list output, so shuffling the raw rows is cheaper.
    return (
        frame.repartition(*quote_all(keys))
        .groupBy(*quote_all(keys))
        .agg(collected_rows)
    )


def compute_collected_statistics(
    groups_df: DataFrame, keep_cols: Sequence[str], features: Sequence[FeatureSpec]
) -> DataFrame:
    """Return ``keep_cols`` and the features computed from ``GROUP_ROWS_COL``. Unused intermediates are pruned."""
    row_schema = groups_df.schema[GROUP_ROWS_COL].dataType.elementType
    array_aliases = {
        column: f"_x{i}" for i, column in enumerate(get_input_columns(features))
    }
    zero_literals = {
        x: "0L" if isinstance(row_schema[c].dataType, IntegralType) else "0D"
        for c, x in array_aliases.items()
    }
    groups_df = groups_df.selectExpr(
        *quote_all(keep_cols),
        *[f"{GROUP_ROWS_COL}.{quote(c)} AS {x}" for c, x in array_aliases.items()],
    )
    for templates in ARRAY_INTERMEDIATE_EXPRS:
        exprs = [
            template.format(x=x, zero=zero)
            for template in alias_expressions(templates)
            for x, zero in zero_literals.items()
        ]
        groups_df = groups_df.selectExpr("*", *exprs)
    return groups_df.selectExpr(
        *quote_all(keep_cols),
        *alias_expressions(
            {f.name: f.of_array(array_aliases[f.column]) for f in features}
        ),
    )


def spread_group_statistics(
    frame: DataFrame, keys: Sequence[str], features: Sequence[FeatureSpec]
) -> DataFrame:
    """Compute group statistics, including quartiles, without collecting a group's values in one task.

    Occurrences of each distinct value are counted first. A running total then gives each value its rank range,
    and each quartile is interpolated between the two values around its rank.
    """
    value_aliases = {
        c: f"_x{i}"
        for i, c in enumerate(
            get_input_columns(f for f in features if f.needs_quartiles)
        )
    }
    key_aliases = {f"_key{i}": key for i, key in enumerate(keys)}
    values_df = frame.selectExpr(*quote_all([*keys, *value_aliases])).toDF(
        *key_aliases, *value_aliases.values()
    )
    group_cols = [*key_aliases, "column_no"]
    cells_df = unpivot_columns(
        values_df, list(key_aliases), list(value_aliases.values())
    ).where("cell IS NOT NULL")
    pivot_exprs = [
        f"max(IF(column_no = {i}, q, NULL)) AS {x}_quartiles"
        for i, x in enumerate(value_aliases.values())
    ]
    quartiles_df = (
        with_running_total(
            cells_df.groupBy(*group_cols, "cell").count(), "count", ["cell"], group_cols
        )
        .groupBy(*group_cols, "total")
        .agg(
            expr(f"array({', '.join(map(_interpolated_quantile_sql, QUARTILES))}) AS q")
        )
        .groupBy(*key_aliases)
        .agg(*map(expr, pivot_exprs))
        .withColumnsRenamed(key_aliases)
    )
    no_null_flags = [
        expr(f"count({quote(c)}) = count(1) AS {x}_complete")
        for c, x in value_aliases.items()
    ]
    agg_df = frame.groupBy(*quote_all(keys)).agg(
        *no_null_flags, *build_agg_columns(f for f in features if not f.needs_quartiles)
    )
    feature_exprs = {
        f.name: (
            f.of_quartiles(value_aliases[f.column])
            if f.needs_quartiles
            else quote(f.name)
        )
        for f in features
    }
    return attach(agg_df, quartiles_df, keys).selectExpr(
        *quote_all(keys), *alias_expressions(feature_exprs)
    )


def approximate_quartiles(
    frame: DataFrame, keys: Sequence[str], column: str, accuracy: int = 1000
) -> DataFrame:
    """Compute each group's ``n_values``, ``q1``, ``q2``, ``q3`` and ``iqr`` in one pass, using a mergeable sketch.

    Each quartile is an actual value from the group, with a relative rank error of at most ``1 / accuracy``.
    """
    agg_df = frame.groupBy(*quote_all(keys)).agg(
        count(quote(column)).alias("n_values"),
        percentile_approx(quote(column), QUARTILES, accuracy).alias("_q"),
    )
    return agg_df.selectExpr(
        *quote_all(keys),
        "n_values",
        "_q[0] AS q1",
        "_q[1] AS q2",
        "_q[2] AS q3",
        "_q[2] - _q[0] AS iqr",
    )


def filter_unique_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once, treating nulls as equal. All rows with a duplicate key are dropped."""
    non_key_aggs = [
        expr(f"any_value({quote(c)}) AS {quote(c)}")
        for c in frame.columns
        if c not in keys
    ]
    agg_df = frame.groupBy(*quote_all(keys)).agg(
        count("*").alias("_rows"), *non_key_aggs
    )
    return agg_df.where("_rows = 1").selectExpr(*quote_all(frame.columns))


def _interpolated_quantile_sql(share: float) -> str:
    rank = f"({share}D * (total - 1))"
    lower, upper = (
        f"max(IF(before <= {round_fn}({rank}), cell, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
