"""Distributed row numbers and running totals over a global sort order.

A window function would send each group, or the whole table, through a single task. Instead, the rows are
range-partitioned, each partition is processed independently, and the totals of preceding partitions are added
as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tallyloom.functions.names import quote, quote_all
from tallyloom.operators.joins import LookupTable
from tallyloom.runtime import materialize

RANGE_ID_COL = "_slice"


def assign_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` (ascending, nulls first) and store the partition id in ``RANGE_ID_COL``.

    Ties are broken by input partition, so equal rows do not all land in one partition. The range boundaries
    are sampled and may change on recomputation: use the result only once, or materialize it.
    """
    tagged_df = df.withColumn(RANGE_ID_COL, spark_partition_id())
    return tagged_df.repartitionByRange(*quote_all(order_by), RANGE_ID_COL).withColumn(
        RANGE_ID_COL, spark_partition_id()
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``row_no``, ascending by ``order_by`` within each ``keys`` group, and the group size ``n_rows``.

    Without ``keys``, the output partitions are also in that order.
    """
    sort_cols = [*keys, *order_by]
    sorted_df = assign_range_ids(df, sort_cols).sortWithinPartitions(
        *quote_all(sort_cols)
    )
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_serial": monotonically_increasing_id(), "_group": _group(keys)}
        )
    )
    range_stats_df = partitioned_df.groupBy("_group", RANGE_ID_COL).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    return _join_range_offsets(partitioned_df, range_stats_df, keys).selectExpr(
        *quote_all(df.columns),
        "_offset + _serial - _first AS row_no",
        "_total AS n_rows",
    )


def with_running_total(
    df: DataFrame, weight_col: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the group's preceding rows, and the group's ``total``."""
    partitioned_df = materialize(
        assign_range_ids(df, [*keys, *order_by]).withColumn("_group", _group(keys))
    )
    range_stats_df = partitioned_df.groupBy("_group", RANGE_ID_COL).agg(
        F.sum(quote(weight_col)).alias("_size")
    )
    local_sums_df = partitioned_df.withColumn(
        "_local", preceding_sum(weight_col, ["_group", RANGE_ID_COL], order_by)
    )
    return _join_range_offsets(local_sums_df, range_stats_df, keys).selectExpr(
        *quote_all(df.columns), "_offset + _local AS before", "_total AS total"
    )


def preceding_sum(
    weight_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the window sum of ``weight_col`` over preceding rows. Each group must fit in a single task."""
    window = Window.partitionBy(*quote_all(keys)).orderBy(*quote_all(order_by))
    return coalesce(
        F.sum(quote(weight_col)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` with a one-based rank, ``place``. Only those rows are ranked."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def _group(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single null-safe grouping key."""
    return struct(*quote_all(keys)) if keys else lit(0)


def _join_range_offsets(
    partitioned_df: DataFrame, range_stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    offsets_df = range_stats_df.withColumns(
        {
            "_offset": preceding_sum("_size", ["_group"], [RANGE_ID_COL]),
            "_total": F.sum("_size").over(Window.partitionBy("_group")),
        }
    )
    # Without keys there is only one narrow row per shuffle partition, so skip the size check.
    lookup = (
        LookupTable.of(offsets_df) if keys else LookupTable(offsets_df, is_small=True)
    )
    return lookup.join(partitioned_df, ["_group", RANGE_ID_COL])
