"""Detect and handle data skew: hot keys have too many rows for a single task and must stay distributed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallyloom.functions.names import quote_all

MAX_GROUP_ROWS_SETTING = "spark.tallyloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000
MAX_LISTED_KEYS = 10_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


class HotKeys(NamedTuple):
    """A filter ``condition`` matching the most frequent hot keys; ``complete`` is true if it covers all hot keys.

    A hash collision can make it match a regular key too, so code that handles hot keys must be correct for any key.
    """

    condition: Column
    complete: bool


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Identify the most frequent hot keys by hash in one scan of the key columns. Return None if no key is hot."""
    digest_sql = f"xxhash64({', '.join(quote_all(keys))})"
    key_counts_df = df.selectExpr(f"{digest_sql} AS digest").groupBy("digest").count()
    hot_key_rows = (
        key_counts_df.where(f"count > {get_max_group_rows(df.sparkSession)}")
        .orderBy(desc("count"))
        .take(MAX_LISTED_KEYS)
    )
    if not hot_key_rows:
        return None
    return HotKeys(
        expr(
            f"{digest_sql} IN ({', '.join(f'{row.digest}L' for row in hot_key_rows)})"
        ),
        len(hot_key_rows) < MAX_LISTED_KEYS,
    )


def apply_skew_aware(
    df: DataFrame,
    keys: Sequence[str],
    single_task_func: Callable[[DataFrame], DataFrame],
    distributed_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``single_task_func`` to groups that fit in one task and the equivalent ``distributed_func`` to hot groups.

    If there are too many hot keys to list, ``distributed_func`` is applied to all groups.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return single_task_func(df)
    if not hot_keys.complete:
        return distributed_func(df)
    return single_task_func(df.where(~hot_keys.condition)).unionByName(
        distributed_func(df.where(hot_keys.condition))
    )
