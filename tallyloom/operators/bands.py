"""Read a very wide table in a few disjoint column batches.

With Parquet, this reads no more bytes than a single scan. However, the narrower record batches fit in the CPU
cache, which nearly halves the time per cell, and several cores can process the same row group.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyloom.functions.names import quote_all
from tallyloom.operators.reshape import union_all
from tallyloom.sources import files
from tallyloom.sources.packed import packed_columns

BAND_COLUMNS = 250
MAX_BANDS = 4
ROW_GROUP_BYTES = 128 * 1024 * 1024


def split_column_batches(n_items: int, columns_per_item: int = 1) -> list[slice]:
    """Split a list of columns, or of multi-column items, into slices of roughly equal size."""
    n_batches = max(
        1, min(math.ceil(n_items * columns_per_item / BAND_COLUMNS), MAX_BANDS, n_items)
    )
    return [
        slice(n_items * i // n_batches, n_items * (i + 1) // n_batches)
        for i in range(n_batches)
    ]


def is_parquet_scan(df: DataFrame) -> bool:
    """Check whether ``df`` reads only unpacked Parquet. With packed or other files, each batch would read full rows."""
    paths = [] if df.isStreaming else df.inputFiles()
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return False
    return not packed_columns(
        df.sparkSession.read.parquet(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(paths[0]))
        )
    )


def build_arrays_by_column_batch(
    df: DataFrame,
    keys: Sequence[str],
    slices: Sequence[slice],
    build_arrays: Callable[[slice], DataFrame],
) -> DataFrame:
    """Apply ``build_arrays`` across all slices, returning ``keys`` (unique per row) and the array columns.

    This takes one pass with no shuffle, unless the input is a Parquet table with too few input splits to use all
    cores. In that case the column batches are read in parallel and each row's arrays are concatenated in order.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if not is_parquet_scan(df) or _count_scan_splits(df, n_cores) >= n_cores:
        return build_arrays(slice(None))
    batches_df = union_all(
        build_arrays(batch).withColumn("_band", lit(i))
        for i, batch in enumerate(slices)
    )
    array_cols = quote_all(
        column for column in batches_df.columns if column not in (*keys, "_band")
    )
    sorted_batches = expr(
        f"sort_array(collect_list(struct(_band, {', '.join(array_cols)}))) AS _parts"
    )
    grouped_df = (
        batches_df.repartition(n_cores, *quote_all(keys))
        .groupBy(*quote_all(keys))
        .agg(sorted_batches)
    )
    return grouped_df.selectExpr(
        *quote_all(keys),
        *[f"flatten(_parts.{column}) AS {column}" for column in array_cols],
    )


def _count_scan_splits(df: DataFrame, max_files: int) -> int:
    """Estimate the scan's input splits from its first ``max_files`` files. Each row group is read by one task."""
    file_sizes = (
        files.size(df.sparkSession, unquote(path))
        for path in df.inputFiles()[:max_files]
    )
    return sum(math.ceil(size / ROW_GROUP_BYTES) for size in file_sizes)
