"""Apply user-defined Python functions to rows or groups.

Spark sorts the rows by key, spilling if needed, and streams them to Python in Arrow batches. A batch may hold many small
groups and a large group spans many batches, so a group is never fully loaded into memory unless the user's code does so.

Rows with a null key are excluded from all groups. Keys must have atomic types, not arrays, maps or structs.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyloom.functions.names import double_array, quote, quote_all
from tallyloom.functions.statistics import FeatureSpec
from tallyloom.operators.aggregates import compute_group_statistics, drop_null_keys
from tallyloom.operators.joins import attach

GROUPS_PER_BATCH = 1000
# Wide rows are converted and copied in chunks of about this many values, regardless of the batch size.
CELLS_PER_SLICE = 1 << 17

# Takes a float array with NaN for null; returns a number, or None or NaN for null.
Reducer = Callable[[np.ndarray], float | None]
# Takes the distinct values in ascending order, with NaN for null first, and their counts.
WeightedReducer = Callable[[np.ndarray, np.ndarray], float | None]
# Takes a group's rows as an iterator of one or more chunks, which it does not have to exhaust.
GroupFunction = Callable[[Iterator[pd.DataFrame]], Mapping[str, Any]]


class Aggregator(NamedTuple):
    """A user-defined aggregate in three steps, which allows map-side partial aggregation.

    ``partial`` converts a chunk of a group's values, with NaN for null, into any picklable state. ``merge`` combines
    two states and must be order-independent. ``finish`` converts the final state into a number, or None or NaN for null.
    """

    partial: Callable[[np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float | None]

    @classmethod
    def of_all_values(cls, func: Reducer) -> Aggregator:
        """Wrap a function that needs all values at once. The state holds them all, so each group must fit in one task."""
        return cls(
            lambda values: [values],
            list.__iadd__,
            lambda chunks: func(np.concatenate(chunks)),
        )


def apply_to_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    funcs: Mapping[str, Reducer],
) -> DataFrame:
    """Return ``keep_cols`` plus one column per named function, each applied to its own copy of the row's ``columns``."""

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = {name: [] for name in funcs}
        chunk_size = CELLS_PER_SLICE // max(len(columns), 1) + 1
        for start in range(0, len(batch), chunk_size):
            chunk = batch["_values"][start : start + chunk_size]
            matrix = (
                chunk.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(chunk), len(columns))
            )
            for name, func in funcs.items():
                results[name] += map(func, matrix.copy())
        # Copy the passthrough columns: they share a buffer with the input values and would keep it in memory.
        passthrough_batch = batch.drop_columns("_values").take(np.arange(len(batch)))
        result_arrays = [
            pa.array(values, pa.float64(), from_pandas=True)
            for values in results.values()
        ]
        return pa.record_batch(
            [*passthrough_batch.columns, *result_arrays],
            [*passthrough_batch.schema.names, *results],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(process_batch, batches)

    values_df = df.selectExpr(
        *quote_all(keep_cols), f"{double_array(columns)} AS _values"
    )
    return values_df.mapInArrow(
        process_partition,
        StructType([*values_df.drop("_values").schema, *_double_schema(funcs)]),
    )


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    aggregators: Mapping[str, Aggregator],
    features: Sequence[FeatureSpec] = (),
) -> DataFrame:
    """Return one row per group with the built-in ``features`` and each aggregator's result over ``column``.

    Each input partition shuffles a single partial state per group, regardless of the group's row count.
    """

    def merge_states(states: Iterable[list]) -> list:
        return reduce(
            lambda acc, x: [
                aggregator.merge(*pair)
                for aggregator, *pair in zip(aggregators.values(), acc, x)
            ],
            states,
        )

    def aggregate_partial(chunks: Iterator[np.ndarray]) -> dict[str, bytes]:
        states = (
            [aggregator.partial(values.copy()) for aggregator in aggregators.values()]
            for values in chunks
        )
        return {"_states": pickle.dumps(merge_states(states))}

    def aggregate_final(chunks: Iterator[np.ndarray]) -> dict[str, float | None]:
        states = merge_states(map(pickle.loads, chain.from_iterable(chunks)))
        return {
            name: aggregator.finish(state)
            for (name, aggregator), state in zip(aggregators.items(), states)
        }

    def get_last_column(batch: pa.RecordBatch) -> np.ndarray:
        return batch.columns[-1].to_numpy(zero_copy_only=False)

    values_df = _select_keys_and_values(df, keys, column)
    states_df = _reduce_partition_groups(
        values_df,
        keys,
        [],
        get_last_column,
        aggregate_partial,
        StructType().add("_states", "binary"),
    )
    results_df = _reduce_partition_groups(
        states_df.repartition(*quote_all(keys)),
        keys,
        [],
        get_last_column,
        aggregate_final,
        _double_schema(aggregators),
    )
    return _join_group_statistics(results_df, df, keys, features)


def aggregate_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    funcs: Mapping[str, WeightedReducer],
    features: Sequence[FeatureSpec] = (),
) -> DataFrame:
    """Aggregate like ``aggregate_groups``, using the value counts of a low-cardinality column such as days or codes.

    Spark counts the values before the shuffle, and a task holds only one group's distinct values at a time.
    """

    def to_value_counts(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("_values", "_counts")
            ]
        )

    def aggregate_final(chunks: Iterator[np.ndarray]) -> dict[str, float | None]:
        values, counts = np.concatenate(list(chunks)).T
        return {
            name: func(values.copy(), counts.astype(np.int64))
            for name, func in funcs.items()
        }

    counts_df = (
        _select_keys_and_values(df, keys, column)
        .groupBy(*quote_all(keys), "_values")
        .agg(count("*").alias("_counts"))
    )
    results_df = _reduce_partition_groups(
        counts_df.repartition(*quote_all(keys)),
        keys,
        ["_values"],
        to_value_counts,
        aggregate_final,
        _double_schema(funcs),
    )
    return _join_group_statistics(results_df, df, keys, features)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group and return one row per group with its keys and the fields of ``schema``.

    Rows are streamed in ``order_by`` order (ascending, nulls first), so a group of any size needs memory for only one
    batch. Each group still runs in a single task; prefer ``aggregate_groups`` when partial aggregation is possible.
    """
    partitioned_df = drop_null_keys(df, keys).repartition(*quote_all(keys))
    return _reduce_partition_groups(
        partitioned_df,
        keys,
        order_by,
        lambda batch: batch.to_pandas().iloc,
        func,
        StructType.fromDDL(schema),
    )


def _reduce_partition_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    convert_batch: Callable[[pa.RecordBatch], Any],
    reduce_group: Callable[[Iterator[Any]], Mapping[str, Any]],
    result_schema: StructType,
) -> DataFrame:
    """Reduce each group within each partition to one row with its keys and the fields of ``result_schema``.

    Each batch is converted once, then sliced into the per-group chunks that are passed to ``reduce_group``.
    """
    column_names = df.columns
    result_type = pa.struct(to_arrow_schema(result_schema))

    def iter_group_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch, Any]]:
        group_id, previous_key = 0, None
        for batch in filter(len, batches):
            key_batch = batch.select(list(keys))
            converted = convert_batch(batch)
            group_id += (
                previous_key is None or _keys_differ(previous_key, key_batch[:1])[0]
            )
            boundaries = [
                0,
                *(np.flatnonzero(_keys_differ(key_batch[:-1], key_batch[1:])) + 1),
                len(batch),
            ]
            for start, end in pairwise(boundaries):
                group_id += start > 0
                yield group_id, key_batch.take([start]), converted[start:end]
            previous_key = key_batch[-1:]

    def iter_group_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Mapping[str, Any]]]:
        for _, group_chunks in groupby(iter_group_chunks(batches), itemgetter(0)):
            _, key, first_chunk = next(group_chunks)
            yield key, reduce_group(
                chain([first_chunk], map(itemgetter(2), group_chunks))
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_results = iter_group_results(
            batch.rename_columns(column_names) for batch in batches
        )
        while output_rows := list(islice(group_results, GROUPS_PER_BATCH)):
            group_keys, results = zip(*output_rows)
            columns = [
                column.combine_chunks()
                for column in pa.Table.from_batches(group_keys).columns
            ]
            columns += pa.array(results, result_type, from_pandas=True).flatten()
            yield pa.record_batch(columns, [*keys, *result_schema.names])

    output_schema = StructType([*df.select(*quote_all(keys)).schema, *result_schema])
    # Use positional names, because Spark cannot pass a column with a dot in its name to Python.
    sorted_df = df.sortWithinPartitions(*quote_all([*keys, *order_by])).toDF(
        *[f"_{i}" for i in range(len(column_names))]
    )
    return sorted_df.mapInArrow(process_partition, output_schema)


def _keys_differ(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the rows where two key batches differ. As in Spark's grouping, NaN equals NaN."""

    def values_differ(left_col: pa.Array, right_col: pa.Array) -> pa.Array:
        return pc.and_(
            pc.not_equal(left_col, right_col),
            pc.or_(pc.equal(left_col, left_col), pc.equal(right_col, right_col)),
        )

    return reduce(pc.or_, map(values_differ, left.columns, right.columns)).to_numpy(
        zero_copy_only=False
    )


def _double_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, DoubleType()) for name in names])


def _select_keys_and_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    return drop_null_keys(df, keys).selectExpr(
        *quote_all(keys), f"double({quote(column)}) AS _values"
    )


def _join_group_statistics(
    results_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[FeatureSpec],
) -> DataFrame:
    return (
        attach(compute_group_statistics(df, keys, features), results_df, keys, "inner")
        if features
        else results_df
    )
