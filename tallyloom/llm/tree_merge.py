"""Tree aggregation of per-partition summaries, so that neither the driver nor any one task has to merge them all."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.runtime import releasing_shuffles

FAN_IN = 16


def tree_aggregate(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Reduce ``df`` to one flat, bounded-size array by merging each batch's ``summarize`` output into ``zero_value``.

    Each partition emits a single array, and these are merged about ``FAN_IN`` at a time until one remains.
    """

    def reduce_partitions(
        get_partials: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
        input_df: DataFrame,
    ) -> DataFrame:
        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = reduce(
                merge,
                (partial for batch in batches for partial in get_partials(batch)),
                zero_value,
            )
            yield pa.record_batch(
                {"summary": pa.array([merged.tobytes()], pa.binary())}
            )

        return input_df.mapInArrow(reduce_batches, "summary binary")

    def deserialize_summaries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(summary.as_py(), zero_value.dtype)
            for summary in batch["summary"]
        )

    partials_df, n_partitions = (
        reduce_partitions(summarize, df),
        df.rdd.getNumPartitions(),
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials_df = reduce_partitions(
            deserialize_summaries, partials_df.repartition(n_partitions)
        )
    with releasing_shuffles(df.sparkSession):
        return reduce(
            merge,
            (
                np.frombuffer(row.summary, zero_value.dtype)
                for row in partials_df.collect()
            ),
            zero_value,
        )
