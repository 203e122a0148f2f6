"""Helpers for running vectorized code on a text column in size-bounded slices, with state cached per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.llm.expressions import text_of

S = TypeVar("S")
T = TypeVar("T")

# Intermediate arrays are roughly 20x the size of the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20


def map_texts(
    text_col: str,
    func: Callable[[pa.Array], pa.Array | list],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, one value per text. Nulls are treated as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                values = func(texts[row_slice])
                yield (
                    pa.array(values, arrow_type)
                    if isinstance(values, list)
                    else values.cast(arrow_type)
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter and projection on its result.
    return arrow_udf(process_batches, data_type).asNondeterministic()(text_of(text_col))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of texts totaling at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Yield consecutive slices of rows whose sizes sum to at most ``max_total``. An oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_total, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def broadcast_with_worker_cache(
    spark: SparkSession, source: S, build: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast plain data and return a getter that lazily computes ``build(source)`` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["source"])
        return state["built"]

    return get_or_build


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment given the segment sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. It must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose i-th value is ``data[offsets[i]:offsets[i + 1]]``, without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose i-th list is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
