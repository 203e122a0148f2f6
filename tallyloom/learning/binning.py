"""Bin training rows once and store them in compact blocks that are reused across model fits.

Each column is encoded as slot indices. Slot 0 represents a missing value, or a row with no flag set. The remaining
slots represent a numeric column's bins in ascending order, or the flags in a feature bundle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.learning.features import (
    MAX_FEATURE_VALUE,
    FeatureLayout,
    to_feature_matrix,
    fmix64,
)
from tallyloom.runtime import materialize

SKETCH_VALUES_PER_BIN = 8
BLOCK_ROWS = 1 << 16
# Small blocks are coalesced up to this many stored entries.
BLOCK_CELLS = 1 << 23
# Relative tolerance: smaller differences between values are treated as floating-point rounding error.
NOISE = 1e-12
# Place thresholds just below the midpoint of two values, so they do not coincide with round numbers in between.
NEARLY_HALF = 0.4999

# Two bottom-k samples as (values, hashes) pairs: the first over distinct values, the second over rows.
Sketch = list[tuple[np.ndarray, np.ndarray]]


class Bins(NamedTuple):
    """The upper bin ``thresholds`` of each numeric column, and the slot count of every column."""

    shape: FeatureLayout
    thresholds: Sequence[np.ndarray]
    n_slots: np.ndarray


class BinnedBlock(NamedTuple):
    """Binned rows in a sparse columnar format that omits each column's most frequent slot (``commonest``).

    The remaining entries of column c are stored in ``rows`` and ``slots`` at ``offsets[c]:offsets[c + 1]``, sorted
    by slot.
    """

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    commonest: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    slots: np.ndarray

    def column(self, col_idx: int) -> np.ndarray:
        """Return one column as a dense array with one slot per row."""
        span = slice(self.offsets[col_idx], self.offsets[col_idx + 1])
        slots = np.full(len(self.keys), self.commonest[col_idx], self.slots.dtype)
        slots[self.rows[span]] = self.slots[span]
        return slots

    def only(self, columns: np.ndarray) -> BinnedBlock:
        """Keep only the entries of ``columns``, which must be in ascending order. Column indices are preserved."""
        if len(columns) == len(self.commonest):
            return self
        spans = [
            slice(self.offsets[column], self.offsets[column + 1]) for column in columns
        ]
        rows, slots = (
            np.concatenate([array[span] for span in spans])
            for array in (self.rows, self.slots)
        )
        sizes = np.zeros_like(self.offsets)
        sizes[columns + 1] = np.diff(self.offsets)[columns]
        return self._replace(offsets=sizes.cumsum(), rows=rows, slots=slots)

    def where(self, kept: np.ndarray) -> BinnedBlock:
        """Filter the block's rows by the boolean mask ``kept``."""
        indices = np.flatnonzero(kept.take(self.rows))
        row_map = (kept.cumsum() - 1).astype(self.rows.dtype)
        csc_arrays = (
            indices.searchsorted(self.offsets),
            row_map.take(self.rows.take(indices)),
            self.slots.take(indices),
        )
        return BinnedBlock(
            self.keys[kept],
            self.labels[kept],
            self.folds[kept],
            self.commonest,
            *csc_arrays,
        )


def find_bins(rows: DataFrame, layout: FeatureLayout, max_bins: int) -> Bins:
    """Compute bins for each numeric feature: one per distinct value, or ``max_bins`` quantile bins if there are more.

    Each column is sampled with two bottom-k sketches, one ranked by value hash and one by row ``key``. Merging
    sketches is order-independent, so the bins depend only on the data and not on its partitioning.
    """
    sketch_size = SKETCH_VALUES_PER_BIN * max_bins

    def merge_sketches(left: Sketch, right: Sketch) -> Sketch:
        return [
            _merge_bottom_k(*sample_a, *sample_b, sketch_size)
            for sample_a, sample_b in zip(left, right)
        ]

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = [[(np.zeros(0), np.zeros(0, np.uint64))] * 2] * layout.n_numbers
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            for col_idx, values in enumerate(
                to_feature_matrix(batch["features"], layout)[: layout.n_numbers]
            ):
                sketches[col_idx] = merge_sketches(
                    sketches[col_idx], _sketch_candidates(values, keys)
                )
        for col_idx, sketch in enumerate(sketches):
            yield pa.record_batch(
                {"column": [col_idx], "sketch": [pickle.dumps(sketch)]}
            )

    def compute_cuts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sketches = (
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["sketch"]
        )
        (distinct, _), (sample, _) = reduce(merge_sketches, partial_sketches)
        yield pa.record_batch(
            {
                "column": [key[0].as_py()],
                "cuts": [_compute_thresholds(distinct, sample, max_bins)],
            }
        )

    grouped = (
        rows.select("key", "features")
        .mapInArrow(sketch_partition, "column bigint, sketch binary")
        .groupBy("column")
    )
    cuts_df = grouped.applyInArrow(compute_cuts, "column bigint, cuts array<double>")
    thresholds = [np.array(row.cuts) for row in sorted(cuts_df.collect())]
    return Bins(
        layout,
        thresholds,
        1 + np.array([*map(len, thresholds), *layout.bundles], np.int64),
    )


def build_binned_blocks(rows: DataFrame, bins: Bins) -> DataFrame:
    """Materialize rows of ``key``, ``label``, ``fold`` and ``features`` as binned blocks for ``deserialize_block``."""

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = _bin_rows(batch[start : start + BLOCK_ROWS], bins)
                yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})

    return materialize(rows.mapInArrow(bin_partition, "block binary"))


def deserialize_block(payload: bytes) -> BinnedBlock:
    """Deserialize one block produced by ``build_binned_blocks``."""
    return BinnedBlock(*pickle.loads(payload))


def join_blocks(max_rows: int, blocks: Iterable[BinnedBlock]) -> Iterator[BinnedBlock]:
    """Coalesce small blocks, since each block requires one histogram per tree node regardless of its size."""
    buffer, n_rows, n_entries = [], 0, 0
    for block in blocks:
        if buffer and (
            n_rows + len(block.keys) > max_rows
            or n_entries + len(block.rows) > BLOCK_CELLS
        ):
            yield _concat_blocks(buffer)
            buffer, n_rows, n_entries = [], 0, 0
        buffer.append(block)
        n_rows = n_rows + len(block.keys)
        n_entries = n_entries + len(block.rows)
    if buffer:
        yield _concat_blocks(buffer)


def _concat_blocks(blocks: Sequence[BinnedBlock]) -> BinnedBlock:
    if len(blocks) == 1:
        return blocks[0]
    columns = (
        np.concatenate([block.column(i) for block in blocks])
        for i in range(len(blocks[0].commonest))
    )
    return _build_block(
        *map(np.concatenate, zip(*((b.keys, b.labels, b.folds) for b in blocks))),
        columns,
    )


def _sketch_candidates(column_values: np.ndarray, keys: np.ndarray) -> Sketch:
    """Pair non-NaN values with hashes. The distinct-value sample skips consecutive duplicates, such as zero runs."""
    is_present = ~np.isnan(column_values)
    values = column_values[is_present]
    bits = values.view(np.uint64)
    deduped_bits = np.append(bits[:1], bits[1:][bits[1:] != bits[:-1]])
    return [
        (deduped_bits.view(np.float64), fmix64(deduped_bits)),
        (values, keys[is_present]),
    ]


def _merge_bottom_k(
    values: np.ndarray,
    hashes: np.ndarray,
    new_values: np.ndarray,
    new_hashes: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    candidates = new_hashes < hashes[-1] if len(hashes) == size else slice(None)
    hashes, indices = np.unique(
        np.append(hashes, new_hashes[candidates]), return_index=True
    )
    return np.append(values, new_values[candidates])[indices[:size]], hashes[:size]


def _compute_thresholds(
    distinct: np.ndarray, sample: np.ndarray, max_bins: int
) -> np.ndarray:
    """Compute cuts at the quantiles of ``sample``. Duplicate cuts from frequent values are reassigned to other gaps."""
    values = np.union1d(distinct, sample)
    lows, highs = values[:-1], values[1:]
    tolerance = NOISE * np.maximum(np.abs(highs), min(1, np.abs(values).max(initial=0)))
    gaps = np.flatnonzero(lows < highs - tolerance)
    if len(gaps) >= max_bins:
        quantiles = np.sort(sample)[np.arange(1, max_bins) * len(sample) // max_bins]
        quantile_gaps = np.unique(
            gaps.take(np.searchsorted(lows[gaps], quantiles), mode="clip")
        )
        unused_gaps = np.setdiff1d(gaps, quantile_gaps)
        n_remaining = max_bins - 1 - len(quantile_gaps)
        gaps = np.union1d(
            quantile_gaps,
            unused_gaps[
                np.arange(n_remaining) * len(unused_gaps) // max(n_remaining, 1)
            ],
        )
    return np.append(
        lows[gaps] * (1 - NEARLY_HALF) + highs[gaps] * NEARLY_HALF, MAX_FEATURE_VALUE
    )


def _bin_rows(batch: pa.RecordBatch, bins: Bins) -> BinnedBlock:
    slot_dtype = np.min_scalar_type(bins.n_slots.max() - 1)

    def iter_binned_columns() -> Iterator[np.ndarray]:
        for col_idx, values in enumerate(
            to_feature_matrix(batch["features"], bins.shape)
        ):
            codes = (
                np.searchsorted(bins.thresholds[col_idx], values)
                if col_idx < bins.shape.n_numbers
                else values
            )
            yield np.where(np.isnan(values), 0, codes + 1).astype(slot_dtype)

    keys, labels, folds = (batch[name].to_numpy() for name in ("key", "label", "fold"))
    return _build_block(keys.view(np.uint64), labels, folds, iter_binned_columns())


def _build_block(
    keys: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    columns: Iterable[np.ndarray],
) -> BinnedBlock:
    modes, rows, slots = [], [], []
    for column in columns:
        # Fast path: in a sparse column the first row's slot is usually the majority, so bincount can be skipped.
        first_is_majority = 2 * np.count_nonzero(column == column[0]) > len(column)
        modes.append(
            int(column[0] if first_is_majority else np.bincount(column).argmax())
        )
        non_mode_rows = np.flatnonzero(column != modes[-1])
        rows.append(
            non_mode_rows.take(
                column.take(non_mode_rows).argsort(kind="stable")
            ).astype(np.uint16)
        )
        slots.append(column.take(rows[-1]))
    csc_arrays = (
        np.cumsum([0, *map(len, rows)]),
        np.concatenate(rows),
        np.concatenate(slots),
    )
    return BinnedBlock(keys, labels, folds, np.array(modes), *csc_arrays)
