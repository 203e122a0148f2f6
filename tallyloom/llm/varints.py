"""Variable-length integer (varint) encoding of count sequences as binary values, at seven payload bits per byte.

The least significant bits come first, and every byte after a count's first has its high bit set. Encoded sequences
can be concatenated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import (
    to_binary_array,
    expand_run_lengths,
    sizes_to_offsets,
    to_bytes_and_offsets,
)

DIGIT_BITS, FURTHER = 7, 0x80
# The smallest counts that need two, three, ... bytes.
THRESHOLDS = 1 << np.arange(DIGIT_BITS, 63, DIGIT_BITS)


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice ``counts[offsets[i]:offsets[i + 1]]`` of non-negative 64-bit integers as one binary value."""
    multibyte_idx = np.flatnonzero(counts >= FURTHER)
    n_continuations = np.searchsorted(THRESHOLDS, counts[multibyte_idx], "right")
    value_idx, byte_idx = expand_run_lengths(n_continuations)
    continuation_bytes = (
        counts[multibyte_idx[value_idx]] >> DIGIT_BITS * (byte_idx + 1)
    ).astype(np.uint8) | FURTHER
    data = np.insert(
        counts.astype(np.uint8) & FURTHER - 1,
        multibyte_idx[value_idx] + 1,
        continuation_bytes,
    )
    return to_binary_array(
        data,
        offsets
        + sizes_to_offsets(n_continuations)[np.searchsorted(multibyte_idx, offsets)],
    )


def decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode all binary values into one flat array of counts."""
    data, _ = to_bytes_and_offsets(encoded.combine_chunks())
    counts = data[data < FURTHER].astype(np.int64)
    continuation_pos = np.flatnonzero(data >= FURTHER)
    continuation_idx = np.arange(len(continuation_pos))
    value_idx = continuation_pos - continuation_idx - 1
    byte_idx = continuation_idx - np.searchsorted(value_idx, value_idx)
    np.add.at(
        counts,
        value_idx,
        (data[continuation_pos] - FURTHER).astype(np.int64)
        << DIGIT_BITS * (byte_idx + 1),
    )
    return counts
