"""Tests for lossless varint encoding and decoding of counts."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyloom.llm.batches import sizes_to_offsets
from tallyloom.llm.varints import decode_varints, encode_varints

RUNS_STRATEGY = st.lists(
    st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=8),
    min_size=1,
    max_size=6,
)


def encode_runs(runs):
    return encode_varints(
        np.array(sum(runs, []), np.int64), sizes_to_offsets(list(map(len, runs)))
    )


@settings(deadline=None, database=None)
@given(RUNS_STRATEGY)
@example([[], [0, 127, 128, 2**14 - 1, 2**14, 2**63 - 1], []])
def test_runs_round_trip_individually_and_concatenated_in_reverse(runs):
    encoded = pa.chunked_array([encode_runs(runs)])
    assert [
        decode_varints(encoded[row : row + 1]).tolist() for row in range(len(runs))
    ] == runs
    assert decode_varints(encoded[::-1]).tolist() == sum(runs[::-1], [])


def test_varint_uses_one_byte_per_seven_bits():
    assert list(
        map(len, encode_runs([[0], [127], [128], [2**14], [2**63 - 1]]).to_pylist())
    ) == [1, 1, 2, 3, 9]
