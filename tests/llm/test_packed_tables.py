"""Tests for the binary encoding of packed tables."""

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.packed_tables import (
    delta_encode,
    pack_columns,
    delta_decode,
    unpack_columns,
)


@pytest.mark.parametrize("lengths", [[0], [1], [2000], [0, 5, 0, 2000, 1, 0]])
def test_pack_unpack_round_trip(lengths):
    samples = [
        np.array([2**64 - 1, 0, 2**63], np.uint64),
        np.array([0, 255, 256, 2**53 + 1]),
        np.array([0], np.int32),
        np.array([False, True]),
        np.arange(700) / 7,
    ]
    columns = [
        (np.resize(sample, sum(lengths)), lengths_to_offsets(lengths))
        for sample in samples
    ]
    for original, (values, offsets) in zip(
        columns, unpack_columns(pa.array(pack_columns(*columns))), strict=True
    ):
        np.testing.assert_array_equal(values, original[0], strict=True)
        assert np.diff(offsets).tolist() == lengths


def test_unpack_concatenates_rows_of_small_and_large_values():
    rows = [
        pack_columns((np.array(row), lengths_to_offsets([2])))[0]
        for row in [[1, 2], [2**40, 3], [0, 0]]
    ]
    assert unpack_columns(pa.array(rows))[0][0].tolist() == [1, 2, 2**40, 3, 0, 0]


def test_delta_encoding_resets_for_each_row():
    keys = np.array([5, 2**64 - 1, 3, 3, 9], np.uint64)
    offsets = lengths_to_offsets([2, 0, 3, 0])
    assert delta_encode(keys, offsets)[0].tolist() == [5, 2**64 - 6, 3, 0, 6]
    assert delta_decode(*delta_encode(keys, offsets)).tolist() == keys.tolist()
