"""Tests that array packing and dictionary encoding round-trip bit for bit."""

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.operators.packing import (
    dictionary_encode,
    dictionary_decode,
    packed,
    unpack_array,
)


@pytest.mark.parametrize(
    "values",
    [
        np.array([], np.int64),
        np.array([-(2**63), -1, 0, 2**63 - 1]),
        np.array([-0.0, 1 / 3, 5e-324, 1e308, np.inf, np.nan]),
        np.arange(20, dtype=np.int8)[::3],
    ],
)
def test_packing_round_trip(values):
    assert (
        unpack_array(pa.scalar(packed(values)), values.dtype).tobytes()
        == values.tobytes()
    )


@pytest.mark.parametrize(
    "values",
    [
        np.array([], np.int64),
        np.array([-(2**63), -1, 0, 2**63 - 1] * 3),
        np.array([0.0, -0.0, 1 / 3, 5e-324, 1e308, np.inf, np.nan] * 3),
        np.arange(200_000.0)[::3],
    ],
)
def test_dictionary_encoding_round_trip(values):
    assert (
        dictionary_decode(pa.scalar(dictionary_encode(values)), values.dtype).tobytes()
        == values.tobytes()
    )
