"""Compact binary serialization of numeric arrays, for tasks that buffer or shuffle them in bulk.

Values are split into byte planes: all first bytes, then all second bytes, and so on. Most planes
barely vary, so indices and stars compress to a fraction of their size. The encoding is lossless.
"""

import numpy as np
import pyarrow as pa

CODEC = "zstd"
# A packed array starts with a header that holds its element count.
HEADER_BYTES = 4


def packed(values: np.ndarray) -> bytes:
    """Serialize a one-dimensional array to compressed bytes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(HEADER_BYTES) + pa.compress(
        planes.tobytes(), CODEC, asbytes=True
    )


def _read_values(buffer: pa.Buffer, kind: type) -> np.ndarray:
    values = np.empty(int.from_bytes(buffer[:HEADER_BYTES].to_pybytes()), kind)
    planes = np.frombuffer(
        pa.decompress(buffer[HEADER_BYTES:], values.nbytes, CODEC), np.uint8
    )
    for byte_idx, plane in enumerate(planes.reshape(values.itemsize, len(values))):
        values.view(np.uint8)[byte_idx :: values.itemsize] = plane
    return values


def unpack_array(cell: pa.BinaryScalar, kind: type = np.int64) -> np.ndarray:
    """Deserialize the packed array in ``cell``. ``kind`` must be its original dtype."""
    return _read_values(cell.as_buffer(), kind)


def dictionary_encode(values: np.ndarray) -> bytes:
    """Encode repetitive 8-byte values as a dictionary of distinct bit patterns plus indices."""
    encoded = pa.array(values.view(np.int64)).dictionary_encode()
    dictionary = packed(encoded.dictionary.to_numpy())
    return (
        len(dictionary).to_bytes(HEADER_BYTES)
        + dictionary
        + packed(encoded.indices.to_numpy())
    )


def dictionary_decode(cell: pa.BinaryScalar, kind: type = np.int64) -> np.ndarray:
    """Decode the dictionary-encoded array in ``cell``. ``kind`` must be its original dtype."""
    buffer = cell.as_buffer()
    dictionary_end = HEADER_BYTES + int.from_bytes(buffer[:HEADER_BYTES].to_pybytes())
    return _read_values(buffer[HEADER_BYTES:dictionary_end], kind)[
        _read_values(buffer[dictionary_end:], np.int32)
    ]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs of equal, non-negative ``keys``."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return starts, np.diff(starts, append=len(keys))
