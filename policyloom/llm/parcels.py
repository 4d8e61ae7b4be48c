"""Pack columns of small integers into compact payloads to reduce shuffle size.

A Spark row costs about twenty bytes, several times the size of the corpus word it represents. A payload
stores a run of values from each column in a single row, encoded as varints with seven data bits per byte.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from policyloom.llm.words import (
    buffers_to_array,
    lengths_to_offsets,
    strings_to_buffers,
)

PAYLOAD_TYPE = "array<binary>"

_VARINT_SIZE_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack(columns: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Encode 64-bit integer columns as payloads. Each column is a pair of values and the offsets to split them at."""
    fields = pa.concat_arrays(
        [_encode_varints(values, offsets) for values, offsets in columns]
    )
    payload_order = np.arange(len(fields)).reshape(len(columns), -1).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(fields) + 1, len(columns)), fields.take(payload_order)
    )


def unpack(payloads: pa.Array) -> list[np.ndarray]:
    """Decode one or more payloads into one concatenated array per column."""
    fields = payloads.flatten()
    num_columns = len(fields) // len(payloads)
    return [
        _decode_varints(
            strings_to_buffers(
                fields.take(np.arange(column, len(fields), num_columns))
            )[0]
        )
        for column in range(num_columns)
    ]


def payload_sizes(payloads: pa.Array) -> np.ndarray:
    return (
        np.diff(strings_to_buffers(payloads.flatten())[1])
        .reshape(len(payloads), -1)
        .sum(axis=1)
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    values = values.astype(np.int64, copy=False).view(np.uint64)
    byte_offsets = lengths_to_offsets(
        _VARINT_SIZE_LIMITS.searchsorted(values, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return buffers_to_array(data, byte_offsets[offsets], pa.binary())


def _decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode each varint backwards from its last byte, the only one without the continuation bit set."""
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    value_indices = np.arange(len(positions))
    while len(positions):
        remaining = np.flatnonzero(data[positions - 1] >= 128)
        positions = positions[remaining] - 1
        value_indices = value_indices[remaining]
        values[value_indices] = values[value_indices] << 7 | data[positions] & 127
    return values
