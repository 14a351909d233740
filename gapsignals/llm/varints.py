"""Varint encoding for lists of small integers, to reduce per-token storage and shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gapsignals.llm.batches import RaggedArray, lengths_to_offsets


def encode_varints(numbers: RaggedArray) -> pa.Array:
    """Encode each row's non-negative integers as base-128 varints. Most counts fit in one byte."""
    values = numbers.values
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    byte_lengths = sum(
        (values >> 7 * byte_index > 0 for byte_index in range(1, max_bytes)),
        np.ones_like(values),
    )
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    for byte_index in range(max_bytes):
        has_byte = byte_lengths > byte_index
        data[offsets[:-1][has_byte] + byte_index] = (
            values[has_byte] >> 7 * byte_index & 127
        )
    data[offsets[:-1]] |= 128
    return RaggedArray(data, offsets[numbers.offsets]).to_binaries()


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all rows into one flat array. A set high bit marks the first byte of each varint."""
    data = RaggedArray.of_bytes(encoded).values
    offsets = np.flatnonzero(data >= 128)
    byte_lengths = np.diff(offsets, append=len(data))
    values = (data[offsets] & 127).astype(np.int64)
    for byte_index in range(1, byte_lengths.max(initial=0)):
        value_indices = np.flatnonzero(byte_lengths > byte_index)
        values[value_indices] |= (
            data[offsets[value_indices] + byte_index].astype(np.int64) << 7 * byte_index
        )
    return values
