"""Stream VByte codec (Lemire, Kurz and Rupp, 2018) for batches of 32-bit integer sequences.

Each value is encoded as one to four little-endian data bytes. Its byte length minus one is stored as
a two-bit code in a separate control stream, packed four per byte, least significant bits first. Each
sequence starts on a new control byte, so it can be decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from skyledger.llm.kernels.arrays import (
    binary_array,
    get_buffer_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup table from control byte to the byte lengths of its four values.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
# Lookup table from encoded length to a mask of which of a value's four bytes to write.
_BYTE_WRITE_MASKS = (np.arange(4) < np.arange(5)[:, None]).view(np.uint32).ravel()


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The control bytes and the data bytes of consecutive sequences with these counts."""
    values = values.astype("<u4", copy=False)
    codes = sum((values > mask).view(np.uint8) for mask in _MASKS[1:4])
    data = values.view(np.uint8).compress(_BYTE_WRITE_MASKS.take(codes + 1).view(bool))
    data_offsets = lengths_to_offsets(
        run_sums(codes.astype(np.int64), lengths_to_offsets(counts)) + counts
    )

    control_offsets, is_used = _control_layout(counts)
    slots = np.zeros(len(is_used), np.uint8)
    slots[is_used] = codes
    control = sum(slots[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return binary_array(control, control_offsets), binary_array(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all sequences into a flat array. Raise ``ValueError`` on inconsistent stream lengths."""
    control_bytes, actual_offsets = get_buffer_and_offsets(control)
    data_bytes, data_offsets = get_buffer_and_offsets(data)
    expected_offsets, is_used = _control_layout(counts)
    if not np.array_equal(actual_offsets, expected_offsets):
        raise ValueError("The control bytes do not match the number of values.")
    lengths = _LENGTHS.take(np.frombuffer(control_bytes, np.uint8), axis=0).ravel()[
        is_used
    ]
    starts = lengths_to_offsets(lengths)
    if not np.array_equal(starts[lengths_to_offsets(counts)], data_offsets):
        raise ValueError("The data bytes do not match the control bytes.")
    uint32_view = np.ndarray(
        len(data_bytes) + 1, "<u4", data_bytes + bytes(4), strides=(1,)
    )
    return uint32_view[starts[:-1]] & _MASKS.take(lengths)


def _control_layout(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sequence's control bytes start, and which two-bit slots hold a code."""
    offsets = lengths_to_offsets((counts + 3) // 4)
    is_used = np.ones(4 * offsets[-1], bool)
    is_used[concat_ranges(4 * offsets[:-1] + counts, -counts % 4)] = False
    return offsets, is_used
