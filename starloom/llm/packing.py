"""Compact binary encodings for shuffling lists of 64-bit integers, which take eight bytes per value as arrays.

The input lists are flattened: list ``i`` is ``values[bounds[i]:bounds[i + 1]]`` and must be non-empty. Each list is
encoded as one binary value, and any subset of these values can be decoded together, in any order.
"""

import numpy as np
import pyarrow as pa

from starloom.llm.batches import concat_ranges

# Deltas are varint-encoded: seven bits per byte, least significant first. The high bit is the continuation flag.
_DIGIT_BITS, _MORE = 7, 0x80
_VARINT_THRESHOLDS = np.array(
    [1 << bits for bits in range(_DIGIT_BITS, 64, _DIGIT_BITS)], np.uint64
)


def pack_fixed_width(values: np.ndarray, bounds: np.ndarray, width: int) -> pa.Array:
    """Pack unsigned values that fit in ``width`` bytes."""
    data = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
    return _to_binary_array(data.ravel(), bounds * width)


def unpack_fixed_width(packed: pa.Array, width: int) -> np.ndarray:
    """Decode the output of :func:`pack_fixed_width` into a flat array."""
    data = _flatten_binary_array(packed)[0].reshape(-1, width)
    return np.pad(data, ((0, 0), (0, 8 - width))).ravel().view("<u8")


def pack_deltas(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode signed values as varints, modulo 2**64. Small non-negative deltas take one byte each."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    deltas = deltas.view(np.uint64)
    byte_counts = np.searchsorted(_VARINT_THRESHOLDS, deltas, side="right") + 1
    end_offsets = np.cumsum(byte_counts)
    data = (np.repeat(deltas, byte_counts) >> _digit_shifts(byte_counts)).astype(
        np.uint8
    ) | _MORE
    data[end_offsets - 1] ^= _MORE
    return _to_binary_array(data, np.r_[0, end_offsets][bounds])


def unpack_deltas(packed: pa.Array) -> np.ndarray:
    """Decode the output of :func:`pack_deltas` into a flat array."""
    data, offsets = _flatten_binary_array(packed)
    last_byte_indices = np.flatnonzero(data < _MORE)
    payloads = (data % _MORE).astype(np.uint64) << _digit_shifts(
        np.diff(last_byte_indices, prepend=-1)
    )
    prefix_sums = np.r_[0, payloads.view(np.int64).cumsum()[last_byte_indices]]
    bounds = np.searchsorted(last_byte_indices, offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))


def _digit_shifts(byte_counts: np.ndarray) -> np.ndarray:
    return (
        concat_ranges(np.zeros_like(byte_counts), byte_counts) * _DIGIT_BITS
    ).astype(np.uint8)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _flatten_binary_array(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
