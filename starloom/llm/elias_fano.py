"""Elias-Fano coding: ``n`` ascending offsets up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access."""

from typing import NamedTuple

import numpy as np

# The select directory stores one 32-bit count per block of this many unary-coded bits.
_BLOCK_BITS = 256


class EliasFano(NamedTuple):
    """An Elias-Fano encoded, non-decreasing sequence of non-negative integers."""

    low_width: int
    low_bits: bytes
    """The lowest ``low_width`` bits of each value, bit-packed."""
    high_bits: bytes
    """The remaining high bits, unary-coded: value ``i`` sets bit ``i + (value >> low_width)``."""
    directory: bytes
    """The number of set bits preceding each block of ``high_bits``."""

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode one or more values."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                "the values must be one or more, non-negative and in ascending order"
            )
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_width)) & 1
        bit_positions = (values >> low_width) + np.arange(len(values))
        high = np.zeros((bit_positions[-1] // _BLOCK_BITS + 1) * _BLOCK_BITS, np.uint8)
        high[bit_positions] = 1
        directory = np.searchsorted(
            bit_positions, np.arange(0, len(high), _BLOCK_BITS)
        ).astype("<u4")
        packed = (
            np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)
        )
        return cls(low_width, *packed, directory.tobytes())

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given indices. Each lookup searches the directory and scans one block."""
        ranks = np.asarray(ranks, np.int64)
        directory = np.frombuffer(self.directory, "<u4")
        block = np.searchsorted(directory, ranks, side="right") - 1
        blocks = np.frombuffer(self.high_bits, np.uint8).reshape(len(directory), -1)
        prefix_popcounts = np.unpackbits(
            blocks[block], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        exceeds_rank = prefix_popcounts > (ranks - directory[block])[:, None]
        if (ranks < 0).any() or not exceeds_rank[:, -1].all():
            raise IndexError("the sequence has no such place")
        high = block * _BLOCK_BITS + exceeds_rank.argmax(axis=1) - ranks
        bit_positions = ranks[:, None] * self.low_width + np.arange(self.low_width)
        low = (
            np.frombuffer(self.low_bits, np.uint8)[bit_positions >> 3]
            >> (bit_positions & 7)
        ) & 1
        return (high << self.low_width) | (low << np.arange(self.low_width)).sum(axis=1)
