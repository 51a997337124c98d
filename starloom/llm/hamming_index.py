"""Sliding-window SimHash fingerprints, and a multi-index for exact Hamming radius search."""

from itertools import combinations

import numpy as np

from starloom.llm.batches import concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16


class SlidingSimHash:
    """Per-bit prefix sums over feature hashes, so any window's fingerprint takes a single subtraction.

    Counters use the smallest type that fits the largest window and are summed as packed machine words. They overflow
    into adjacent counters, but the overflow cancels out when two prefix sums are subtracted.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(features.view(np.uint8))
            .astype(self._counter, copy=False)
            .reshape(-1, 64)
            .view(np.uint64)
        )
        self._running = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=self._running[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of each window of ``window_size`` features, by strict majority vote per bit."""
        bit_counts = (self._running[window_size:] - self._running[:-window_size]).view(
            self._counter
        )
        return np.packbits(bit_counts.ravel() > window_size // 2).view(np.uint64)


class MultiIndex:
    """Multi-index hashing, based on Norouzi, Punjani and Fleet (2012).

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of their four blocks.
    Each block's table indexes a fingerprint under every key within that distance, so four lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        bit_masks = [1 << bit for bit in range(_BLOCK_BITS)]
        flip_masks = [
            sum(bits)
            for count in range(radius // _BLOCKS + 1)
            for bits in combinations(bit_masks, count)
        ]
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ np.array(flip_masks, np.uint16)).ravel()
            counts = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, np.r_[0, counts.cumsum()].astype(np.int32), entries)
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and stored fingerprint indices of pairs within the radius. Each appears one to four times."""
        matches = []
        for block, (occupied, starts, entries) in zip(
            _split_blocks(probes), self._tables
        ):
            probe = np.flatnonzero(occupied.take(block))
            keys = block[probe].astype(np.intp)
            counts = starts[keys + 1] - starts[keys]
            probe = np.repeat(probe, counts)
            entry = entries[concat_ranges(starts[keys], counts)]
            within_radius = (
                np.bitwise_count(probes[probe] ^ self._fingerprints[entry])
                <= self._radius
            )
            matches.append((probe[within_radius], entry[within_radius]))
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
