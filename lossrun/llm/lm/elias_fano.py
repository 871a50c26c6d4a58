"""Integer sequences encoded as 64-bit words and queried in place, e.g. from a memory-mapped file."""

from __future__ import annotations

import numpy as np

from lossrun.llm.common.bits import (
    MAX_PACKED_WIDTH,
    BitVector,
    pack_integers,
    unpack_integers,
    pack_bits,
)


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed, and the high bits are unary-coded: value ``i`` sets
    the bit at ``high + i``.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._length, self._width, self._largest, n_low_words = words[:4].tolist()
        self._low = words[4 : 4 + n_low_words]
        self._high = BitVector(words[4 + n_low_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode non-negative, non-decreasing values as 64-bit words."""
        max_value = int(values[-1]) if len(values) else 0
        width = min(
            ((max_value // max(len(values), 1)) >> 1).bit_length(), MAX_PACKED_WIDTH
        )
        high = np.zeros(len(values) + (max_value >> width) + 1, bool)
        high[(values >> width) + np.arange(len(values))] = True
        low = pack_integers(values, width)
        header = np.array([len(values), width, max_value, len(low)], np.uint64)
        return np.concatenate([header, low, pack_bits(high)])

    def __len__(self) -> int:
        return self._length

    def at(self, positions: np.ndarray) -> np.ndarray:
        high = self._high.select_one(positions) - positions
        return high << self._width | unpack_integers(self._low, self._width, positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match.

        Zeros in the high bit vector delimit the bucket of values that share the target's high
        bits. That bucket is then binary-searched on the low bits.
        """
        high = np.minimum(targets, self._largest) >> self._width
        low = targets - (high << self._width)
        start = np.where(
            high > 0, self._high.select_zero(np.maximum(high - 1, 0)) - high + 1, 0
        )
        end = self._high.select_zero(high) - high
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            middle = (left + right) >> 1
            diff = unpack_integers(self._low, self._width, middle) - low[active]
            is_equal[active[diff == 0]] = True
            start[active] = left = np.where(diff < 0, middle + 1, left)
            end[active] = right = np.where(diff < 0, right, middle)
            active = active[left < right]
        return start, is_equal


class PackedIntegers:
    """Integers bit-packed at a fixed width determined by their range."""

    def __init__(self, words: np.ndarray) -> None:
        self._width, self._least = words[:2].view(np.int64).tolist()
        self._packed = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - min_value).bit_length()
        header = np.array([width, min_value], np.int64).view(np.uint64)
        return np.concatenate([header, pack_integers(values - min_value, width)])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._least + unpack_integers(self._packed, self._width, positions)
