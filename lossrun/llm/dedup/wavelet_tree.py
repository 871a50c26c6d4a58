"""An entropy-shaped wavelet tree that stores a sequence near its entropy and supports rank queries."""

from __future__ import annotations

import numpy as np

from lossrun.llm.common.bits import BitVector, pack_bits


class WaveletTree:
    """A wavelet tree shaped by canonical Shannon codes, so frequent symbols are near the root.

    Each level is a single pointerless bit vector. Short codes occupy the high end of the code
    space, so symbols that terminate at a level are truncated from its end and all remaining
    positions stay valid.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Build the tree. Every symbol from 0 to the maximum must occur at least once."""
        self._size = len(symbols)
        frequencies = np.bincount(symbols)
        self._lengths = np.frexp((len(symbols) - 1) // frequencies)[1].astype(np.int8)
        self._height = int(self._lengths.max())
        shortest_first = np.argsort(self._lengths, kind="stable")
        widths = 1 << (self._height - self._lengths[shortest_first].astype(np.int64))
        self._codes = np.zeros(len(frequencies), np.int64)
        self._codes[shortest_first] = (1 << self._height) - np.cumsum(widths)

        self._levels = []
        codes = self._codes[symbols]
        lengths = self._lengths[symbols]
        for depth in range(self._height):
            codes = codes[: np.count_nonzero(lengths > depth)]
            prefixes = codes >> (self._height - depth - 1)
            self._levels.append(BitVector(pack_bits(prefixes & 1 == 1)))
            codes = codes[np.sort(prefixes << 32 | np.arange(len(codes))) & 0xFFFFFFFF]

    @property
    def nbytes(self) -> int:
        return sum(level.words.nbytes for level in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[j]`` before ``positions[i, j]``."""
        deepest_first = np.argsort(-self._lengths[symbols], kind="stable")
        # The first two rows track the start and end of each symbol's node during the descent.
        root_bounds = np.broadcast_to([[0], [self._size]], (2, len(symbols)))
        symbols = symbols[deepest_first]
        positions = np.vstack([root_bounds, positions[:, deepest_first]])
        codes = self._codes[symbols]
        lengths = self._lengths[symbols]
        for depth, level in enumerate(self._levels[: lengths.max(initial=0)]):
            active = positions[:, : np.count_nonzero(lengths > depth)]
            goes_right = codes[: active.shape[1]] >> (self._height - depth - 1) & 1
            n_ones = level.rank(active)
            n_ones = n_ones - n_ones[0]
            active[:] = np.where(
                goes_right, active[1] - n_ones[1] + n_ones, active - n_ones
            )
        ranks = np.empty_like(positions[2:])
        ranks[:, deepest_first] = positions[2:] - positions[0]
        return ranks
