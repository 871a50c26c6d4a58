"""A word-level FM-index for one shard, with matching statistics computed by backward search.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000, and Ohlebusch,
Gog and Kuegel, "Computing matching statistics and maximal exact matches on compressed full-text
indexes", 2010. The search is vectorized across all passages in a batch, one word at a time.
"""

from __future__ import annotations

import numpy as np

from lossrun.llm.common.arrays import sizes_to_bounds, run_start_mask
from lossrun.llm.dedup.wavelet_tree import WaveletTree

UNKNOWN = -1


class FMIndex:
    """Stores the Burrows-Wheeler transform of passages, without the text or suffix array.

    A match is a suffix array interval, stored as a (start, end) column of a two-row array.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray
    ) -> None:
        """Index a ragged array of passages. Symbol ids must be contiguous and start at 0."""
        text = np.insert(symbols + 1, bounds, 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._smaller = sizes_to_bounds(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._lcp = MinSegmentTree(lcp)
        self._owners, owner_indices = np.unique(owners, return_inverse=True)
        self._owner_numbers = MinSegmentTree(
            np.append(0, owner_indices.repeat(np.diff(bounds) + 1))[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of the longest match at each position of the passages.

        Each step extends a match one word to the left. On a mismatch, the match is shortened to
        its longest prefix with more occurrences, and the word is retried.
        """
        lengths = np.zeros(len(symbols), np.int64)
        matches = np.zeros((2, len(symbols)), np.int64)
        start, position = bounds[:-1], bounds[1:] - 1
        length = np.zeros(len(start), np.int64)
        match = np.stack([length, length + self._size])
        while (is_active := position >= start).any():
            start = start[is_active]
            position = position[is_active]
            length = length[is_active]
            match = match[:, is_active]
            symbol = symbols[position]
            extended = self._smaller[symbol + 1] + self._transform.rank(
                symbol + 1, match
            )
            is_unknown = symbol == UNKNOWN
            extended[:, is_unknown] = [[0], [self._size]]
            is_mismatch = extended[0] == extended[1]
            length = np.where(is_unknown, 0, length + 1)
            length[is_mismatch] = self._lcp.values[match[:, is_mismatch]].max(axis=0)
            extended[:, is_mismatch] = self._shorten(
                match[:, is_mismatch], length[is_mismatch]
            )
            lengths[position], matches[:, position] = length, extended
            match = extended
            position = position - ~is_mismatch
        return lengths, matches

    def least_owners(self, matches: np.ndarray, length: int) -> np.ndarray:
        """Return the minimum owner among passages containing each match's ``length``-word prefix."""
        prefixes = self._shorten(matches, np.full(matches.shape[1], length))
        return self._owners[self._owner_numbers.least(*prefixes)]

    def _shorten(self, matches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        thresholds = np.maximum(lengths, 1)
        starts = self._lcp.nearest_below(matches[0], thresholds, step=-1)
        ends = self._lcp.nearest_below(matches[1], thresholds, step=1)
        return np.where(lengths > 0, [starts, ends], [[0], [self._size]])


class MinSegmentTree:
    """A range-minimum segment tree over small non-negative integers, stored in heap layout."""

    def __init__(self, values: np.ndarray) -> None:
        self._n_leaves = width = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * width, np.min_scalar_type(values.max()))
        self.values = self._nodes[width : width + len(values)]
        self.values[:] = values
        while width > 1:
            level = self._nodes[width : 2 * width]
            width //= 2
            np.minimum(level[0::2], level[1::2], out=self._nodes[width : 2 * width])

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return, for each position, the nearest index whose value is below its threshold.

        The search includes the position itself and moves left (``step=-1``) or right (``step=1``).
        Such a value must exist.
        """
        node = positions + self._n_leaves
        near_child = int(step < 0)
        active = np.arange(len(node))
        while len(active := active[self._nodes[node[active]] >= thresholds[active]]):
            adjacent = node[active] + step
            node[active] = adjacent >> (adjacent & 1 == near_child)
        active = np.arange(len(node))
        while len(active := active[node[active] < self._n_leaves]):
            child = 2 * node[active] + near_child
            node[active] = child + step * (self._nodes[child] >= thresholds[active])
        return node - self._n_leaves

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open interval. Intervals must be non-empty."""
        minima = self.values[starts]
        active = np.arange(len(starts))
        low = starts + self._n_leaves
        high = ends + self._n_leaves
        while len(active):
            minima[active] = np.min(
                [minima[active], self._nodes[low], self._nodes[high - 1]], axis=0
            )
            low, high = (low + 1) >> 1, high >> 1
            active, low, high = active[low < high], low[low < high], high[low < high]
        return minima


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array, zero-padded at both ends.

    The text must end with the separator 0. Each separator is treated as a distinct symbol.
    """
    size, is_separator = len(text), text == 0
    keys = np.where(is_separator, np.arange(size), size + text.astype(np.int64))
    suffix_array, ranks = np.argsort(keys), []
    while not (is_run_start := run_start_mask(keys[suffix_array])).all():
        rank = np.zeros(size, np.int32)
        rank[suffix_array] = np.cumsum(is_run_start)
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        suffix_array = suffix_array[np.argsort(keys[suffix_array], kind="stable")]
        ranks.append(rank)
    lcp = np.zeros(size + 1, np.int64)
    inner_lcp = lcp[1:-1]
    for level, rank in reversed(list(enumerate(ranks))):
        inner_lcp += (
            rank[suffix_array[:-1] + inner_lcp] == rank[suffix_array[1:] + inner_lcp]
        ) * (1 << level)
    return suffix_array, lcp
