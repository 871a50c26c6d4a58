"""NumPy idioms for ragged data and 64-bit hashes, used inside tasks.

Ragged data is a flat array together with *bounds*: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of rows that have the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """For every element of ragged data, the number of its row."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + size)`` over all rows."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of every row of ragged data, which is zero for an empty row."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first position and wherever a column differs from the position before."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for values in columns:
        opens[1:] |= values[1:] != values[:-1]
    return opens


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of positions that are equal in all columns."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open intervals."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(edges[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the bounds of a column of number lists; null counts as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Hashes of any stretches of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values) + 1
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(size - 1, GOLDEN_RATIO_64)), out=self._sums[1:]
        )
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        self._inverse_powers = np.cumprod(np.full(size, inverse))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Equal stretches get equal hashes, wherever they lie and in whatever sequence."""
        weighted = self._sums[starts + lengths] - self._sums[starts]
        return mix64(weighted * self._inverse_powers[starts])
