"""Bit vectors and bit-packed integers with vectorised lookups."""

from __future__ import annotations

import numpy as np

# Packed integers are read with one unaligned 64-bit load, which limits their width.
MAX_PACKED_WIDTH = 56

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_SELECT_TABLE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into little-endian 64-bit words, padded with at least one zero word."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(
        "<u8"
    )


def pack_integers(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the lowest ``width`` bits of each value contiguously."""
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return pack_bits(
        np.unpackbits(value_bytes, axis=1, count=width, bitorder="little").ravel()
    )


def unpack_integers(words: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    """Read the values at ``positions`` from the output of ``pack_integers``."""
    unaligned_words = np.ndarray(words.nbytes - 7, "<i8", words, strides=(1,))
    bit_offsets = positions * width
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)


class BitVector:
    """Rank and select queries over the output of ``pack_bits``, which is not copied."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._ones_before = np.zeros(len(words), np.min_scalar_type(-64 * len(words)))
        np.cumsum(
            np.bitwise_count(words[:-1]), out=self._ones_before[1:], dtype=np.int64
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before[word_idx] + rank_in_word

    def select_one(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given 0-based ranks."""
        word_idx = np.searchsorted(self._ones_before, ranks, side="right") - 1
        return 64 * word_idx + _select_in_word(
            self.words[word_idx], ranks - self._ones_before[word_idx]
        )

    def select_zero(self, ranks: np.ndarray) -> np.ndarray:
        zeros_before = 64 * np.arange(len(self.words)) - self._ones_before
        word_idx = np.searchsorted(zeros_before, ranks, side="right") - 1
        return 64 * word_idx + _select_in_word(
            ~self.words[word_idx], ranks - zeros_before[word_idx]
        )


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Binary search each word for the byte holding the target set bit, then use a lookup table."""
    ranks = ranks.astype(np.uint8)
    bit_offsets = np.zeros(len(words), np.uint8)
    for half_width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
        lower_popcount = np.bitwise_count(words.astype(half_dtype))
        in_upper_half = ranks >= lower_popcount
        shift = in_upper_half * np.uint8(half_width)
        words = (words >> shift).astype(half_dtype)
        ranks -= in_upper_half * lower_popcount
        bit_offsets += shift
    return bit_offsets + _BYTE_SELECT_TABLE[words.astype(np.intp) * 8 + ranks]
