"""Parity sketches of shingle sets, computed and compared inside tasks.

Each shingle flips one bit of a sketch, chosen by its hash. Shared shingles cancel when two sketches
are compared, so their Hamming distance is at most the symmetric difference of the sets. That stays
true when a sketch is folded to fewer bits by XOR.

The full sketch has a bit for every hash value and is held as the list of its set bits. It is cut
into more blocks than two similar sets can have differences, so by the pigeonhole principle they
agree on a whole block. A block's *key* is a digest of its bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lossrun.llm.common.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    sizes_to_bounds,
    mix64,
    run_start_mask,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
)
from lossrun.llm.common.exchange import Records, take_records
from lossrun.llm.common.words import Words

# Blocks beyond the pigeonhole minimum rule out documents that merely share a passage.
BLOCKS_PER_DIFFERENCE = 1.25

# With four bits per shingle, few differences of similar sets cancel in a folded sketch.
BITMAP_BITS_PER_SHINGLE = 4

# How a set takes part in a tile: it is found by others, looks for others, or both.
FOUND, BOTH, LOOKS = 0, 1, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of ``shingle_words`` words reach this Jaccard index."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "expected shingles of at least one word and a threshold in (0, 1]"
            )

    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that comparisons at the threshold are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def allowed_difference(self, size_sums: np.ndarray | int) -> np.ndarray | int:
        """The largest symmetric difference of two similar sets, from the sum of their sizes."""
        top, bottom = self.ratio()
        return size_sums * (bottom - top) // (bottom + top)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text's shingles, and their bounds.

    A text of fewer words is one shingle, and one without words has none.
    """
    words = Words(texts, lower_case=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    widths = np.minimum(words.counts, width).repeat(counts)
    hashes = RollingHash(words.hashes()).of(
        concat_ranges(words.bounds[:-1], counts), widths
    )
    bounds = sizes_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    distinct = run_start_mask(hashes, sizes_to_row_indices(counts))
    return hashes[distinct], sizes_to_bounds(row_sums(distinct, bounds))


def compute_block_keys(
    shingles: np.ndarray, bounds: np.ndarray, similarity: SimilarityConfig
) -> Records:
    """The records ``key``, ``set``, ``band`` and ``spare`` for the blocks of all sets.

    Size band ``b`` holds the sizes of ``b`` bits and has its own number of blocks. A pair meets in
    the band of its smaller set, so a set also visits the lower bands that can hold a partner.
    Under one global order of the keys, a set may ignore its last ``spare`` keys of a band and will
    still share a key with each partner. Fuller blocks are rarer and get smaller keys. Empty blocks
    get negative keys, which come last when unsigned, and are listed only if the others are too few.
    """
    top, bottom = similarity.ratio()
    sizes = np.diff(bounds)
    own_band = _bit_length(sizes)
    lowest_band = _bit_length(-(-sizes * top // bottom))
    n_visits = np.where(sizes > 0, own_band - lowest_band + 1, 0)
    visitor = sizes_to_row_indices(n_visits)
    band = concat_ranges(lowest_band, n_visits)
    size, band_top = sizes[visitor], 2**band - 1
    largest_partner = np.where(
        band == own_band[visitor], size * bottom // top, band_top
    )
    differences = similarity.allowed_difference(size + largest_partner)
    most_in_band = similarity.allowed_difference(band_top + band_top * bottom // top)
    n_blocks = (BLOCKS_PER_DIFFERENCE * most_in_band).astype(np.int64) + 1

    bits = shingles[concat_ranges(bounds[visitor], size)]
    visit_bounds = sizes_to_bounds(n_blocks)
    block = ((bits >> 32).view(np.int64) * n_blocks.repeat(size)) >> 32
    block += visit_bounds[:-1].repeat(size)
    n_bits = np.bincount(block, minlength=visit_bounds[-1])
    digests = (concat_ranges(0, n_blocks) << 8 | band.repeat(n_blocks)).view(
        np.uint64
    ) * GOLDEN_RATIO_64
    digests[n_bits > 0] ^= np.bitwise_xor.reduceat(bits, run_bounds(block)[:-1])
    keys = (8 - np.minimum(n_bits, 8)) << 60 | (mix64(digests) >> 4).view(np.int64)

    needs_empty_blocks = row_sums(n_bits > 0, visit_bounds) <= differences
    listed = (n_bits > 0) | needs_empty_blocks.repeat(n_blocks)
    n_listed = row_sums(listed, visit_bounds)
    spare = (n_listed - differences - 1).astype(np.int32)
    visits = {"set": visitor, "band": band.astype(np.int8), "spare": spare}
    return {"key": keys[listed], **take_records(visits, sizes_to_row_indices(n_listed))}


class Tile:
    """A bounded number of sets, among which one task finds links."""

    def __init__(
        self, shingles: np.ndarray, bounds: np.ndarray, similarity: SimilarityConfig
    ) -> None:
        self._sets = np.split(shingles, bounds[1:-1])
        self._sizes = np.diff(bounds)
        self._allowed = similarity.allowed_difference(
            np.arange(2 * self._sizes.max() + 1)
        )
        width = math.ceil(BITMAP_BITS_PER_SHINGLE * self._sizes.mean() / 64)
        self._folded = np.zeros((len(self._sizes), width), np.uint64)
        word = sizes_to_row_indices(self._sizes) * width + (
            (shingles >> 6) % width
        ).view(np.int64)
        np.bitwise_xor.at(self._folded.ravel(), word, np.uint64(1) << (shingles & 63))

    def links(
        self, keys: list[list[int]], roles: list[int], labels: np.ndarray
    ) -> np.ndarray:
        """Enough similar pairs to connect whatever the similar pairs with a common key connect.

        ``roles`` must ascend. Sets with equal ``labels`` are known to be connected. Such pairs are
        skipped, so a group of mutually similar sets costs about one comparison for each.
        """
        labels, links = labels.copy(), []
        # For each key, the sets that hold it, as the bits of an integer.
        holders: dict[int, int] = {}
        for number, (own_keys, role) in enumerate(zip(keys, roles)):
            met, own_bit = 0, (role != LOOKS) << number
            for key in own_keys:
                held = holders.get(key, 0)
                met |= held
                holders[key] = held | own_bit
            if met and role != FOUND:
                partners = _set_bit_positions(met)
                partners = self._nearest(
                    number, partners[labels[partners] != labels[number]]
                )
                while len(partners):
                    partner, partners = partners[0], partners[1:]
                    if self._is_similar(number, partner):
                        links.append((number, partner))
                        labels[labels == labels[number]] = labels[partner]
                        partners = partners[labels[partners] != labels[number]]
        return np.array(links, np.int64).reshape(-1, 2)

    def _nearest(self, number: int, partners: np.ndarray) -> np.ndarray:
        """The partners that the Hamming distance does not rule out, nearest first."""
        distances = np.bitwise_count(self._folded[partners] ^ self._folded[number]).sum(
            axis=1
        )
        possible = (
            distances <= self._allowed[self._sizes[partners] + self._sizes[number]]
        )
        return partners[possible][np.argsort(distances[possible])]

    def _is_similar(self, first: int, second: int) -> bool:
        difference = np.setxor1d(
            self._sets[first], self._sets[second], assume_unique=True
        )
        return (
            len(difference) <= self._allowed[self._sizes[first] + self._sizes[second]]
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _set_bit_positions(value: int) -> np.ndarray:
    as_bytes = value.to_bytes(value.bit_length() // 8 + 1, "little")
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(as_bytes, np.uint8), bitorder="little")
    )
