"""An n-gram trie with Elias-Fano encoded levels, storing one shard of a language model.

See Pibiri and Venturini, "Efficient data structures for massive n-gram datasets", 2017. N-grams are
the columns of a matrix of word codes, last word first, so a single traversal from the root finds
the longest known suffix. Each level stores:

- *pointers*: the start offset of the children of each node in the previous level;
- *labels*: each node's word ID plus the last label before its siblings, so that labels ascend;
- *values*: quantised log probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from lossrun.llm.common.arrays import sizes_to_bounds, run_start_mask
from lossrun.llm.lm.elias_fano import EliasFano, PackedIntegers
from lossrun.llm.lm.lexicon import FIRST_RARE_CODE

# Maps n-grams and the counts of all their suffixes to the values stored in their nodes.
NgramValueFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_NOT_FOUND = -1


def build_trie(ngrams: np.ndarray, value_fn: NgramValueFunction) -> np.ndarray:
    """Build a trie serialised as a uint64 array. Each column of ``ngrams`` is one occurrence."""
    word_ids, codes = _to_dense_word_ids(ngrams)
    is_rare = codes >= FIRST_RARE_CODE
    sections = [EliasFano.encode(codes[~is_rare]), EliasFano.encode(codes[is_rare])]
    word_ids = word_ids.take(_lexicographic_order(word_ids), 1)
    counts = np.zeros((0, 1), np.int32)
    for depth, (starts, parents, _) in enumerate(_levels(word_ids), 1):
        words = word_ids[depth - 1].take(starts)
        n_children = np.bincount(parents)
        pointers = sizes_to_bounds(n_children)
        offsets = sizes_to_bounds(words[pointers[1:] - 1] + 1)
        counts = np.vstack(
            [counts.take(parents, 1), np.diff(starts, append=word_ids.shape[1])]
        )
        if depth == 1:
            sections.append(EliasFano.encode(sizes_to_bounds(counts[0])))
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(np.append(0, offsets[parents] + words + 1)),
            PackedIntegers.encode(
                value_fn(codes.take(word_ids[:depth].take(starts, 1)), counts)
            ),
        ]
    header = sizes_to_bounds(np.array([len(sections), *map(len, sections[:-1])]))[1:]
    return np.concatenate([header.view(np.uint64), *sections])


class Trie:
    """Zero-copy reader for a trie serialised by ``build_trie``."""

    def __init__(self, buffer: np.ndarray) -> None:
        _, frequent, rare, counts, *levels = np.split(
            buffer, buffer[: buffer[0]].tolist()
        )
        self._frequent_codes = EliasFano(frequent)
        self._rare_codes = EliasFano(rare)
        self._cumulative_counts = EliasFano(counts)
        self._levels = [
            (EliasFano(pointers), EliasFano(labels), PackedIntegers(values))
            for pointers, labels, values in zip(
                levels[0::3], levels[1::3], levels[2::3]
            )
        ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Find each n-gram's longest known suffix and return three rows: length, value and count.

        The count is that of the last word within this shard.
        """
        word_ids, codes = _to_dense_word_ids(ngrams)
        shard_word_ids = self._word_numbers(codes)
        sort_order = _lexicographic_order(word_ids)
        word_ids = word_ids.take(sort_order, 1)
        nodes = np.zeros(1, np.int64)
        results = np.zeros((3, 1), np.int32)
        for depth, (starts, parents, groups) in enumerate(_levels(word_ids)):
            pointers, labels, values = self._levels[depth]
            words = shard_word_ids.take(word_ids[depth].take(starts))
            nodes = _find_children(pointers, labels, nodes, parents, words)
            results = results.take(parents, 1)
            found = np.flatnonzero(nodes != _NOT_FOUND)
            results[0][found], results[1][found] = depth + 1, values.at(nodes[found])
            if depth == 0:
                prefix_sums = self._cumulative_counts
                results[2][found] = prefix_sums.at(nodes[found] + 1) - prefix_sums.at(
                    nodes[found]
                )
        result_indices = np.empty_like(groups)
        result_indices[sort_order] = groups
        return results.take(result_indices, 1)

    def _word_numbers(self, codes: np.ndarray) -> np.ndarray:
        """Map sorted word codes to this shard's word IDs, or to ``_NOT_FOUND`` if unknown."""
        is_rare = codes >= FIRST_RARE_CODE
        frequent, has_frequent = self._frequent_codes.successor(codes[~is_rare])
        rare, has_rare = self._rare_codes.successor(codes[is_rare])
        word_ids = np.append(frequent, len(self._frequent_codes) + rare)
        return np.where(np.append(has_frequent, has_rare), word_ids, _NOT_FOUND)


def _find_children(
    pointers: EliasFano,
    labels: EliasFano,
    nodes: np.ndarray,
    parents: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Find the child of ``nodes[parents]`` for each word by context-relative successor search."""
    offsets, ends = np.zeros((2, len(nodes)), np.int64)
    is_present = nodes != _NOT_FOUND
    offsets[is_present] = labels.at(pointers.at(nodes[is_present]))
    ends[is_present] = pointers.at(nodes[is_present] + 1)
    candidates = np.flatnonzero(is_present[parents] & (words != _NOT_FOUND))
    # The labels begin with an extra 0, so the label of node i is at position i + 1.
    positions, is_equal = labels.successor(
        offsets[parents[candidates]] + words[candidates] + 1
    )
    is_child = is_equal & (positions <= ends[parents[candidates]])
    children = np.full(len(words), _NOT_FOUND)
    children[candidates] = np.where(is_child, positions - 1, _NOT_FOUND)
    return children


def _to_dense_word_ids(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams as dense zero-based word IDs, and the sorted codes those IDs index."""
    word_ids, codes = pd.factorize(ngrams.ravel(), sort=True, size_hint=2**16)
    return word_ids.astype(np.int32).reshape(ngrams.shape), codes


def _lexicographic_order(word_ids: np.ndarray) -> np.ndarray:
    """Argsort the columns by one packed key, which is several times faster than row by row."""
    bit_width = int(word_ids.max()).bit_length()
    keys = np.zeros(word_ids.shape[1], np.int64)
    for row in word_ids:
        if int(keys.max()).bit_length() + bit_width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bit_width | row
    return np.argsort(keys)


def _levels(
    word_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each node's first column, each node's parent and each column's node, level by level.

    The n-grams must be sorted.
    """
    nodes = np.zeros(word_ids.shape[1], np.int32)
    for row in word_ids:
        is_node_start = run_start_mask(nodes, row)
        parents = nodes[is_node_start]
        nodes = np.cumsum(is_node_start, dtype=np.int32) - 1
        yield np.flatnonzero(is_node_start), parents, nodes
