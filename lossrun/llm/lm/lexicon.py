"""The bounded-size model state broadcast to every task: word codes, shard routing and smoothing.

Tokens are words with ASCII letters lowercased, plus a *boundary* token that terminates each text
and pads its start. N-grams are stored as the columns of a matrix whose first row is the last word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from lossrun.llm.common.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    concat_ranges,
)
from lossrun.llm.common.exchange import assign_shards
from lossrun.llm.common.words import Words

# Frequent words are encoded by rank to keep shuffles small. Rare words are encoded by hash.
BOUNDARY_TOKEN = 0
FIRST_RARE_CODE = 2**24 - 1

# Log10 probabilities are quantised to multiples of 1 / STEPS_PER_DECADE.
STEPS_PER_DECADE = 128

# A context with expected count n has a prior of strength 4 * (1 + n) ** 0.8. Like the number of
# distinct words following the context, this grows sublinearly with its count (Heaps' law).
PRIOR_STRENGTH = 4.0
PRIOR_GROWTH = 0.8


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens, with words as hashes >= ``FIRST_RARE_CODE``, and the count per text."""
    words = Words(texts, lower_case=True)
    hashes = np.maximum((words.hashes() >> 1).view(np.int64), FIRST_RARE_CODE)
    return np.insert(hashes, words.bounds[1:], BOUNDARY_TOKEN), words.counts + 1


def build_ngrams(tokens: np.ndarray, n_tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token."""
    ngrams = np.empty((order, len(tokens)), np.int64)
    starts = sizes_to_bounds(n_tokens)[:-1]
    for lag, row in enumerate(ngrams):
        row[:] = np.roll(tokens, lag)
        row[concat_ranges(starts, np.minimum(n_tokens, lag))] = BOUNDARY_TOKEN
    return ngrams


def iter_suffix_keys(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield keys for the suffixes of length 1, 2, ... of n-grams of token hashes."""
    key = np.zeros(hashes.shape[1], np.uint64)
    for row in hashes:
        key = _extend_suffix_key(key, row)
        yield key.view(np.int64)


def _extend_suffix_key(key: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix64((key + 1) * GOLDEN_RATIO_64 + hashes.view(np.uint64))


class Lexicon:
    """Encodes, routes and scores n-grams using the arrays collected during training.

    An n-gram is assigned to the shard of its shortest suffix that is not *hot* (too frequent for a
    single shard). Counts of hot suffixes are stored here, and every other suffix is counted entirely
    within one shard, so sharding never affects the probabilities.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self.order, self.n_shards, self.n_tokens, self.n_types = arrays[
            "sizes"
        ].tolist()
        self._hashes = arrays["word_hashes"]
        self._counts = arrays["word_counts"]
        self._ranks = pd.Index(self._hashes)
        self._hot_keys = pd.Index(arrays["hot_keys"])
        self._hot_counts = np.append(arrays["hot_counts"], 0)
        self._hot_words = self._hot_count(next(iter_suffix_keys(self._hashes[None])))

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded n-grams of all texts and the n-gram count per text."""
        hashes, n_tokens = hash_tokens(texts)
        ranks = self._ranks.get_indexer(hashes)
        return (
            build_ngrams(np.where(ranks < 0, hashes, ranks), n_tokens, self.order),
            n_tokens,
        )

    def route(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and a matrix of its suffix counts (0 for non-hot suffixes)."""
        counts = np.zeros(ngrams.shape, np.int64)
        keys = next(iter_suffix_keys(self._hash_of(ngrams[:1])))
        counts[0] = self._by_code(self._hot_words, ngrams[0], 0)
        for lag in range(1, len(ngrams)):
            hot_indices = np.flatnonzero(counts[lag - 1])
            extended_keys = _extend_suffix_key(
                keys[hot_indices].view(np.uint64),
                self._hash_of(ngrams[lag, hot_indices]),
            )
            keys[hot_indices] = extended_keys.view(np.int64)
            counts[lag, hot_indices] = self._hot_count(keys[hot_indices])
        return assign_shards(keys, self.n_shards), counts

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return probabilities with add-0.5 smoothing over all known tokens and one unknown token."""
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))

    def values(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the quantised log probabilities of n-grams, given the counts of all their suffixes.

        Smoothing uses nested Dirichlet priors: each longer context adds its counts, divided by
        its prior strength, to the unigram probability, and the sum is normalised. The normaliser
        is the context's backoff weight. It is applied in advance to the n-gram that ends with the
        context, so summing one value per token gives the log probability of a text
        (Heafield, Koehn and Lavie, "Language model rest costs and space-efficient storage", 2012).
        """
        mass = self.unigram_probability(counts[0]) + self._evidence(
            ngrams[1:], counts[1:]
        )
        context_length = self.order - 1
        start_context = np.full((context_length, 1), BOUNDARY_TOKEN)
        next_normaliser = 1 + np.where(
            ngrams[0] == BOUNDARY_TOKEN,
            self._evidence(start_context, self._counts[start_context]),
            self._evidence(ngrams[:context_length], counts[:context_length]),
        )
        return np.rint(STEPS_PER_DECADE * np.log10(mass / next_normaliser)).astype(
            np.int32
        )

    def _evidence(self, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray | float:
        """Sum the counts over increasing context lengths, each divided by its prior strength."""
        total, expected = 0.0, float(self.n_tokens)
        for words, observed in zip(contexts, counts):
            frequencies = self._by_code(self._counts, words, self._counts.min())
            expected = expected * frequencies / max(self.n_tokens, 1)
            total = total + observed / (PRIOR_STRENGTH * (1 + expected) ** PRIOR_GROWTH)
        return total

    def _hash_of(self, codes: np.ndarray) -> np.ndarray:
        return self._by_code(self._hashes, codes, codes)

    def _hot_count(self, keys: np.ndarray) -> np.ndarray:
        return self._hot_counts[self._hot_keys.get_indexer(keys)]

    @staticmethod
    def _by_code(
        table: np.ndarray, codes: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        return np.where(codes < len(table), table.take(codes, mode="clip"), default)
