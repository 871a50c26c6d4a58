"""Per-task cache that tokenizes each distinct word once, as tokenization is the costliest step."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from lossrun.llm.common.arrays import sizes_to_bounds, concat_ranges

# A flat array of token ids, and the offsets that delimit each word's ids.
Tokens = tuple[np.ndarray, np.ndarray]
Encoder = Callable[[pa.StringArray], Tokens]

# Pre-tokenization pattern that GPT-2 style tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The cache is cleared once its words exceed this many bytes.
CACHE_BYTES = 16 * 1024 * 1024


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Resolve a vocabulary path on an executor, relative to ``folder`` or ``TOKENIZER_DIR``."""
    if os.path.isabs(name):
        return name
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_vocabulary(path: str) -> tuple[tiktoken.Encoding, dict[bytes, int]]:
    """Load a ``.tiktoken`` file and return its tokenizer and token ranks."""
    lines = (line.rpartition(b" ") for line in Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    tokenizer = tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer, ranks


def flatten_tokens(encoded: Sequence[Sequence[int]]) -> Tokens:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_bounds(sizes)


class TokenCache:
    """Caches the token ids of previously seen words for one or more encoders."""

    def __init__(self, encoders: Sequence[Encoder]) -> None:
        self._encoders = encoders
        self._clear()

    def encode(self, words: pa.StringArray) -> list[Tokens]:
        """Tokenize ``words`` and return one result per encoder."""
        if self._words.nbytes > CACHE_BYTES:
            self._clear()
        dict_array = words.dictionary_encode()
        cache_indices = self._entries(dict_array.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._add(dict_array.dictionary.take(misses))
        cache_indices = cache_indices[dict_array.indices.to_numpy()]
        results = []
        for ids, bounds in self._tokens:
            starts = bounds[cache_indices]
            sizes = bounds[cache_indices + 1] - starts
            results.append((ids[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)))
        return results

    def _entries(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss.

        The hash table is built on the few requested words rather than on the whole cache.
        """
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        return cache_indices

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._tokens = [flatten_tokens([]) for _ in self._encoders]

    def _add(self, words: pa.StringArray) -> None:
        self._words = pa.concat_arrays([self._words, words])
        new_tokens = (encoder(words) for encoder in self._encoders)
        self._tokens = [
            (np.append(ids, new_ids), np.append(bounds, new_bounds[1:] + bounds[-1]))
            for (ids, bounds), (new_ids, new_bounds) in zip(self._tokens, new_tokens)
        ]
