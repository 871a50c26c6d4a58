"""How public vocabularies tokenise texts, measured inside tasks.

Each word is tokenised as it would be after a single space, so layout does not count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from lossrun.llm.common.arrays import sizes_to_row_indices, concat_ranges, row_sums
from lossrun.llm.common.token_cache import (
    TokenCache,
    Tokens,
    flatten_tokens,
    load_tiktoken_vocabulary,
)
from lossrun.llm.common.words import Words

FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# Entropy is taken over windows of about so many tokens, so that it does not drift with length.
ENTROPY_WINDOW = 256

# Longer words are tokenised in parts, because merging takes more than linear time.
MAX_PART_LENGTH = 512


class Vocabulary:
    """A SentencePiece ``.model`` or a ``.tiktoken`` file of ranks.

    ``is_fallback`` marks the tokens that stand for raw bytes because the vocabulary lacks the
    character that they belong to.
    """

    def __init__(self, path: str) -> None:
        loaders = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
        if Path(path).suffix not in loaders:
            raise ValueError(f"{path} is not one of {', '.join(loaders)}")
        self._encode, self.is_fallback = loaders[Path(path).suffix](path)

    def __call__(self, words: pa.StringArray) -> Tokens:
        return flatten_tokens(
            [self._encode_word(word) for word in words.to_numpy(zero_copy_only=False)]
        )

    def _encode_word(self, word: str) -> list[int]:
        if len(word) <= MAX_PART_LENGTH:
            return self._encode(word)
        parts = (
            word[start : start + MAX_PART_LENGTH]
            for start in range(0, len(word), MAX_PART_LENGTH)
        )
        return [token for part in parts for token in self._encode(part)]


class FertilityScorer:
    """Takes the ``MEASURES`` of texts under several vocabularies."""

    def __init__(self, paths: Sequence[str]) -> None:
        self._vocabularies = [Vocabulary(path) for path in paths]
        self._cache = TokenCache(self._vocabularies)

    def measure(self, words: Words, word_chars: np.ndarray) -> dict[str, np.ndarray]:
        """For each measure a matrix of texts by vocabularies, with 0 for a text without words."""
        columns = []
        encoded = self._cache.encode(words.strings())
        for vocabulary, (ids, word_bounds) in zip(self._vocabularies, encoded):
            bounds = word_bounds[words.bounds]
            n_tokens = np.maximum(np.diff(bounds), 1)
            n_fallbacks = row_sums(vocabulary.is_fallback[ids], bounds)
            columns.append(
                (
                    word_chars / n_tokens,
                    n_fallbacks / n_tokens,
                    _windowed_entropy(ids, bounds),
                )
            )
        return {
            name: np.column_stack(values)
            for name, values in zip(FERTILITY_METRICS, zip(*columns))
        }


def _windowed_entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The entropy within each text's windows, from 0 for one token to 1 if all tokens differ."""
    n_tokens = np.diff(bounds)
    n_windows = np.maximum(np.rint(n_tokens / ENTROPY_WINDOW).astype(np.int64), 1)
    text = sizes_to_row_indices(n_windows)
    number = concat_ranges(0, n_windows)
    starts = bounds[text] + number * n_tokens[text] // n_windows[text]
    sizes = np.diff(starts, append=bounds[-1])
    kinds, counts = np.unique(
        sizes_to_row_indices(sizes) << 32 | ids, return_counts=True
    )
    lost = np.bincount(text[kinds >> 32], counts * np.log2(counts), len(n_tokens))
    most = np.bincount(text, sizes * np.log2(np.maximum(sizes, 1)), len(n_tokens))
    return (most - lost) / np.maximum(most, 1)


def _load_sentencepiece(path: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(model.get_piece_size()))
    return model.encode, np.logical_or(model.is_byte(ids), model.is_unknown(ids))


def _load_tiktoken(path: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    model, ranks = load_tiktoken_vocabulary(path)
    is_fallback = np.zeros(max(ranks.values()) + 1, bool)
    is_fallback[list(ranks.values())] = [
        token.decode(errors="ignore").encode() != token for token in ranks
    ]
    return lambda word: model.encode_ordinary(f" {word}"), is_fallback
