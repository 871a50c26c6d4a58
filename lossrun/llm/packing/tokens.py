"""Exact tokenisation of whole documents inside Spark tasks, using a ``tokenizers`` file."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lossrun.llm.common.token_cache import (
    TokenCache,
    Tokens,
    flatten_tokens,
    load_tiktoken_vocabulary,
)
from lossrun.llm.common.words import is_whitespace, texts_to_bytes, bytes_to_texts

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_CHUNKS_PER_CALL = 256

# Matches short text whose characters are classified the same way in every Unicode version.
_LATIN_TEXT_PATTERN = re.compile(r"[\x00-\u024f]{0,16384}")


class DocumentTokenizer:
    """Tokenises without adding special tokens, and encodes any in the input as ordinary text.

    A byte-level vocabulary never merges across the last whitespace before a word, or from a letter
    into punctuation. With such a vocabulary, texts are split at these positions and each distinct
    chunk is tokenised once. If a ``.tiktoken`` file of the same vocabulary exists alongside it,
    short Latin chunks are encoded with ``tiktoken``, which is faster and gives the same IDs.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.encode_special_tokens = True
        self._cache = (
            TokenCache([self._encode_chunks]) if self._splits_at_words() else None
        )
        ranks_path = f"{os.path.splitext(path)[0]}.tiktoken"
        has_ranks = self._cache is not None and os.path.exists(ranks_path)
        self._by_ranks = load_tiktoken_vocabulary(ranks_path)[0] if has_ranks else None
        vocab = self._model.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the flattened token IDs and each text's bounds. Texts must be valid UTF-8."""
        if self._cache is None:
            return self._encode_whole(texts)
        data, text_bounds = texts_to_bytes(texts)
        is_split = _safe_split_mask(data)
        is_split[text_bounds[text_bounds > 0] - 1] = False
        is_split[text_bounds] = is_split[_filter_ends_after_letters(data)] = True
        split_points = np.flatnonzero(is_split)
        [(ids, chunk_bounds)] = self._cache.encode(bytes_to_texts(data, split_points))
        return ids, chunk_bounds[np.searchsorted(split_points, text_bounds)]

    def _splits_at_words(self) -> bool:
        pre_tokenizer = self._model.pre_tokenizer
        return (
            self._model.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self._model.get_added_tokens_decoder().values()
            )
        )

    def _encode_whole(self, texts: pa.Array) -> Tokens:
        return flatten_tokens([self._ids(text) for text in texts.to_pylist()])

    def _ids(self, text: str) -> list[int]:
        if self._by_ranks and _LATIN_TEXT_PATTERN.fullmatch(text):
            return self._by_ranks.encode_ordinary(text)
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_chunks(self, chunks: pa.StringArray) -> Tokens:
        """Tokenise many chunks per call by concatenating those that start at a safe split point."""
        data, bounds = texts_to_bytes(chunks)
        joins_previous = _safe_split_mask(data)[bounds] & (
            np.diff(bounds, append=0) > 1
        )
        joins_previous[::_CHUNKS_PER_CALL] = False
        ids, _ = self._encode_whole(bytes_to_texts(data, bounds[~joins_previous]))
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds, side="right"
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag whitespace bytes followed by a byte that cannot start a whitespace character.

    The mask has one extra entry for the end of the data.
    """
    is_word_start = np.arange(256) > 0x20
    is_word_start[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(is_whitespace(data[:-1]))
    is_split[spaces] = is_word_start[data[spaces + 1]]
    return is_split


def _filter_ends_after_letters(data: np.ndarray) -> np.ndarray:
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return punctuation[data[punctuation - 1] - ord("a") <= ord("z") - ord("a")]
