"""Counts on the surface of texts, taken inside tasks: words, symbols, repetition and script."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lossrun.llm.common.arrays import (
    RollingHash,
    interval_coverage_mask,
    sizes_to_row_indices,
    row_sums,
)
from lossrun.llm.common.words import Words, texts_to_code_points, bytes_to_texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

SURFACE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Unicode scripts that are told apart. Other letters count as "Other", and no letters as "None".
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Katakana",
    "Latin",
    "Tamil",
    "Telugu",
    "Thai",
)
NO_SCRIPT = "None"

# Unicode has no letters from this code point on.
_LETTER_CODE_POINT_LIMIT = 0x40000


def compute_surface_counts(words: Words) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    symbols = np.flatnonzero(is_symbol[words.data])
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            pc.utf8_length(words.strings()).to_numpy(), words.bounds
        ),
        "n_symbols": np.diff(np.searchsorted(symbols, words.text_bounds)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    lines = (
        bytes_to_texts(words.data, line_bounds).dictionary_encode().indices.to_numpy()
    )
    lines_of_texts = np.searchsorted(line_bounds, words.text_bounds)
    seen = (
        pd.Series(sizes_to_row_indices(np.diff(lines_of_texts)) << 32 | lines)
        .duplicated()
        .to_numpy()
    )
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    return row_sums(seen & has_word, lines_of_texts)


def _count_repeated_words(words: Words) -> np.ndarray:
    """How many words lie in a window that their text holds more than once."""
    starts, counts = words.window_starts(REPEAT_WINDOW)
    windows = RollingHash(words.hashes()).of(starts, REPEAT_WINDOW)
    in_own_text = pd.Series(windows + sizes_to_row_indices(counts).view(np.uint64))
    repeated = starts[in_own_text.duplicated(keep=False).to_numpy()]
    return row_sums(
        interval_coverage_mask(repeated, repeated + REPEAT_WINDOW, len(words)),
        words.bounds,
    )


class ScriptDetector:
    """Names the script to which most letters of a text belong."""

    def __init__(self) -> None:
        self._names = pa.array([NO_SCRIPT, "Other", *SCRIPTS])
        self._script_of = np.zeros(_LETTER_CODE_POINT_LIMIT + 1, np.uint8)
        every_character = "".join(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
        classes = [r"\p{L}", *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in SCRIPTS)]
        for number, letters in enumerate(classes, 1):
            for run in regex.finditer(f"{letters}+", every_character, regex.VERSION1):
                self._script_of[run.start() : run.end()] = number

    def scripts(self, texts: pa.Array) -> pa.Array:
        points, bounds = texts_to_code_points(texts)
        scripts = self._script_of.take(points, mode="clip")
        letters = np.zeros((len(texts), len(self._names)), np.int64)
        for number in np.flatnonzero(np.bincount(scripts)[1:]) + 1:
            letters[:, number] = row_sums(scripts == number, bounds)
        return self._names.take(letters.argmax(axis=1))
