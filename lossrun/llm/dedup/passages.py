"""Minimizer-based passage splitting, which routes identical word windows to the same shard.

The *anchor* of a window is its minimizer: the minimum hash of the shorter n-grams it contains.
Identical windows therefore have the same anchor regardless of position. A *passage* is a run of
consecutive windows with the same anchor. Everything in this module runs inside tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lossrun.llm.common.arrays import (
    RollingHash,
    sizes_to_bounds,
    interval_coverage_mask,
    from_list_array,
    mix64,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
)
from lossrun.llm.common.exchange import Records
from lossrun.llm.common.words import Words, bytes_to_texts

# Ratio of window length to anchor length. Anchors must be long enough to be rare, but short enough
# to stay the same across many consecutive windows.
WINDOW_PER_ANCHOR = 5


def anchored_passages(batch: pa.RecordBatch, window: int) -> Records:
    """Split whole documents into passages, each shorter than ``2 * window`` words."""
    words = Words(batch["text"])
    rolling_hash = RollingHash(words.hashes())
    anchor_words = -(-window // WINDOW_PER_ANCHOR)
    ngrams_per_window = window - anchor_words + 1
    starts, counts = words.window_starts(window)
    ngram_hashes = rolling_hash.of(
        np.arange(len(words) - anchor_words + 1), anchor_words
    )
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]
    row_indices = sizes_to_row_indices(counts)

    runs = run_bounds(anchors, row_indices)
    n_passages = -(-np.diff(runs) // ngrams_per_window)
    first_windows = runs[:-1].repeat(n_passages) + ngrams_per_window * concat_ranges(
        0, n_passages
    )
    sizes = np.diff(first_windows, append=len(starts)) + window - 1
    fingerprints = rolling_hash.of(starts[first_windows], sizes)
    return _build_passage_records(
        batch,
        words,
        mix64(anchors[first_windows]),
        fingerprints,
        starts[first_windows],
        sizes,
    )


def single_windows(batch: pa.RecordBatch, window: int) -> Records:
    """Return one passage per window in the ``starts``/``sizes`` spans, anchored by its own hash."""
    words = Words(batch["text"])
    starts, ends = _word_spans(batch, words)
    starts = concat_ranges(starts, np.maximum(ends - starts - window + 1, 0))
    hashes = RollingHash(words.hashes()).of(starts, window)
    return _build_passage_records(
        batch, words, hashes, hashes, starts, np.full(len(starts), window)
    )


def extract_span_texts(batch: pa.RecordBatch) -> pa.StringArray:
    """Return the text of each span defined by the ``starts`` and ``sizes`` list columns."""
    words = Words(batch["text"])
    starts, ends = _word_spans(batch, words)
    offsets = np.append(words.starts, len(words.data))
    data = words.data.data
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
    span_bytes = pa.array(
        [data[start:end].tobytes() for start, end in spans], pa.binary()
    )
    return span_bytes.view(pa.string())


def remove_spans(batch: pa.RecordBatch) -> pa.StructArray:
    """Return each ``text`` with its spans removed, along with ``n_words`` and ``n_removed``.

    The whitespace following a removed word is also removed.
    """
    words = Words(batch["text"])
    starts, ends = _word_spans(batch, words)
    is_removed = interval_coverage_mask(starts, ends, len(words))
    row_indices = sizes_to_row_indices(words.counts)
    runs = run_bounds(is_removed, row_indices)
    run_starts = runs[:-1][is_removed[runs[:-1]]]
    run_ends = runs[1:][is_removed[runs[:-1]]]
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends],
        text_ends[row_indices[run_starts]],
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    texts = bytes_to_texts(
        words.data[keep_mask], sizes_to_bounds(row_sums(keep_mask, words.text_bounds))
    )
    columns = [texts, words.counts, row_sums(is_removed, words.bounds)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _word_spans(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Convert the ``starts`` and ``sizes`` list columns to start and end indices into ``words``."""
    starts, bounds = from_list_array(batch["starts"])
    row_indices = sizes_to_row_indices(np.diff(bounds))
    starts = starts + words.bounds[row_indices]
    ends = starts + from_list_array(batch["sizes"])[0]
    doc_ends = words.bounds[row_indices + 1]
    return np.minimum(starts, doc_ends), np.minimum(ends, doc_ends)


def _build_passage_records(
    batch: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> Records:
    row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    return {
        "key": (anchors >> 1).view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "fingerprint": fingerprints.view(np.int64),
        "start": (starts - words.bounds[row_indices]).astype(np.int32),
        "size": sizes.astype(np.int32),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
