"""Word splitting for Spark columns and Arrow arrays.

A word is a maximal run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.common.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Approximate amount of text a task processes at a time, which limits its working memory.
SLICE_BYTES = 2 * 1024 * 1024

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their shard count."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Iterate over index ranges of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(run_bounds(sizes_to_bounds(sizes)[:-1] // SLICE_BYTES).tolist())


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"]):
            yield batch[start:end]


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_texts(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of ``texts_to_bytes``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Texts must be valid UTF-8."""
    utf32_bytes = texts_to_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_bounds(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


class Words:
    """The words of a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds the word offsets of each text and ``text_bounds`` its byte offsets. Every text
    in ``data`` is followed by a newline.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False) -> None:
        """Split ``texts`` into words. ``lower_case`` applies to ASCII letters only."""
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.ascii_lower(texts) if lower_case else texts
        self.data, self.text_bounds = texts_to_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self._white = is_whitespace(self.data)
        boundaries = np.flatnonzero(np.diff(self._white, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.StringArray:
        return bytes_to_texts(
            self.data[~self._white], sizes_to_bounds(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        n_extra = (ends - starts - 1) // 8
        chunk_hashes = hash_chunks(
            np.repeat(starts, n_extra) + 8 * concat_ranges(1, n_extra),
            np.repeat(ends, n_extra),
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_bounds(n_extra)[:-1]
        )
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts
