"""Build training sequences from documents: tokenise, chunk long documents, pack and assemble."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.common.arrays import (
    sizes_to_bounds,
    sizes_to_row_indices,
    concat_ranges,
    to_list_array,
)
from lossrun.llm.common.memory import with_memory_release
from lossrun.llm.common.token_cache import vocabulary_path
from lossrun.llm.common.words import doc_id, slice_batches, sanitize_text
from lossrun.llm.packing.islands import DEFAULT_EVOLUTION, EvolutionConfig, pack_items
from lossrun.llm.packing.tokens import DocumentTokenizer

_PIECE_KEY = ("doc_id", "piece", "length", "ids_crc32")


@dataclass(frozen=True)
class SequenceFormat:
    """Sequences hold at most ``capacity`` token IDs, and ``end_id`` terminates every document."""

    capacity: int = 1024
    end_id: int = 2
    vocabulary: str = "byte_bpe_50k.json"
    vocabulary_dir: str | None = None

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError("the capacity must be at least 1")


DEFAULT_FORMAT = SequenceFormat()


def chunk_documents(
    docs: DataFrame, seq_format: SequenceFormat = DEFAULT_FORMAT, with_ids: bool = False
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Only documents that exceed the capacity are split. The first chunk holds the remainder, and the
    others are full. ``with_ids`` adds the token IDs as an ``ids`` column.
    """
    path = vocabulary_path(seq_format.vocabulary, seq_format.vocabulary_dir)
    capacity = seq_format.capacity
    end_id = seq_format.end_id

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = DocumentTokenizer(path)
        for batch in slice_batches(batches):
            ids, bounds = tokenizer.encode(batch["text"])
            ids, sizes = (
                np.insert(ids, bounds[1:], end_id).astype("<i4"),
                np.diff(bounds) + 1,
            )
            n_chunks = (sizes + capacity - 1) // capacity
            doc_index = sizes_to_row_indices(n_chunks)
            chunk_index = concat_ranges(0, n_chunks)
            ends = sizes[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
            starts = np.maximum(ends - capacity, 0)
            chunk_bounds = sizes_to_bounds(ends - starts)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids_crc32": [
                    zlib.crc32(ids[low:high])
                    for low, high in pairwise(chunk_bounds.tolist())
                ],
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(ids, chunk_bounds)} if with_ids else {})
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(doc_id(), sanitize_text())
    return texts.mapInArrow(
        with_memory_release(chunk_partition),
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def pack_documents(
    docs: DataFrame,
    seq_format: SequenceFormat = DEFAULT_FORMAT,
    config: EvolutionConfig = DEFAULT_EVOLUTION,
) -> DataFrame:
    """Return the sequence layout: ``chunk_documents`` rows with ``sequence_id`` and ``offset``.

    Offsets within a sequence start at 0 and are contiguous. Null or empty text produces only the
    end token. Every row is packed, including rows with a null ID and duplicates, such as those from
    mixing. Other columns are ignored, texts may be any length, and an empty input returns no rows.
    """
    return pack_items(
        chunk_documents(docs, seq_format), _PIECE_KEY, seq_format.capacity, config
    )


def assemble_sequences(
    docs: DataFrame, layout: DataFrame, seq_format: SequenceFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Build a layout's sequences: ``sequence_id``, ``ids``, per-chunk ``doc_ids``, ``offsets``."""
    join_key = F.struct(*_PIECE_KEY).alias("key")
    chunks = (
        chunk_documents(docs, seq_format, with_ids=True)
        .select(join_key, "ids")
        .dropDuplicates(["key"])
    )
    joined = layout.select(join_key, "doc_id", "sequence_id", "offset").join(
        chunks, "key"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return joined.groupBy("sequence_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )
