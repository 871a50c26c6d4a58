"""Score documents with a stored n-gram model.

The model grows with its corpus, so it is not broadcast. Instead, n-grams are shuffled to the task
that memory-maps their shard's file, and only per-document sums are shuffled back.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.files import SharedPath
from lossrun.functions.bins import integer_divide
from lossrun.llm.common.arrays import row_sums, run_bounds
from lossrun.llm.common.exchange import (
    Records,
    group_by_shard,
    unpack_shuffle_blocks,
    take_records,
    coalesce_batches,
    compute_shard_count,
    assign_shards,
    pack_shuffle_blocks,
)
from lossrun.llm.common.task_files import create, open_file
from lossrun.llm.common.words import doc_id, slice_batches, total_text_bytes
from lossrun.llm.lm import parcels
from lossrun.llm.lm.lexicon import BOUNDARY_TOKEN, STEPS_PER_DECADE, Lexicon
from lossrun.llm.lm.trie import Trie

LEXICON_FILE = "lexicon.npz"

# Unigram scores are summed as fixed-point integers, so the result is independent of summation order.
_BASE_FIXED_POINT_SCALE = 2**32

_SCORE_SUM_COLUMNS = ("doc_id", "n_ends", "n_tokens", "n_unknown", "base", "steps")
_TEXT_BYTES_PER_GROUP = 16 * 1024 * 1024


def shard_file_path(location: str, shard: int) -> str:
    return f"{location}/shard-{shard:06d}.trie"


class NgramModel:
    """A model directory with one trie file per shard and a lexicon file that marks it complete."""

    def __init__(
        self, spark: SparkSession, location: str, arrays: dict[str, np.ndarray]
    ) -> None:
        self.location = location
        self.order, self.n_shards, self.n_tokens, self.n_types = arrays[
            "sizes"
        ].tolist()
        self.shared_arrays = spark.sparkContext.broadcast(arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        location = SharedPath(spark, path).uri()
        with open_file(f"{location}/{LEXICON_FILE}") as file:
            return cls(spark, location, dict(np.load(io.BytesIO(file.read()))))

    def save_lexicon(self) -> None:
        np.savez(buffer := io.BytesIO(), **self.shared_arrays.value)
        with create(f"{self.location}/{LEXICON_FILE}") as file:
            file.write(buffer.getvalue())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the log10 probability of the whole text, including the end-of-text token, and
        ``base_score`` is the same under the unigram model. Null text is scored as just that token.
        Rows with the same id produce one row, and rows with a null id are dropped. Other columns
        are ignored, texts may be of any length, and empty input produces empty output.
        """
        broadcast_arrays = self.shared_arrays
        location = self.location
        texts = docs.select(doc_id(), "text").dropna(subset="doc_id")
        n_groups = compute_shard_count(
            docs.sparkSession, total_text_bytes(texts), _TEXT_BYTES_PER_GROUP
        )

        def build_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(broadcast_arrays.value)
            return parcels.compress(
                _build_ngram_lookups(lexicon, batch) for batch in slice_batches(batches)
            )

        def score_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(broadcast_arrays.value)
            for shard, stream in parcels.decompress(batches):
                trie = (
                    _open_trie(shard_file_path(location, shard))
                    if lexicon.n_tokens
                    else None
                )
                for lookups in coalesce_batches(stream):
                    sums = _sum_by_document(
                        _score_ngram_lookups(lexicon, trie, lookups)
                    )
                    yield pack_shuffle_blocks(
                        sums, assign_shards(sums["doc_id"], n_groups)
                    )

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            sums = unpack_shuffle_blocks(partial_sums)
            return pa.table(
                _sum_by_document(take_records(sums, np.argsort(sums["doc_id"])))
            )

        # Rebalance so that a skewed shard's lookups are split across several tasks.
        lookups_df = texts.mapInArrow(build_lookups, parcels.SHUFFLE_BLOCK_SCHEMA).hint(
            "rebalance", "shard"
        )
        array_fields = ", ".join(f"{name} array<long>" for name in _SCORE_SUM_COLUMNS)
        partial_sums_df = lookups_df.sortWithinPartitions("shard").mapInArrow(
            score_lookups, f"shard int, {array_fields}"
        )
        totals_schema = ", ".join(f"{name} long" for name in _SCORE_SUM_COLUMNS)
        totals_df = group_by_shard(partial_sums_df, n_groups).applyInArrow(
            merge_partial_sums, totals_schema
        )
        n_copies = F.col("n_ends")
        return totals_df.select(
            "doc_id",
            integer_divide("n_tokens", n_copies).alias("n_tokens"),
            integer_divide(F.col("n_tokens") - F.col("n_unknown"), n_copies).alias(
                "n_known"
            ),
            (F.col("base") / n_copies / _BASE_FIXED_POINT_SCALE).alias("base_score"),
            (F.col("steps") / n_copies / STEPS_PER_DECADE).alias("score"),
        )


def _open_trie(location: str) -> Trie | None:
    """Open a shard's trie, or return None if its file is empty (the shard has no n-grams)."""
    with open_file(location) as file:
        return Trie(np.frombuffer(file.read_buffer(), "<u8")) if file.size() else None


def _build_ngram_lookups(lexicon: Lexicon, batch: pa.RecordBatch) -> Records:
    ngrams, n_tokens = lexicon.ngrams(batch["text"])
    doc_ids = batch["doc_id"].to_numpy().repeat(n_tokens)
    shards, hot_counts = lexicon.route(ngrams)
    # An n-gram whose suffixes are all hot is scored from the lexicon alone, so it can go to any shard.
    is_fully_hot = hot_counts[-1] > 0
    shards[is_fully_hot] = assign_shards(doc_ids[is_fully_hot], lexicon.n_shards)
    return {"shard": shards, "ngrams": ngrams, "doc_id": doc_ids}


def _score_ngram_lookups(
    lexicon: Lexicon, trie: Trie | None, lookups: Records
) -> Records:
    ngrams = lookups["ngrams"]
    depths, values, counts = (
        trie.look_up(ngrams) if trie else np.zeros((3, ngrams.shape[1]), int)
    )
    hot_counts = lexicon.route(ngrams)[1]
    fallback_indices = np.flatnonzero(depths <= np.count_nonzero(hot_counts, axis=0))
    values[fallback_indices] = lexicon.values(
        ngrams[:, fallback_indices], hot_counts[:, fallback_indices]
    )
    counts = np.maximum(counts, hot_counts[0])
    base_scores = np.rint(
        _BASE_FIXED_POINT_SCALE * np.log10(lexicon.unigram_probability(counts))
    ).astype(np.int64)
    return {
        "doc_id": lookups["doc_id"],
        "n_ends": ngrams[0] == BOUNDARY_TOKEN,
        "n_tokens": np.ones(len(counts), bool),
        "n_unknown": counts == 0,
        "base": base_scores,
        "steps": values,
    }


def _sum_by_document(records: Records) -> Records:
    """Sum each run of consecutive records with the same ``doc_id``."""
    doc_ids = records.pop("doc_id")
    bounds = run_bounds(doc_ids)
    return {"doc_id": doc_ids[bounds[:-1]]} | {
        name: row_sums(records[name], bounds) for name in records
    }
