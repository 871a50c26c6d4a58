"""Language model training: count all n-grams in a corpus and write them as sharded trie files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.files import SharedPath
from lossrun.llm.common.exchange import (
    Records,
    group_by_shard,
    coalesce_batches,
    compute_shard_count,
)
from lossrun.llm.common.joins import materialize
from lossrun.llm.common.task_files import create
from lossrun.llm.common.words import slice_batches, total_text_bytes
from lossrun.llm.lm import parcels
from lossrun.llm.lm.lexicon import (
    BOUNDARY_TOKEN,
    FIRST_RARE_CODE,
    Lexicon,
    build_ngrams,
    iter_suffix_keys,
    hash_tokens,
)
from lossrun.llm.lm.model import LEXICON_FILE, NgramModel, shard_file_path
from lossrun.llm.lm.trie import build_trie
from lossrun.runtime import new_scratch_path

# A suffix is a hot key if it exceeds this fraction of a shard. The number of hot keys is capped.
HOT_SUFFIX_FRACTION = 1 / 16
MAX_HOT_SUFFIXES = 2**19

# Expected number of sampled occurrences of the least frequent hot suffix.
_SAMPLES_PER_HOT_SUFFIX = 256
_BYTES_PER_TOKEN = 6
_TOKENS_PER_COUNT_BATCH = 4_000_000


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    frequent_words: int = 2**19,
    ngrams_per_shard: int = 900_000,
) -> NgramModel:
    """Train an unpruned n-gram model on the ``text`` of every row, including duplicates.

    The model is written to ``folder``, a shared path that must not already contain a model, or to
    scratch space by default. Tasks hold a lookup table of at most ``frequent_words`` words. Rarer
    words are still counted exactly; only their prior strength is taken from the rarest word in the
    table. Null text is treated as empty, and an empty input gives every token probability 1.
    """
    if order < 1 or not 1 <= frequent_words < FIRST_RARE_CODE:
        raise ValueError(
            f"expected a positive order, and fewer than {FIRST_RARE_CODE:,} words"
        )
    spark = docs.sparkSession
    texts = docs.select("text")
    location = SharedPath(spark, folder or new_scratch_path(spark)).uri()
    if SharedPath(spark, f"{location}/{LEXICON_FILE}").exists():
        raise FileExistsError(f"{folder} already holds a model")

    hot_keys = _find_hot_suffixes(texts, order, HOT_SUFFIX_FRACTION * ngrams_per_shard)
    counts = materialize(_count_tokens_and_suffixes(texts, order, hot_keys))
    token_counts = counts.where("is_token")
    hot_suffixes = counts.where("NOT is_token").toArrow()
    n_types, n_tokens = token_counts.agg(F.count("*"), F.sum("count")).first()
    n_shards = compute_shard_count(spark, n_tokens or 0, ngrams_per_shard)
    arrays = _select_frequent_words(token_counts, frequent_words) | {
        "sizes": np.array([order, n_shards, n_tokens or 0, n_types]),
        "hot_keys": hot_suffixes["key"].to_numpy(),
        "hot_counts": hot_suffixes["count"].to_numpy(),
    }
    model = NgramModel(spark, location, arrays)
    _write_tries(texts, model)
    model.save_lexicon()
    return model


def _find_hot_suffixes(texts: DataFrame, order: int, threshold: float) -> np.ndarray:
    """Estimate the hot suffix keys. A sample is enough because they only affect load balancing."""

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for keys in iter_suffix_keys(
                build_ngrams(*hash_tokens(batch["text"]), order)
            ):
                yield pa.record_batch(
                    [*np.unique(keys, return_counts=True)], ["key", "count"]
                )

    threshold = max(
        threshold, order * total_text_bytes(texts) / _BYTES_PER_TOKEN / MAX_HOT_SUFFIXES
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_SUFFIX / threshold)
    sample_counts = texts.sample(fraction, seed=0).mapInArrow(
        count_suffixes, "key long, count long"
    )
    totals = sample_counts.groupBy("key").agg(F.sum("count").alias("count"))
    hot_suffixes = materialize(totals.where(F.col("count") > fraction * threshold))
    return hot_suffixes.limit(MAX_HOT_SUFFIXES).toArrow()["key"].to_numpy()


def _count_tokens_and_suffixes(
    texts: DataFrame, order: int, hot_keys: np.ndarray
) -> DataFrame:
    """Return exact counts of all tokens (by hash) and of the hot suffixes (by key)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_keys)
        hot_counts = np.zeros(len(hot_keys), np.int64)

        def hash_and_count_suffixes(batch: pa.RecordBatch) -> Records:
            hashes, n_tokens = hash_tokens(batch["text"])
            for keys in iter_suffix_keys(build_ngrams(hashes, n_tokens, order)):
                positions = hot_index.get_indexer(keys)
                np.add.at(hot_counts, positions[positions >= 0], 1)
            return {"key": hashes}

        for tokens in coalesce_batches(
            map(hash_and_count_suffixes, slice_batches(batches)),
            _TOKENS_PER_COUNT_BATCH,
        ):
            yield _counts(True, *np.unique(tokens["key"], return_counts=True))
        yield _counts(False, hot_keys[hot_counts > 0], hot_counts[hot_counts > 0])

    partial_counts = texts.mapInArrow(
        count_partition, "is_token boolean, key long, count long"
    )
    return partial_counts.groupBy("is_token", "key").agg(F.sum("count").alias("count"))


def _counts(is_token: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"is_token": np.full(len(keys), is_token), "key": keys, "count": counts}
    )


def _select_frequent_words(
    token_counts: DataFrame, limit: int
) -> dict[str, np.ndarray]:
    """Return the boundary token followed by at most ``limit`` words, by descending count.

    Words with the same count are either all included or all excluded.
    """
    words = token_counts.where(F.col("key") != BOUNDARY_TOKEN)
    # The window stays small: there are fewer than 2 * sqrt(n_tokens) distinct counts.
    cumulative_words = F.sum("n_words").over(
        Window.partitionBy("is_token").orderBy(F.desc("count"))
    )
    histogram = words.groupBy("is_token", "count").agg(F.count("*").alias("n_words"))
    too_rare = histogram.withColumn("as_frequent", cumulative_words).where(
        F.col("as_frequent") > limit
    )
    frequent = words.where(
        F.col("count") > (too_rare.agg(F.max("count")).first()[0] or 0)
    )
    table = frequent.toArrow().sort_by([("count", "descending"), ("key", "ascending")])
    n_texts = (
        token_counts.where(F.col("key") == BOUNDARY_TOKEN)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    return {
        "word_hashes": np.append(BOUNDARY_TOKEN, table["key"].to_numpy()),
        "word_counts": np.append(n_texts, table["count"].to_numpy()),
    }


def _write_tries(texts: DataFrame, model: NgramModel) -> None:
    """Shuffle the n-grams by shard, then build and write each shard's trie in a single task."""
    shared_arrays = model.shared_arrays
    location = model.location

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared_arrays.value)

        def assign_shards(batch: pa.RecordBatch) -> Records:
            ngrams, _ = lexicon.ngrams(batch["text"])
            shards, hot_counts = lexicon.route(ngrams)
            non_hot = np.flatnonzero(hot_counts[-1] == 0)
            return {
                "shard": shards[non_hot],
                "ngrams": ngrams.take(non_hot, 1),
                "doc_id": 0 * non_hot,
            }

        return parcels.compress(map(assign_shards, slice_batches(batches)))

    def write_shard(rows: pa.Table) -> pa.Table:
        lexicon = Lexicon(shared_arrays.value)

        def compute_values(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return lexicon.values(ngrams, np.maximum(counts, lexicon.route(ngrams)[1]))

        trie = np.zeros(0, np.uint64)
        for _, stream in parcels.decompress(rows.drop_null().to_batches()):
            trie = build_trie(
                np.hstack([records["ngrams"] for records in stream]), compute_values
            )
        with create(shard_file_path(location, rows["shard"][0].as_py())) as file:
            file.write(trie)
        return pa.table({"n_bytes": [trie.nbytes]})

    # Add a placeholder row per shard so that empty shards also get a file.
    all_shards = texts.sparkSession.range(model.n_shards).select(
        F.col("id").cast("int")
    )
    blocks = texts.mapInArrow(encode_partition, parcels.SHUFFLE_BLOCK_SCHEMA)
    blocks = blocks.unionByName(all_shards.toDF("shard"), allowMissingColumns=True)
    materialize(
        group_by_shard(blocks, model.n_shards).applyInArrow(write_shard, "n_bytes long")
    )
