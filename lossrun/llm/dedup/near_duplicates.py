"""Near-duplicate clustering using an exact n-gram Jaccard similarity join over parity sketches.

1. Shuffle the blocking keys of all sketch blocks. Only documents that share enough keys are
   candidates, and only their shingles are stored or shuffled.
2. Map identical shingle sets to the one with the smallest id and exclude them from later steps.
3. Bucket the sets by key, and merge buckets with the same minimum id into a *candidate group* (the
   ``circle`` column). Any two similar sets share a group, and each set belongs to few groups.
4. Find edges within each group by shared key, then Hamming distance, then exact comparison. A large
   group is first processed in small overlapping tiles, which connects a dense cluster at linear
   cost. Only the sets outside its largest component are then compared with all of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.common.arrays import (
    from_list_array,
    concat_ranges,
    run_bounds,
    to_list_array,
)
from lossrun.llm.common.exchange import (
    Records,
    take_records,
    find_duplicate_key_records,
)
from lossrun.llm.common.joins import (
    join_as_struct,
    materialize,
    with_group_aggregates,
    exclude_documents,
)
from lossrun.llm.common.memory import with_memory_release, with_group_memory_release
from lossrun.llm.common.words import doc_id, slice_batches, total_text_bytes
from lossrun.llm.dedup.components import connected_components
from lossrun.llm.dedup.sketches import (
    BOTH,
    FOUND,
    LOOKS,
    SimilarityConfig,
    Tile,
    compute_block_keys,
    compute_shingle_sets,
)
from lossrun.operators.joins import join_lookup

DEFAULT_SIMILARITY = SimilarityConfig()

# Target load per tile when splitting candidate groups: small for the initial pass, large for the
# exhaustive pass. A set's load is its size plus ``SET_LOAD_OVERHEAD``.
SMALL_TILE_LOAD = 64_000
LARGE_TILE_LOAD = 1_000_000
SET_LOAD_OVERHEAD = 500

# Used to size the shuffle: keys per byte of text, before scaling by the odds against a shared
# shingle (1 / threshold - 1).
_KEYS_PER_BYTE = 0.3


def cluster_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable through pairs of similar texts; no similar pair
    is missed. ASCII letters are lowercased, and shingles are compared by 64-bit hashes. Texts that
    are null or contain no words have no shingles and match nothing. Rows with the same id produce
    one row, and rows with a null id are dropped. Other columns are ignored, texts may be of any
    length, and empty input produces empty output.
    """
    texts_df = docs_df.select(doc_id(), "text").dropna(subset="doc_id")
    keys_df = materialize(_compute_blocking_keys(texts_df, similarity))
    sets_df = materialize(
        _candidate_shingle_sets(
            texts_df, keys_df.filter(F.size("keys") > 0), similarity
        )
    )

    min_id_agg = {"original": (F.min, "doc_id")}
    canonical_map_df = with_group_aggregates(
        sets_df.drop("shingles"), ["fingerprint"], ["doc_id"], min_id_agg
    )
    canonical_map_df = materialize(canonical_map_df.drop("fingerprint"))
    members_df = materialize(
        _build_candidate_groups(
            canonical_map_df.filter(F.col("doc_id") == F.col("original"))
        )
    )

    tiles_df = _assign_initial_tiles(members_df)
    components_df = connected_components(
        _find_similarity_edges(tiles_df, sets_df, similarity)
    )
    tiles_df = materialize(_assign_exhaustive_tiles(members_df, components_df))
    if tiles_df.count():
        components_df = connected_components(
            components_df.union(_find_similarity_edges(tiles_df, sets_df, similarity))
        )

    component_lookup_df = components_df.withColumnRenamed("doc_id", "original")
    clusters_df = join_lookup(
        canonical_map_df["doc_id", "original"],
        component_lookup_df,
        ["original"],
        ["doc_id"],
    )
    component_id = F.coalesce("component_id", "original", "doc_id").alias(
        "component_id"
    )
    return keys_df.join(clusters_df, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster, preserving all columns."""
    clusters_df = cluster_near_duplicates(docs_df, similarity)
    return exclude_documents(
        docs_df, clusters_df.filter(F.col("doc_id") != F.col("component_id"))
    )


def _compute_blocking_keys(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's ``n_shingles`` and the blocking ``keys`` used to find candidates."""

    def extract_keys(batch: pa.RecordBatch) -> Records:
        shingles, bounds = compute_shingle_sets(batch["text"], similarity.shingle_words)
        blocks = compute_block_keys(shingles, bounds, similarity)
        # Add a sentinel key in its own band so that every document's size reaches the output.
        ones = np.ones(len(batch), np.int8)
        sentinels = {
            "key": -ones,
            "set": np.arange(len(batch)),
            "band": 0 * ones,
            "spare": ones,
        }
        records = {
            name: np.append(values, sentinels[name]) for name, values in blocks.items()
        }
        documents = {
            "doc_id": batch["doc_id"].to_numpy(),
            "size": np.diff(bounds).astype(np.int32),
        }
        return take_records(documents, records.pop("set")) | records

    def drop_redundant_keys(shared_keys: Records) -> Records:
        shared_keys = take_records(
            shared_keys, np.lexsort((shared_keys["band"], shared_keys["doc_id"]))
        )
        n_shared = np.diff(run_bounds(shared_keys["doc_id"], shared_keys["band"]))
        is_needed = (
            concat_ranges(0, n_shared)
            < n_shared.repeat(n_shared) - shared_keys["spare"]
        )
        return take_records(shared_keys, is_needed | (shared_keys["band"] == 0))

    n_keys = (
        _KEYS_PER_BYTE
        * total_text_bytes(texts_df)
        * max(1 / similarity.threshold - 1, 0.05)
    )
    fields = {"band": "byte", "spare": "int", "size": "int"}
    return find_duplicate_key_records(
        texts_df, extract_keys, fields, n_keys, drop_redundant_keys
    ).select(
        "doc_id",
        F.col("size")[0].cast("long").alias("n_shingles"),
        F.array_remove("key", -1).alias("keys"),
    )


def _candidate_shingle_sets(
    texts_df: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            shingle_sets = (
                shingles[start:end] for start, end in pairwise(bounds.tolist())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "keys": batch["keys"],
                    "load": np.diff(bounds) + SET_LOAD_OVERHEAD,
                    "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "shingles": to_list_array(shingles.view(np.int64), bounds),
                }
            )

    schema = "doc_id long, keys array<long>, load long, fingerprint binary, shingles array<long>"
    joined_df = join_as_struct(texts_df, candidates_df, "suspect", "inner").select(
        "doc_id", "text", "suspect.keys"
    )
    sets_df = joined_df.dropDuplicates(["doc_id"]).mapInArrow(
        with_memory_release(shingle_batches), schema
    )
    return sets_df.filter(F.size("shingles") > 0)


def _build_candidate_groups(sets_df: DataFrame) -> DataFrame:
    """Return one row per group member, with its ``keys`` in that group and the ``circle_load``."""
    postings_df = sets_df.select("doc_id", "load", F.explode("keys").alias("key"))
    id_range_aggs = {"circle": (F.min, "doc_id"), "latest": (F.max, "doc_id")}
    members_df = materialize(
        with_group_aggregates(postings_df, ["key"], ["doc_id"], id_range_aggs)
        .filter(F.col("circle") != F.col("latest"))
        .groupBy("circle", "doc_id", "load")
        .agg(F.collect_set("key").alias("keys"))
    )
    return with_group_aggregates(
        members_df, ["circle"], ["doc_id"], {"circle_load": (F.sum, "load")}
    )


def _assign_initial_tiles(members_df: DataFrame) -> DataFrame:
    """Assign each small group to one tile; hash-partition large ones twice with different seeds."""
    n_tiles = F.ceil(F.col("circle_load") / SMALL_TILE_LOAD)
    tile_ids = F.array(
        _hash_partition_id(n_tiles),
        F.when(n_tiles > 1, n_tiles + _hash_partition_id(n_tiles, seed=1)),
    )
    return members_df.withColumns(
        {
            "tile": F.explode(F.array_compact(tile_ids)),
            "role": F.lit(BOTH),
            "label": F.col("doc_id"),
        }
    )


def _assign_exhaustive_tiles(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Tile large groups so each set outside the largest component is paired with every member."""
    labelled_df = materialize(
        members_df.filter(F.col("circle_load") > SMALL_TILE_LOAD)
        .join(components_df, "doc_id", "left")
        .withColumn("label", F.coalesce("component_id", "doc_id"))
    )
    group_stats_df = (
        labelled_df.groupBy("circle", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("circle")
        .agg(
            F.max_by("label", "load").alias("main_label"),
            (F.sum("load") - F.max("load")).alias("stray_load"),
        )
        .filter(F.col("stray_load") > 0)
    )
    unresolved_df = join_lookup(
        labelled_df, group_stats_df, ["circle"], ["doc_id"], "inner"
    )
    n_rows = F.ceil(F.col("stray_load") / LARGE_TILE_LOAD)
    n_columns = F.ceil(F.col("circle_load") / LARGE_TILE_LOAD)
    row_tiles = F.sequence(
        _hash_partition_id(n_rows) * n_columns,
        (_hash_partition_id(n_rows) + 1) * n_columns - 1,
    )
    column_tiles = F.sequence(
        _hash_partition_id(n_columns), n_rows * n_columns - 1, n_columns
    )
    probe_df = unresolved_df.filter(F.col("label") != F.col("main_label"))
    return probe_df.withColumns(
        {"tile": F.explode(row_tiles), "role": F.lit(LOOKS)}
    ).union(
        unresolved_df.withColumns(
            {"tile": F.explode(column_tiles), "role": F.lit(FOUND)}
        )
    )


def _hash_partition_id(n_partitions: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("circle", "doc_id", F.lit(seed)), n_partitions)


def _find_similarity_edges(
    tiles_df: DataFrame, sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_tile_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("role")
        shingles, bounds = from_list_array(table["shingles"])
        keys, key_bounds = from_list_array(table["keys"])
        pairs = Tile(shingles.view(np.uint64), bounds, similarity).links(
            [doc_keys.tolist() for doc_keys in np.split(keys, key_bounds[1:-1])],
            table["role"].to_pylist(),
            table["label"].to_numpy(),
        )
        doc_ids = table["doc_id"].to_numpy()
        return pa.table(
            {"doc_id": doc_ids[pairs[:, 0]], "partner_id": doc_ids[pairs[:, 1]]}
        )

    return (
        tiles_df.select("circle", "tile", "role", "label", "doc_id", "keys")
        .hint("shuffle_hash")
        .join(sets_df.select("doc_id", "shingles"), "doc_id")
        .groupBy("circle", "tile")
        .applyInArrow(
            with_group_memory_release(find_tile_edges), "doc_id long, partner_id long"
        )
    )
