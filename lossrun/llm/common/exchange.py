"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

Tasks hold *records* as a dict of equal-length arrays. A *shuffle block* is one row with a ``shard``
id and one list column per field, containing all records in a batch that belong to that shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from lossrun.llm.common.arrays import from_list_array, mix64, run_bounds, to_list_array
from lossrun.llm.common.memory import with_memory_release, with_group_memory_release
from lossrun.llm.common.words import slice_batches

Records = dict[str, np.ndarray]

RECORDS_PER_BATCH = 500_000
RECORDS_PER_SHARD = 500_000


def compute_shard_count(
    spark: SparkSession, total_load: float, load_per_shard: float
) -> int:
    """Return a shard count large enough to cap the load per shard and use all cores."""
    return max(
        math.ceil(total_load / load_per_shard), spark.sparkContext.defaultParallelism
    )


def group_by_shard(df: DataFrame, n_shards: int, *sort_cols: str) -> GroupedData:
    """Group rows by ``shard`` with one partition per shard, avoiding hash partitioning skew."""
    partitioned_df = df.repartitionById(n_shards, "shard")
    return partitioned_df.sortWithinPartitions("shard", *sort_cols).groupBy("shard")


def assign_shards(values: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(values.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )


def take_records(records: Records, indexer: np.ndarray | slice) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def coalesce_batches(
    batches: Iterable[Records], min_size: int = RECORDS_PER_BATCH
) -> Iterator[Records]:
    """Merge consecutive batches to hold at least ``min_size`` records; the last may be smaller."""
    buffer: list[Records] = []
    n_buffered = 0
    for records in batches:
        buffer.append(records)
        n_buffered += next(iter(records.values())).shape[-1]
        if n_buffered >= min_size:
            merged = _concat_records(buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield _concat_records(buffer)


def pack_shuffle_blocks(records: Records, shards: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shards, kind="stable")
    return _group_by_sorted_key(
        "shard", shards[order].astype(np.int32), take_records(records, order)
    )


def unpack_shuffle_blocks(blocks: pa.Table) -> Records:
    return {
        name: from_list_array(blocks[name])[0]
        for name in blocks.column_names
        if name != "shard"
    }


def find_duplicate_key_records(
    docs: DataFrame,
    extract: Callable[[pa.RecordBatch], Records],
    fields: dict[str, str],
    expected_records: float,
    select: Callable[[Records], Records] = dict,
) -> DataFrame:
    """Extract records from the documents and keep those whose key occurs more than once.

    ``extract`` returns records with the 64-bit fields ``key`` and ``doc_id`` plus the additional
    ``fields``, a mapping of names to SQL types. Records with a negative key are always kept.
    ``select`` may filter the result further; it receives all kept records of a document together,
    sorted by unsigned key.

    Returns one row per document with a kept record: ``doc_id`` and a list column per other field.

    Keys duplicated within a batch need no global check. Their records are partitioned by
    ``doc_id``, and only one marker is sent to the key's shard, so hot keys do not cause skew.
    """
    n_shards = compute_shard_count(
        docs.sparkSession, expected_records, RECORDS_PER_SHARD
    )
    array_fields_ddl = ", ".join(
        f"{name} array<{sql_type}>"
        for name, sql_type in {"key": "long", **fields}.items()
    )
    block_schema = f"shard int, {array_fields_ddl}, doc_id array<long>"
    field_names = ["key", *fields, "doc_id"]

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_batches(map(extract, slice_batches(batches))):
            keys = records["key"]
            is_duplicate = _is_duplicate(keys)
            duplicate_idx = np.flatnonzero(is_duplicate & (keys >= 0))
            marker_idx = duplicate_idx[
                np.unique(keys[duplicate_idx], return_index=True)[1]
            ]
            partition_keys = np.where(
                is_duplicate | (keys < 0), records["doc_id"], keys
            )
            output = {
                name: np.append(records[name], records[name][marker_idx])
                for name in field_names
            }
            output["settled"] = np.append(
                is_duplicate | (keys < 0), np.zeros(len(marker_idx), bool)
            )
            output["marker"] = np.arange(len(output["key"])) >= len(keys)
            yield pack_shuffle_blocks(
                output,
                assign_shards(np.append(partition_keys, keys[marker_idx]), n_shards),
            )

    def keep_duplicates(blocks: pa.Table) -> pa.Table:
        records = unpack_shuffle_blocks(blocks)
        keep_mask = (
            records.pop("settled") | _is_duplicate(records["key"])
        ) & ~records.pop("marker")
        records = take_records(records, keep_mask)
        return pa.table(
            pack_shuffle_blocks(records, assign_shards(records["doc_id"], n_shards))
        )

    def group_by_document(blocks: pa.Table) -> pa.Table:
        records = unpack_shuffle_blocks(blocks)
        order = np.lexsort((records["key"].view(np.uint64), records["doc_id"]))
        records = select(take_records(records, order))
        return pa.table(_group_by_sorted_key("doc_id", records.pop("doc_id"), records))

    # Shard assignment depends on batch boundaries, so a retried task must see the same row order.
    sorted_df = docs.sortWithinPartitions("doc_id")
    flagged_block_schema = (
        f"{block_schema}, settled array<boolean>, marker array<boolean>"
    )
    blocks_df = sorted_df.mapInArrow(
        with_memory_release(partition_records), flagged_block_schema
    )
    duplicates_df = group_by_shard(blocks_df, n_shards).applyInArrow(
        with_group_memory_release(keep_duplicates), block_schema
    )
    doc_shards = group_by_shard(duplicates_df, n_shards)
    return doc_shards.applyInArrow(
        with_group_memory_release(group_by_document), f"doc_id long, {array_fields_ddl}"
    )


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys, copy=False).duplicated(keep=False).to_numpy()


def _concat_records(batches: list[Records]) -> Records:
    return {name: np.hstack([batch[name] for batch in batches]) for name in batches[0]}


def _group_by_sorted_key(
    key_name: str, sorted_keys: np.ndarray, records: Records
) -> pa.RecordBatch:
    bounds = run_bounds(sorted_keys)
    list_columns = {
        field: to_list_array(values, bounds) for field, values in records.items()
    }
    return pa.record_batch({key_name: sorted_keys[bounds[:-1]], **list_columns})
