"""Exact top-k inner product search over a vector-approximation file (VA-file).

Each vector component is quantised to the index of the cell it falls in. The cell edges bound a
vector's score, so a search scans the compact approximations, then reads exact vectors in descending
order of upper bound until no unread vector can enter the top k (Weber, Schek and Blott,
"A quantitative analysis and performance study for similarity-search methods", 1998).

Only the approximations are shuffled. The exact vectors stay in one file per shard, from which a
search reads only the pages it needs. Vectors are fixed-point, so scores are exact integers and
ties are unaffected by rounding.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.files import SharedPath
from lossrun.llm.common import task_files
from lossrun.llm.common.arrays import (
    from_list_array,
    sizes_to_row_indices,
    concat_ranges,
    to_list_array,
)
from lossrun.llm.common.exchange import group_by_shard, compute_shard_count
from lossrun.llm.common.joins import materialize
from lossrun.runtime import new_scratch_path

# Target component count per index shard and per query block. A task searches one such pair.
COMPONENTS_PER_BLOCK = 1_000_000

# Maximum number of (query, vector) pairs whose score bounds are computed at a time.
MAX_BOUNDS_PER_BATCH = 2_000_000

# Number of exact vectors read per query in each step, and the page size used to fetch them.
READS_PER_STEP = 32
PAGE_BYTES = 8192

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def to_fixed_point(
    df: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component ``x`` quantised to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_valid = F.isnotnull(id_column) & F.forall(vector, lambda x: F.abs(x) < math.inf)
    return df.filter(is_valid).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * float(scale))).alias("vector"),
    )


def build_approximation_index(
    vectors: DataFrame, bits: int = 6, folder: str | None = None
) -> DataFrame:
    """Index fixed-point vectors using ``2 ** bits`` equal-frequency cells per dimension.

    Each output row is one shard: its ids, cell edges, one byte per component and the path to its
    exact vectors. Exact vectors are written to a new subdirectory of ``folder``, or by default to
    scratch space that lasts as long as the application. Rows are deduplicated by id.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    spark = vectors.sparkSession
    output_dir = f"{SharedPath(spark, folder or new_scratch_path(spark)).uri()}/{uuid.uuid4().hex}"

    def build_shard(rows: pa.Table) -> pa.Table:
        ids, first_idx = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        exact_vectors = _as_matrix(rows["vector"])[first_idx]
        edges = np.sort(exact_vectors, axis=0)[
            np.linspace(0, len(ids) - 1, 2**bits + 1).astype(int)
        ]
        cells = np.zeros(exact_vectors.shape, np.uint8)
        for dim in range(exact_vectors.shape[1]):
            cells[:, dim] = np.searchsorted(
                edges[1:-1, dim], exact_vectors[:, dim], side="right"
            )
        exact_file = f"{output_dir}/{rows['shard'][0].as_py():06d}.vectors"
        with task_files.create(exact_file) as stream:
            stream.write(exact_vectors.astype("<i8").tobytes())
        arrays = {"ids": ids, "edges": edges.ravel()}
        list_columns = {
            name: to_list_array(flat, np.array([0, len(flat)]))
            for name, flat in arrays.items()
        }
        shard_columns = {"shard": rows["shard"][:1], "cells": [cells.tobytes()]}
        return pa.table(shard_columns | list_columns | {"exact_file": [exact_file]})

    n_shards = compute_shard_count(
        spark, _component_count(vectors), COMPONENTS_PER_BLOCK
    )
    sharded_df = vectors.select(
        "vec_id", "vector", _hash_partition_id("vec_id", n_shards).alias("shard")
    )
    schema = (
        "shard int, cells binary, ids array<long>, edges array<long>, exact_file string"
    )
    return materialize(
        group_by_shard(sharded_df, n_shards).applyInArrow(build_shard, schema)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, exclude_own: bool = True
) -> DataFrame:
    """Find the ``k`` highest-scoring vectors per query in an index from ``build_approximation_index``.

    Queries must also be fixed-point vectors. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and ``score``, with ties going to the smaller id and fewer rows if there are fewer than ``k``
    vectors. With ``exclude_own``, a query never matches the vector with the same id. Shorter
    vectors are zero-padded, queries are deduplicated by id, and scores saturate at the int64
    limits. An empty index or query set returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, first_idx = np.unique(block["vec_id"].to_numpy(), return_index=True)
        results = [np.zeros((3, 0), np.int64)]
        if shard.num_rows:
            scanner = ShardScanner(shard)
            query_vectors = _as_matrix(block["vector"])[first_idx]
            batch_size = scanner.queries_at_once()
            for start in range(0, len(query_vectors), batch_size):
                batch = slice(start, start + batch_size)
                results.append(
                    scanner.best(query_ids[batch], query_vectors[batch], k, exclude_own)
                )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))

    index = materialize(index)
    queries = materialize(queries.select("vec_id", "vector"))
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    n_blocks = max(1, math.ceil(_component_count(queries) / COMPONENTS_PER_BLOCK))
    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    blocks = queries.withColumn(
        "block", _hash_partition_id("vec_id", n_blocks)
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard_id))))
    candidates_df = (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class PagedVectorReader:
    """Reads exact vectors from a shard's file, fetching each page lazily on first access."""

    def __init__(self, path: str, n_vectors: int, n_dims: int) -> None:
        self._location, self._row_bytes = path, 8 * n_dims
        self._vectors = np.empty((n_vectors, n_dims), np.int64)
        self._page_rows = math.ceil(PAGE_BYTES / max(1, self._row_bytes))
        self.fetched = np.zeros(math.ceil(n_vectors / self._page_rows), bool)

    def take(self, rows: np.ndarray) -> np.ndarray:
        pages = rows // self._page_rows
        missing_pages = np.unique(pages[~self.fetched[pages]])
        if len(missing_pages) and self._row_bytes:
            with task_files.open_file(self._location) as file:
                for page_run in np.split(
                    missing_pages, np.flatnonzero(np.diff(missing_pages) > 1) + 1
                ):
                    start_row = int(page_run[0]) * self._page_rows
                    buffer = self._vectors[
                        start_row : start_row + len(page_run) * self._page_rows
                    ]
                    raw_bytes = file.read_at(buffer.nbytes, start_row * self._row_bytes)
                    buffer[:] = np.frombuffer(raw_bytes, "<i8").reshape(buffer.shape)
            self.fetched[missing_pages] = True
        return self._vectors[rows]


class ShardScanner:
    """Searches a single shard (one row) of an approximation index."""

    def __init__(self, shard: pa.Table) -> None:
        self.ids = from_list_array(shard["ids"])[0]
        cells = np.frombuffer(shard["cells"][0].as_buffer(), np.uint8)
        self.width = len(cells) // len(self.ids)
        self.exact = PagedVectorReader(
            shard["exact_file"][0].as_py(), len(self.ids), self.width
        )
        cells = cells.reshape(len(self.ids), self.width)
        edges = from_list_array(shard["edges"])[0].astype(np.float64)
        lower_edge_idx = cells.astype(np.int64) * self.width + np.arange(self.width)
        low = edges[lower_edge_idx]
        high = edges[lower_edge_idx + self.width]
        # Widen the cells slightly so the bounds hold despite floating-point rounding.
        margin = (self.width + 4) * np.finfo(float).eps * np.maximum(-low, high)
        self.middle = (low + high) / 2
        self.radius = (high - low) / 2 + margin

    def queries_at_once(self) -> int:
        return max(
            1, MAX_BOUNDS_PER_BATCH // max(len(self.ids), READS_PER_STEP * self.width)
        )

    def best(
        self, ids: np.ndarray, queries: np.ndarray, k: int, exclude_own: bool
    ) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query ids, vector ids and scores."""
        queries = np.pad(queries, ((0, 0), (0, self.width)))[:, : self.width]
        estimates = queries @ self.middle.T
        max_error = np.abs(queries.astype(float)) @ self.radius.T
        if exclude_own:
            estimates[ids[:, None] == self.ids] = -np.inf
        upper_bounds = estimates + max_error
        candidates = _select_candidates(estimates - max_error, upper_bounds, k)

        sentinel_row = len(self.ids)
        rows = np.full((len(ids), k), sentinel_row)
        scores = np.full((len(ids), k), _LOWEST)
        active_queries = np.arange(len(ids))
        for start in range(0, candidates.shape[1], READS_PER_STEP):
            next_upper_bound = upper_bounds[
                active_queries, candidates[active_queries, start]
            ]
            can_enter_top_k = (
                np.maximum(next_upper_bound, _LOWEST) >= scores[active_queries, -1]
            )
            active_queries = active_queries[can_enter_top_k]
            if not len(active_queries):
                break
            batch_rows = candidates[active_queries, start : start + READS_PER_STEP]
            excluded = np.isneginf(upper_bounds[active_queries[:, None], batch_rows])
            batch_scores = np.where(
                excluded,
                _LOWEST,
                self.exact_scores(queries[active_queries], batch_rows),
            )
            all_rows = np.hstack(
                [rows[active_queries], np.where(excluded, sentinel_row, batch_rows)]
            )
            all_scores = np.hstack([scores[active_queries], batch_scores])
            top_k_idx = np.lexsort((all_rows, ~all_scores))[:, :k]
            rows[active_queries] = np.take_along_axis(all_rows, top_k_idx, 1)
            scores[active_queries] = np.take_along_axis(all_scores, top_k_idx, 1)
        is_match = rows != sentinel_row
        return np.stack(
            [ids[np.nonzero(is_match)[0]], self.ids[rows[is_match]], scores[is_match]]
        )

    def exact_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = self.exact.take(rows)
        float_scores = np.einsum(
            "qd,qrd->qr", queries.astype(float), vectors.astype(float)
        )
        int_scores = np.einsum("qd,qrd->qr", queries, vectors)
        return np.select(
            [float_scores >= _HIGHEST, float_scores <= _LOWEST],
            [_HIGHEST, _LOWEST],
            int_scores,
        )


def _select_candidates(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's candidate rows in descending order of upper bound.

    A row is a candidate if its upper bound reaches the query's ``k``-th highest lower bound. Every
    query gets as many rows as the query with the most candidates.
    """
    kth = -min(k, lower_bounds.shape[1])
    threshold = np.minimum(np.partition(lower_bounds, kth, axis=1)[:, [kth]], _HIGHEST)
    n_candidates = np.count_nonzero(
        np.maximum(upper_bounds, _LOWEST) >= threshold, axis=1
    ).max()
    rows = np.argpartition(upper_bounds, -n_candidates, axis=1)[:, -n_candidates:]
    return np.take_along_axis(
        rows, np.argsort(-np.take_along_axis(upper_bounds, rows, 1), axis=1), 1
    )


def _as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, bounds = from_list_array(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[sizes_to_row_indices(lengths), concat_ranges(0, lengths)] = components
    return matrix


def _component_count(vectors: DataFrame) -> int:
    """Count the components, including ids, with every vector padded to the maximum length."""
    return vectors.agg(F.count("*") * (F.max(F.size("vector")) + 1)).first()[0] or 0


def _hash_partition_id(id_column: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_column), n_partitions).cast("int")
