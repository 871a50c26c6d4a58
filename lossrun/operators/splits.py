"""Reproducible random splits and samples, and walk-forward folds.

Random order is defined by a seeded hash of the row key, so it does not depend on row order,
partitioning or task retries. Exact split sizes come from hash thresholds found by counting rows
per hash bucket; the rows themselves are never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.bins import integer_divide
from lossrun.functions.numbers import ColumnLike, column
from lossrun.operators.ordering import slice_by_range
from lossrun.runtime import create_local_df, materialise

SPLIT_COL = "split_name"
TRAIN = "train"
EARLY_STOP = "early_stop"
CALIBRATION = "calibration"
TEST = "test"

TRAIN_TEST_RATIOS = {TRAIN: 0.8, TEST: 0.2}
FOUR_WAY_RATIOS = {TRAIN: 0.60, EARLY_STOP: 0.15, CALIBRATION: 0.15, TEST: 0.10}
# Same test rows as TRAIN_TEST_RATIOS, with 20% of the training rows held out for early stopping.
TRAIN_STOP_TEST_RATIOS = {TRAIN: 0.64, EARLY_STOP: 0.16, TEST: 0.2}

MAX_STRATA = 10

# Right shift for each counting pass; a pass resolves the hash bits above its shift.
_HASH_SHIFTS = (52, 40, 28, 16, 4, 0)


def in_split(*names: str) -> Column:
    return F.col(SPLIT_COL).isin(*names)


def collapse_to_train_test(split: ColumnLike = SPLIT_COL) -> Column:
    """Return the split name, relabelling early-stopping rows as training rows."""
    return (
        F.when(column(split) == EARLY_STOP, TRAIN)
        .otherwise(column(split))
        .alias(SPLIT_COL)
    )


def random_split(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float] = TRAIN_TEST_RATIOS,
    target: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add a ``split_name`` column computed by ``build_split_expr``."""
    return df.withColumn(SPLIT_COL, build_split_expr(df, key, shares, target, seed))


def build_split_expr(
    df: DataFrame,
    key: str,
    shares: Mapping[str, float] = TRAIN_TEST_RATIOS,
    target: str | None = None,
    seed: int = 42,
) -> Column:
    """Build an expression that assigns each split its share of the rows, to within one row.

    The split is stratified by ``target`` if it has at most ten distinct values. ``key`` must be
    unique. The key and target columns are scanned several times, so ``df`` should be cheap to
    recompute.
    """
    if min(shares.values()) < 0 or not math.isclose(sum(shares.values()), 1.0):
        raise ValueError(f"shares must be non-negative and add up to 1: {dict(shares)}")
    stratum, sizes = _compute_strata(df, target)
    key_hash = _seeded_hash(key, seed)
    split_ends = {
        (stratum_id, name): math.floor(size * round(cumulative, 12) + 0.5)
        for stratum_id, size in enumerate(sizes)
        for name, cumulative in zip(shares, accumulate(shares.values()))
    }
    boundaries = {
        (stratum_id, end)
        for (stratum_id, _), end in split_ends.items()
        if end < sizes[stratum_id]
    }
    thresholds = _find_hash_thresholds(df, stratum, key_hash, boundaries)
    cases = [
        F.when(
            (stratum == stratum_id)
            & _before(key_hash, thresholds.get((stratum_id, end))),
            name,
        )
        for (stratum_id, name), end in split_ends.items()
    ]
    return F.coalesce(*cases, F.lit(list(shares)[-1]))


def sample_rows(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows (or all, if fewer) without replacement, numbered by ``draw_no``."""
    key_hash = _seeded_hash(key, seed)
    sample_df = slice_by_range(
        df.orderBy(key_hash).limit(size), [], [key_hash]
    ).numbered("draw_no")
    return sample_df.select(F.col("draw_no").cast("int"), *df.columns)


def sample_with_replacement(
    df: DataFrame, key: str, size: int, seed: int = 42
) -> DataFrame:
    """Sample ``size`` rows (at most the row count) with replacement, numbered by ``draw_no``."""
    df = materialise(df)
    n_rows = df.count()
    index_matrix = np.random.default_rng(seed).integers(
        max(n_rows, 1), size=(min(size, n_rows), 1)
    )
    return sample_by_index_matrix(df, key, index_matrix, "draw_no", seed)


def sample_by_index_matrix(
    df: DataFrame,
    key: str,
    index_matrix: np.ndarray,
    sample_id_col: str,
    seed: int = 42,
) -> DataFrame:
    """Sample one row per entry of ``index_matrix``.

    ``sample_id_col`` holds the entry's 1-based matrix row number. Equal entries map to the same
    row and distinct entries to distinct rows, so the matrix determines how the samples overlap.
    Only one row per distinct entry is ever selected and numbered.
    """
    unique_indices, inverse = np.unique(index_matrix, return_inverse=True)
    sample_ids = np.indices(index_matrix.shape)[0]
    draws = zip((sample_ids.ravel() + 1).tolist(), (inverse.ravel() + 1).tolist())
    draws_df = create_local_df(df.sparkSession, draws, f"{sample_id_col} int, _lot int")
    sample_df = sample_rows(df, key, len(unique_indices), seed).withColumnRenamed(
        "draw_no", "_lot"
    )
    return F.broadcast(draws_df).join(sample_df, "_lot").drop("_lot")


def walk_forward_blocks(
    df: DataFrame, order_cols: Sequence[str], n_folds: int = 3
) -> DataFrame:
    """Add ``block_no``, dividing the rows into ``n_folds + 1`` equal blocks by ``order_cols``.

    Any remainder goes to the last block.
    """
    if n_folds < 2:
        raise ValueError(
            f"walk-forward validation needs at least 2 folds, not {n_folds}"
        )

    def assign_block(position: Column, n_rows: Column) -> Column:
        block_size = F.nullifzero(integer_divide(n_rows, F.lit(n_folds + 1)))
        return (F.least(integer_divide(position, block_size), F.lit(n_folds)) + 1).cast(
            "int"
        )

    return slice_by_range(df, [], order_cols).binned("block_no", assign_block)


def assign_fold_split(fold: Column | int) -> Column:
    """Return a block's split in ``fold``: fold k trains on blocks 1 to k and tests on k + 1."""
    block_no = F.col("block_no")
    return (
        F.when(block_no <= fold, TRAIN)
        .when(block_no == fold + 1, TEST)
        .otherwise("unused")
    )


def _seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def _before(key_hash: Column, threshold: int | None) -> Column:
    return F.lit(True) if threshold is None else key_hash < threshold


def _compute_strata(df: DataFrame, target: str | None) -> tuple[Column, list[int]]:
    """Return an expression for each row's stratum ID, and the row count of each stratum."""
    if target is not None:
        counts = df.groupBy(target).count().limit(MAX_STRATA + 1).collect()
        if 0 < len(counts) <= MAX_STRATA:
            cases = [
                F.when(F.col(target).eqNullSafe(value), stratum_id)
                for stratum_id, (value, _) in enumerate(counts)
            ]
            return F.coalesce(*cases), [size for _, size in counts]
    return F.lit(0), [df.count()]


def _find_hash_thresholds(
    df: DataFrame,
    stratum: Column,
    key_hash: Column,
    boundaries: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], int]:
    """For each ``(stratum, n)``, find a hash threshold with exactly ``n`` stratum rows below it.

    Each pass counts rows in 4,096 buckets of every hash range with an unresolved threshold, so
    four passes are enough for trillions of rows. Strata with ``n`` rows or fewer are omitted.
    """
    hashed_df = df.select(stratum.alias("stratum"), key_hash.alias("hashed"))
    search_ranges = {
        boundary: (-(2**63), 2**63 - 1, boundary[1]) for boundary in boundaries
    }
    thresholds = {}
    for shift in _HASH_SHIFTS:
        if not search_ranges:
            break
        range_filters = [
            (F.col("stratum") == stratum_id) & F.col("hashed").between(low, high)
            for (stratum_id, _), (low, high, _) in search_ranges.items()
        ]
        bucket_start = F.shiftleft(F.shiftright("hashed", shift), shift).alias("start")
        counts_df = (
            hashed_df.filter(reduce(or_, range_filters))
            .groupBy("stratum", bucket_start)
            .count()
        )
        buckets = sorted(counts_df.collect())
        next_ranges = {}
        for boundary, (low, high, rows_to_skip) in search_ranges.items():
            for stratum_id, start, size in buckets:
                if stratum_id != boundary[0] or not low <= start <= high:
                    continue
                if rows_to_skip < size:
                    thresholds[boundary] = start
                    if rows_to_skip > 0:
                        next_ranges[boundary] = (
                            start,
                            start + (1 << shift) - 1,
                            rows_to_skip,
                        )
                    break
                rows_to_skip -= size
        search_ranges = next_ranges
    return thresholds
