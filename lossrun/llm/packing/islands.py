"""Distributed bin packing using an island-model genetic algorithm with elite migration.

Items are sorted by length and assigned round-robin to pools of bounded size, so each pool mirrors
the overall length distribution and packs as tightly. Several islands evolve each pool in parallel
tasks. Between epochs, a shuffle migrates each island's best packing to the next island in a ring.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.bins import integer_divide
from lossrun.llm.common.arrays import sizes_to_bounds, from_list_array, to_list_array
from lossrun.llm.common.joins import materialize
from lossrun.llm.packing.genetic import Island
from lossrun.operators.ordering import slice_by_range
from lossrun.runtime import get_shuffle_partitions

_ISLAND_SCHEMA = (
    "pool long, island int, n_bins int, lengths array<int>, packings array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. Each island generates ``children`` packings per epoch."""

    pool_items: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_items, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "pools, islands, epochs and populations need a size of at least 1"
            )


DEFAULT_EVOLUTION = EvolutionConfig()


def pack_items(
    items: DataFrame,
    keys: Sequence[str],
    capacity: int,
    config: EvolutionConfig = DEFAULT_EVOLUTION,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items whose ``length`` is between 1 and ``capacity``.

    No pool uses more sequences than best-fit decreasing would. ``keys`` break ties between items of
    equal length, which makes the result independent of the partitioning. Duplicate rows are packed
    as separate items.
    """
    items_with_id = materialize(
        items.withColumn("_row", F.monotonically_increasing_id())
    )
    is_full = F.col("length") == capacity
    n_full, n_short = items_with_id.agg(
        F.count_if(is_full), F.count_if(~is_full)
    ).first()
    n_pools = max(1, math.ceil(n_short / config.pool_items))
    by_length = slice_by_range(items_with_id, [], [-F.col("length"), *keys, "_row"])
    numbered = materialize(by_length.numbered("_number"))

    short_index = F.col("_number") - n_full - 1
    short_items = numbered.filter(~is_full).withColumns(
        {
            "_pool": short_index % n_pools,
            "_slot": integer_divide(short_index, F.lit(n_pools)).cast("int"),
        }
    )
    pools = short_items.groupBy(F.col("_pool").alias("pool")).agg(
        F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias(
            "lengths"
        )
    )
    bins = _find_best_packings(pools, capacity, config).select(
        F.col("pool").alias("_pool"), F.posexplode("packing").alias("_slot", "_bin")
    )
    bin_window = Window.partitionBy("_pool", "_bin").orderBy("_slot")
    packed_items = short_items.join(
        bins.hint("shuffle_hash"), ["_pool", "_slot"]
    ).select(
        *items.columns,
        (n_full + F.col("_bin").cast("long") * n_pools + F.col("_pool")).alias(
            "sequence_id"
        ),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )
    full_items = numbered.filter(is_full).select(
        *items.columns, F.col("_number") - 1, F.lit(0)
    )
    return packed_items.union(full_items)


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``packing`` with the fewest bins found by any island, for each pool."""
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    islands = pools.withColumns(
        {"island": island_ids, "packings": F.array().cast("array<int>")}
    )
    n_partitions = get_shuffle_partitions(pools.sparkSession)
    for epoch in range(config.epochs):
        # Islands are small but CPU-heavy, so fix the partition count to prevent AQE coalescing.
        grouped = islands.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        islands = grouped.applyInArrow(
            _make_epoch_function(epoch, capacity, config), _ISLAND_SCHEMA
        )
    island_best = F.slice("packings", 1, F.size("lengths"))
    pool_best = F.min(F.struct("n_bins", island_best.alias("packing")))["packing"]
    return (
        islands.filter(F.size("lengths") > 0)
        .groupBy("pool")
        .agg(pool_best.alias("packing"))
    )


def _make_epoch_function(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that runs one epoch on one island.

    It outputs two rows: the island's population, and a migrant row with empty ``lengths``.
    """

    def run_epoch(rows: pa.Table) -> pa.Table:
        pool_id = rows["pool"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = from_list_array(rows["lengths"])[0]
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        input_packings = from_list_array(rows["packings"])[0].reshape(-1, len(lengths))
        # Sort for determinism: the shuffle can deliver the population and migrant in any order.
        packings = sorted(input_packings, key=np.ndarray.tobytes) or island.founders(
            config.population
        )
        packings = island.evolve(packings, config.population, config.children)
        flat_packings = np.concatenate([*packings, packings[0]]).astype(np.int32)
        return pa.table(
            {
                "pool": [pool_id, pool_id],
                "island": np.array(
                    [island_id, (island_id + 1) % config.islands], np.int32
                ),
                "n_bins": np.full(2, packings[0].max() + 1, np.int32),
                "lengths": to_list_array(
                    lengths, sizes_to_bounds(np.array([len(lengths), 0]))
                ),
                "packings": to_list_array(
                    flat_packings,
                    sizes_to_bounds(np.array([len(packings), 1]) * len(lengths)),
                ),
            }
        )

    return run_epoch
