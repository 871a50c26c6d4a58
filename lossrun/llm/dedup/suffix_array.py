"""Distributed suffix array, longest common prefix (LCP) array and LCP intervals in Spark SQL.

The input is a table of symbols at positions ``(doc_id, pos)``. A symbol that occurs only once cannot
be part of a repeat, so it just terminates a run of repeated symbols (the ``stretch`` column). Each
suffix ends at the end of its run.

The ``rank`` of a suffix is the number of smaller suffixes, that is, the first suffix array index of
its group of equal suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossrun.functions.bins import integer_divide
from lossrun.functions.numbers import zero_if_null
from lossrun.llm.common.joins import (
    SALT_COLUMN,
    add_salt,
    materialize,
    with_group_aggregates,
)
from lossrun.runtime import get_shuffle_partitions

POSITION_COLUMNS = ("doc_id", "pos")

# A large bucket is range-partitioned into 2**10 bands, which are sorted independently.
BAND_BITS = 10

# A bucket is large if its suffix count exceeds both this limit and the average partition size.
LARGE_BUCKET = 256


def build_suffix_array(symbols: DataFrame, symbol_columns: Sequence[str]) -> DataFrame:
    """Sort the suffixes by prefix doubling. The first of ``symbol_columns`` must be a 64-bit hash.

    Each iteration sorts suffixes with the same ``prefix_length`` leading symbols by the rank of the
    suffix that follows the prefix, and finalises runs that are too short to change further. Returns
    the non-symbol columns of the repeated symbols, plus ``rank``, ``remaining`` (the suffix length)
    and ``ranks`` (by the first 1, 2, 4, ... symbols). Input rows are deduplicated by position.
    """
    passthrough_columns = symbols.drop(*symbol_columns).columns
    unsorted = materialize(symbols.dropDuplicates(POSITION_COLUMNS)).withColumn(
        "rank", F.lit(0).cast("long")
    )
    band = F.shiftright(symbol_columns[0], 64 - BAND_BITS)
    ranked_symbols = _refine_large_buckets(unsorted, symbol_columns, band, least_ties=2)

    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    run_window = Window.partitionBy("doc_id", "stretch")
    suffixes = ranked_symbols.withColumn(
        "stretch", F.col("pos") - F.row_number().over(doc_window)
    )
    suffixes = suffixes.select(
        *passthrough_columns,
        "rank",
        "ties",
        F.count("*").over(run_window).alias("stretch_length"),
        (F.max("pos").over(run_window) - F.col("pos") + 1).alias("remaining"),
        F.array().cast("array<long>").alias("ranks"),
    )

    finalised_dfs, prefix_length = [], 1
    while True:
        next_rank = F.when(
            F.col("remaining") > prefix_length,
            F.lead("rank", prefix_length).over(doc_window),
        )
        suffixes = suffixes.withColumn("next", F.nvl(next_rank, F.lit(-1)))
        suffixes = materialize(
            suffixes.withColumn("ranks", F.array_append("ranks", F.col("rank")))
        )
        stats = (F.count("*"), zero_if_null(F.max("stretch_length")), F.max("ties"))
        n_active, max_run_length, max_ties = suffixes.agg(*stats).first()
        if max_run_length <= prefix_length:
            all_suffixes = reduce(DataFrame.unionByName, finalised_dfs, suffixes)
            return all_suffixes.select(
                *passthrough_columns, "rank", "remaining", "ranks"
            )
        if prefix_length == 1:
            band = integer_divide("next", F.lit((n_active >> BAND_BITS) + 1))
        is_active = F.col("stretch_length") >= prefix_length
        finalised_dfs.append(suffixes.filter(~is_active))
        large_threshold = max(
            LARGE_BUCKET, n_active // get_shuffle_partitions(symbols.sparkSession)
        )
        active_suffixes = suffixes.filter(is_active)
        is_large = F.col("ties") > large_threshold
        suffixes = _refine_small_buckets(active_suffixes.filter(~is_large))
        if max_ties > large_threshold:
            large_buckets = _refine_large_buckets(
                active_suffixes.filter(is_large), ["next"], band
            )
            suffixes = suffixes.unionByName(large_buckets)
        prefix_length *= 2


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return each distinct suffix's earliest occurrence, with ``ties`` (its count) and ``lcp``.

    ``lcp`` is the length of the prefix shared with the previous distinct suffix. Suffixes that
    agree in ``n`` of their ``ranks`` share at least ``2 ** (n - 1)`` and fewer than ``2 ** n``
    symbols, so only the symbols in that range need to be compared.
    """
    other_columns = suffixes.drop("rank", *POSITION_COLUMNS).columns
    distinct_suffixes = materialize(
        suffixes.groupBy("rank")
        .agg(
            F.count("*").alias("ties"),
            F.min(F.struct(*POSITION_COLUMNS, *other_columns)).alias("earliest"),
        )
        .select("rank", "ties", "earliest.*")
    )
    predecessors = distinct_suffixes.select(
        (F.col("rank") + F.col("ties")).alias("rank"),
        F.struct(*POSITION_COLUMNS, "ranks").alias("other"),
    )
    rank_matches = F.zip_with("ranks", "other.ranks", lambda left, right: left == right)
    n_matches = F.array_size(F.filter(rank_matches, lambda is_match: is_match))
    pairs = materialize(
        distinct_suffixes.join(predecessors, "rank")
        .filter(n_matches > 0)
        .select(
            "rank",
            *POSITION_COLUMNS,
            F.col("other.doc_id").alias("other_doc_id"),
            (F.col("other.pos") - F.col("pos")).alias("shift"),
            F.pow(2, n_matches - 1).cast("int").alias("lcp"),
        )
    )
    is_exact = F.col("lcp") == 1
    lcps = pairs.filter(is_exact)["rank", "lcp"].union(
        _compute_exact_lcp(pairs.filter(~is_exact), suffixes)
    )
    return distinct_suffixes.join(lcps, "rank", "left").fillna({"lcp": 0})


def find_lcp_intervals(lcps: DataFrame, depths: Sequence[int]) -> DataFrame:
    """For each depth, find the widest suffix array intervals sharing at least that many symbols.

    Returns one row per distinct suffix (``rank``) in an interval of two or more occurrences, with
    the ``depth``, the interval's ``first`` occurrence, its occurrence count (``n_places``) and the
    ``length`` of its common prefix. That repeat is maximal: no extension matches every occurrence.
    """
    lcps = materialize(lcps)
    max_rank = lcps.agg(F.max("rank")).first()[0] or 0
    n_blocks = 8 * get_shuffle_partitions(lcps.sparkSession)
    exploded = lcps.withColumns(
        {
            "depth": F.explode(F.lit(sorted(set(depths)))),
            "block": integer_divide("rank", F.lit(max_rank // n_blocks + 1)),
        }
    )
    latest_start = F.max(F.when(F.col("lcp") < F.col("depth"), F.col("rank")))
    # An interval may span blocks, so its start is carried forward in a table of bounded size.
    block_window = Window.partitionBy("depth").orderBy("block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_starts = (
        exploded.groupBy("depth", "block")
        .agg(latest_start.alias("carry"))
        .withColumn("carry", F.max("carry").over(preceding_blocks))
    )
    start = F.coalesce(
        latest_start.over(Window.partitionBy("depth", "block").orderBy("rank")), "carry"
    )
    members = exploded.join(F.broadcast(carried_starts), ["depth", "block"]).withColumn(
        "start", start
    )
    prefix_length = F.when(
        F.col("rank") == F.col("start"), F.col("remaining")
    ).otherwise(F.col("lcp"))
    aggregates = {
        "first": (F.min, F.struct(*POSITION_COLUMNS)),
        "n_places": (F.sum, "ties"),
        "length": (F.min, prefix_length),
    }
    eligible_members = materialize(
        members.filter(F.col("remaining") >= F.col("depth")).drop("ranks")
    )
    return (
        with_group_aggregates(
            eligible_members, ["depth", "start"], ["rank"], aggregates
        )
        .filter(F.col("n_places") > 1)
        .select("rank", "depth", *aggregates)
    )


def _refine_small_buckets(suffixes: DataFrame) -> DataFrame:
    """Re-rank each bucket of equal ``rank`` by ``next``, and count the remaining ``ties``."""
    bucket_window = Window.partitionBy("rank").orderBy("next")
    return suffixes.withColumns(
        {
            "rank": F.col("rank") + F.rank().over(bucket_window) - 1,
            "ties": F.count("*").over(_peer_window(bucket_window)),
        }
    )


def _refine_large_buckets(
    suffixes: DataFrame, keys: Sequence[str], band: Column, least_ties: int = 1
) -> DataFrame:
    """Re-rank a bounded number of arbitrarily large buckets by ``keys``, using salted counts.

    ``band`` must be non-decreasing in the keys. Suffixes with ``ties < least_ties`` are dropped.
    """
    salted = add_salt(suffixes.drop("ties"), POSITION_COLUMNS)
    join_keys = ["rank", *keys, SALT_COLUMN]
    band_window = Window.partitionBy("rank", "band").orderBy(*keys)
    counts = (
        salted.groupBy(join_keys)
        .count()
        .withColumn("band", band)
        .withColumn("ties", F.sum("count").over(_peer_window(band_window)))
        .filter(F.col("ties") >= least_ties)
    )
    band_offset = F.sum("count").over(
        Window.partitionBy("rank").orderBy("band")
    ) - F.col("count")
    band_starts = (
        counts.groupBy("rank", "band")
        .agg(F.sum("count").alias("count"))
        .select("rank", "band", band_offset.alias("band_start"))
    )
    n_smaller = F.col("band_start") + F.sum("count").over(band_window) - F.col("ties")
    rank_offsets = counts.join(F.broadcast(band_starts), ["rank", "band"]).select(
        *join_keys, "ties", n_smaller.alias("smaller")
    )
    joined = salted.join(rank_offsets.hint("shuffle_hash"), join_keys)
    return joined.withColumn("rank", F.col("rank") + F.col("smaller")).drop(
        SALT_COLUMN, "smaller"
    )


def _compute_exact_lcp(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` of suffix pairs for which it is known to within a factor of two.

    Pairs on the same diagonal (document pair and shift) end at the same mismatches, so each position
    on a diagonal is compared only once. This keeps the cost near linear even for long duplicates.
    """
    diagonal_keys = ["doc_id", "other_doc_id", "shift"]
    diagonal_window = Window.partitionBy(diagonal_keys)
    pos = F.col("pos")
    first_pos = pos + F.col("lcp")
    last_pos = pos + 2 * F.col("lcp") - 1
    last_compared = F.max(last_pos).over(
        diagonal_window.orderBy(first_pos).rowsBetween(Window.unboundedPreceding, -1)
    )
    probes = (
        pairs.withColumn("fresh", F.greatest(first_pos, last_compared + 1))
        .filter(F.col("fresh") <= last_pos)
        .select(*diagonal_keys, F.explode(F.sequence("fresh", last_pos)).alias("at"))
    )
    probe_pos = F.col("at")
    both_positions = F.stack(
        F.lit(2), "doc_id", probe_pos, "other_doc_id", probe_pos + F.col("shift")
    )
    symbols = suffixes.select(*POSITION_COLUMNS, F.col("ranks")[0]).toDF(
        "probed_doc", "probed_pos", "symbol"
    )
    probed = probes.select("*", both_positions.alias("probed_doc", "probed_pos")).join(
        symbols, ["probed_doc", "probed_pos"], "left"
    )
    is_mismatch = (F.count("symbol") < 2) | (F.min("symbol") != F.max("symbol"))
    mismatches = (
        probed.groupBy(*diagonal_keys, "at")
        .agg(F.when(is_mismatch, probe_pos).alias("end"))
        .dropna()
    )
    next_mismatch = F.min("end").over(diagonal_window.orderBy(probe_pos.desc()))
    return (
        pairs.withColumn("at", first_pos)
        .unionByName(mismatches, allowMissingColumns=True)
        .select("rank", (next_mismatch - pos).alias("lcp"))
        .dropna()
    )


def _peer_window(order: WindowSpec) -> WindowSpec:
    return order.rangeBetween(Window.currentRow, Window.currentRow)
