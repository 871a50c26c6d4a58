"""Lookup and as-of joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from lossrun.functions.numbers import zero_if_null
from lossrun.operators.ordering import aggregate_as_of
from lossrun.runtime import materialise, get_shuffle_partitions, get_size_limit

# Keep salt buckets much smaller than a partition, so hash partitioning distributes them evenly.
SALT_BUCKETS_PER_PARTITION = 32
SAMPLED_PER_PIECE = 16

_SALT_COL = "_salt"
_BYTES_PER_VALUE = 8
_BYTES_PER_HASHED_ROW = 64


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with one row per key to ``facts_df`` (``how`` is "left" or "inner").

    Broadcasts the lookup if its measured size is within the limit; otherwise uses ``join_salted``.
    """
    lookup_df = materialise(lookup_df)
    if fits_broadcast(lookup_df):
        return facts_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return join_salted(facts_df, lookup_df, join_keys, salt_cols, how)


def join_salted(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    always_merge: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the fact rows.

    Only the lookup rows of hot keys are replicated, once per salt bucket. ``salt_cols`` should
    vary within a join key. ``always_merge`` forces a sort-merge join, so neither table is broadcast.
    """
    facts_df = materialise(facts_df)
    key_hash = F.xxhash64(*join_keys)
    salt_counts_df = _compute_hot_key_salt_counts(facts_df, key_hash)
    if salt_counts_df.isEmpty():
        return facts_df.join(
            lookup_df.hint("merge") if always_merge else lookup_df, list(join_keys), how
        )
    # Materialise to avoid resampling: both sides of the join must use the same bucket counts.
    hot_keys_df = F.broadcast(materialise(salt_counts_df))
    n_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = df.withColumn("_hash", key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return with_counts_df.select(*df.columns, salt.alias(_SALT_COL))

    salted_df = add_salt(facts_df, F.pmod(F.hash(*salt_cols), n_buckets))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    replicated_df = replicated_df.hint("merge") if always_merge else replicated_df
    return salted_df.join(replicated_df, [*join_keys, _SALT_COL], how).drop(_SALT_COL)


def join_as_of(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add a ``step`` struct: the last lookup row in each fact's group at or below its ``order_col``.

    All lookup columns except ``group_cols`` must be doubles. A lookup within the size limit is
    broadcast to avoid shuffling the facts; otherwise both tables are unioned and sliced by range.
    """
    lookup_df = materialise(lookup_df)
    fields = [order_col, *lookup_df.drop(*group_cols, order_col).columns]
    if not fits_broadcast(lookup_df):
        structs_df = lookup_df.select(
            *group_cols, order_col, F.struct(*fields).alias("_mark")
        )
        return aggregate_as_of(
            facts_df,
            structs_df,
            group_cols,
            order_col,
            salt_cols,
            {"step": (F.max, "_mark")},
        )

    broadcast_lookup = facts_df.sparkSession.sparkContext.broadcast(
        lookup_df.toArrow().to_pandas().sort_values(fields)
    )

    @F.pandas_udf(lookup_df.select(fields).schema)
    def lookup_as_of(batch: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = batch.dropna().sort_values(order_col)
        matched_pdf = pd.merge_asof(
            sorted_pdf.rename(columns={order_col: "_place"}),
            broadcast_lookup.value,
            left_on="_place",
            right_on=order_col,
            by=list(group_cols) or None,
        )
        return matched_pdf.set_index(sorted_pdf.index).reindex(batch.index)[fields]

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in downstream filters.
    lookup_udf = lookup_as_of.asNondeterministic()
    return facts_df.withColumn("step", lookup_udf(F.struct(*group_cols, order_col)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialised table of scalars and numeric arrays fits the broadcast limit."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(_BYTES_PER_HASHED_ROW))
    total_bytes = df.agg(zero_if_null(F.sum(row_bytes))).first()[0]
    return total_bytes <= get_size_limit(df.sparkSession, "broadcastBytes")


def _compute_hot_key_salt_counts(facts_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return each hot key's hash and salt bucket count. The total scales with the partition count.

    Sampling is safe because it only affects how balanced the join is, never its result.
    """
    sample_size = (
        SAMPLED_PER_PIECE
        * SALT_BUCKETS_PER_PARTITION
        * get_shuffle_partitions(facts_df.sparkSession)
    )
    return (
        facts_df.sample(sample_size / max(facts_df.count(), sample_size), seed=0)
        .groupBy(key_hash.alias("_hash"))
        .agg((F.count("*") / SAMPLED_PER_PIECE).cast("int").alias("_pieces"))
        .where(F.col("_pieces") > 1)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return _BYTES_PER_VALUE + zero_if_null(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return _BYTES_PER_VALUE * (1 + zero_if_null(F.array_size(field.name)))
    return F.lit(_BYTES_PER_VALUE)
