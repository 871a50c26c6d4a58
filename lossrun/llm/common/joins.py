"""Joins that avoid unnecessary corpus shuffles and handle skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.common.words import SLICE_BYTES
from lossrun.operators.ordering import WindowAggs
from lossrun.runtime import materialise, get_shuffle_partitions

SALT_COLUMN = "_salt"

# Maximum number of 64-bit words in the id bitmap, which limits its broadcast size.
BITMAP_WORDS = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and clean up its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so they would accumulate on
    executor disks across the steps of a job. Arrow batches are capped at ``SLICE_BYTES`` because
    each batch is held twice off-heap and once more in the Python worker.
    """
    conf = df.sparkSession.conf
    overrides = {
        _SHUFFLE_CLEANUP_CONF: "true",
        _ARROW_BATCH_BYTES_CONF: str(SLICE_BYTES),
    }
    original_conf = {name: conf.get(name) for name in overrides}
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        return materialise(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def add_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add ``SALT_COLUMN``, which splits each group into one bucket per shuffle partition."""
    return df.withColumn(
        SALT_COLUMN,
        F.pmod(F.xxhash64(*salt_by), get_shuffle_partitions(df.sparkSession)).cast(
            "int"
        ),
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], totals: WindowAggs
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function that tolerates skew.

    Groups are salted by the ``salt_by`` columns, so only partial aggregates are combined in a
    single task. Rows with a null key are dropped, and ``df`` is read twice.
    """
    salted_df = add_salt(df, salt_by)
    group_window = Window.partitionBy(*keys)
    aggregated_df = (
        salted_df.groupBy(*keys, SALT_COLUMN)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    return salted_df.join(
        aggregated_df.hint("shuffle_hash"), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def join_as_struct(
    df: DataFrame,
    lookup_df: DataFrame,
    name: str,
    how: str = "left",
    key: str = "doc_id",
) -> DataFrame:
    """Add the matching ``lookup_df`` row to each wide row of ``df`` as the struct ``name``.

    ``lookup_df`` must be unique on ``key``, and ``how`` is "left" or "inner". A bitmap of the
    lookup ids lets rows that cannot match skip the shuffle. If there are more lookup rows than
    bits in the bitmap, all rows are shuffled.
    """
    lookup_df = materialize(lookup_df)
    lookup_key, word_col, bits_col = (
        unique_column_name(df, f"{name}_{suffix}") for suffix in ("id", "word", "bits")
    )
    struct_df = lookup_df.select(
        F.col(key).alias(lookup_key), F.struct("*").alias(name)
    )

    def join_struct(left_df: DataFrame) -> DataFrame:
        join_condition = F.col(key) == F.col(lookup_key)
        return left_df.join(struct_df.hint("shuffle_hash"), join_condition, how).drop(
            lookup_key
        )

    if lookup_df.count() > 64 * BITMAP_WORDS:
        return join_struct(df)
    word_index = F.pmod(F.shiftright(F.col(key).cast("long"), 6), BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, 64).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    probed_df = df.join(F.broadcast(bitmap_df), word_index == F.col(word_col), "left")
    may_match = F.coalesce(F.col(bits_col).bitwiseAND(bit_mask) != 0, F.lit(False))
    joined_df = join_struct(probed_df.filter(may_match).drop(word_col, bits_col))
    if how == "inner":
        return joined_df
    null_struct = F.lit(None).cast(struct_df.schema[name].dataType)
    return joined_df.union(
        probed_df.filter(~may_match)
        .drop(word_col, bits_col)
        .withColumn(name, null_struct)
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df`` (an anti join)."""
    marker_col = unique_column_name(docs_df, "dropped")
    marked_df = join_as_struct(
        docs_df, excluded_df.select("doc_id").distinct(), marker_col
    )
    return marked_df.filter(F.isnull(marker_col)).drop(marker_col)
