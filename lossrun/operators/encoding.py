"""Ordered target encoding, which limits target leakage by excluding each row's own label."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.features import categoricals_as_strings
from lossrun.functions.numbers import zero_if_null
from lossrun.operators.ordering import SLICE_COL, SLICES_PER_PARTITION
from lossrun.operators.reshape import unpivot_columns, alias_columns
from lossrun.runtime import deal_out, materialise, get_shuffle_partitions


@dataclass(frozen=True)
class TargetEncoding:
    """The encoded training rows, and each category's overall encoding for scoring new rows."""

    encoded: DataFrame
    categories: DataFrame


def ordered_target_encoding(
    df: DataFrame, key: str, columns: Sequence[str], label_col: str, seed: int = 42
) -> TargetEncoding:
    """Encode each category as the smoothed label mean of its preceding rows in a random order.

    Rows are ordered by a seeded hash of ``key``, whose leading bits split them into even slices
    regardless of category skew. All columns are encoded after a single shuffle by slice. Each
    category's totals from earlier slices are added as a carry row, whose null sort key puts it
    first in the slice.
    """
    n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sort_hash = F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))
    leading_bits = F.conv(F.substring("_place", 1, 8), 16, 10).cast("bigint")
    sliced_df = df.select(
        key,
        *alias_columns(categoricals_as_strings(columns)),
        sort_hash.alias("_place"),
        F.col(label_col).cast("bigint").alias("_positives"),
        F.lit(1).cast("bigint").alias("_rows"),
    ).withColumn(SLICE_COL, F.shiftright(leading_bits * n_slices, 32).cast("int"))

    count_cols = ["_positives", "_rows"]
    slice_counts_df = materialise(
        unpivot_columns(
            sliced_df,
            dict(zip(columns, columns)),
            value="category",
            keep=[SLICE_COL, *count_cols],
        )
        .groupBy("column_name", "category", SLICE_COL)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    global_mean = slice_counts_df.agg(F.sum("_positives") / F.sum("_rows")).first()[0]
    prior = F.lit(global_mean).cast("double")

    preceding_frame = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy("column_name", "category")
        .orderBy(SLICE_COL)
        .rowsBetween(*preceding_frame)
    )
    carry_df = slice_counts_df.select(
        SLICE_COL,
        *(
            F.when(F.col("column_name") == name, F.col("category")).alias(name)
            for name in columns
        ),
        *(F.sum(name).over(carry_window).alias(name) for name in count_cols),
        F.col("column_name").alias("_carry_for"),
    )

    encoding_exprs = {}
    for name in columns:
        slice_window = (
            Window.partitionBy(SLICE_COL, name)
            .orderBy("_place", key)
            .rowsBetween(*preceding_frame)
        )
        applies_to_column = F.isnull("_carry_for") | (F.col("_carry_for") == name)
        n_positives, n_rows = (
            zero_if_null(
                F.sum(F.when(applies_to_column, F.col(count_col))).over(slice_window)
            )
            for count_col in count_cols
        )
        encoding_exprs[f"te_{name}"] = (n_positives + prior) / (n_rows + 1)
    encoded_df = (
        sliced_df.unionByName(carry_df, allowMissingColumns=True)
        .transform(deal_out, SLICE_COL, n_slices)
        .withColumns(encoding_exprs)
        .filter(F.isnull("_carry_for"))
        .select(key, *encoding_exprs)
    )
    categories_df = slice_counts_df.groupBy("column_name", "category").agg(
        F.sum("_rows").alias("n_rows"),
        ((F.sum("_positives") + prior) / (F.sum("_rows") + 1)).alias("encoding"),
        prior.alias("unseen_encoding"),
    )
    return TargetEncoding(encoded_df, categories_df)
