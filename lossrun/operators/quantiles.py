"""Exact quantiles computed without collecting a group's values into a single task.

Spark's ``percentile`` merges all distinct values of a group into one buffer. This module instead
counts rows per distinct value, computes cumulative counts over range slices, and uses a regular
aggregation to select the two values on either side of each target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.numbers import ColumnLike, column, finite, zero_if_null
from lossrun.operators.ordering import slice_by_range
from lossrun.operators.reshape import unpivot_columns

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_distribution(
    df: DataFrame, group_cols: Sequence[str], value: ColumnLike
) -> DataFrame:
    """Return one row per group and distinct ``value``, as input for this module's aggregates.

    ``n_rows`` is the value's row count. ``n`` is the same but 0 for null, ``n_up_to`` is the
    running sum of ``n`` in ascending value order, and ``n_total`` and ``value_total`` are the
    group's non-null count and sum.
    """
    counts_df = (
        df.groupBy(*group_cols, finite(column(value).cast("double")).alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n", F.when(F.isnull("value"), 0).otherwise(F.col("n_rows")))
    )
    return slice_by_range(counts_df, group_cols, ["value"]).cumulate(
        running={"n_up_to": (F.sum, "n")},
        totals={
            "n_total": (F.sum, "n"),
            "value_total": (F.sum, F.col("n") * F.col("value")),
        },
    )


def compute_column_distributions(
    df: DataFrame, values: Mapping[str, ColumnLike]
) -> DataFrame:
    """Run ``compute_distribution`` on named expressions in one pass, keyed by ``column_name``."""
    double_exprs = {
        name: column(value).cast("double") for name, value in values.items()
    }
    return compute_distribution(
        unpivot_columns(df, double_exprs), ["column_name"], "value"
    )


def quantile(level: float) -> Column:
    """Aggregate a distribution to a quantile, interpolating linearly at ``level * (n - 1)``."""
    position = level * (F.col("n_total") - 1)
    lower = F.min(F.when(F.col("n_up_to") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_up_to") > F.ceil(position), F.col("value")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def count_non_null() -> Column:
    """Aggregate a distribution to its number of non-null values."""
    return zero_if_null(F.sum("n"))


def mean() -> Column:
    """Aggregate a distribution to its mean."""
    return F.max(F.try_divide("value_total", "n_total"))


def sum_squared_deviations() -> Column:
    """Aggregate a distribution to its sum of squared deviations from the mean (0 if constant)."""
    deviation = F.col("value") - F.try_divide("value_total", "n_total")
    return F.when(F.count("value") == 1, 0.0).otherwise(
        F.sum(F.col("n") * deviation * deviation)
    )


def compute_grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: ColumnLike,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with ``n_values`` and one named column per quantile level."""
    return (
        compute_distribution(df, group_cols, value)
        .groupBy(*group_cols)
        .agg(
            count_non_null().alias("n_values"),
            *(quantile(level).alias(name) for name, level in levels.items()),
        )
    )


def compute_quantiles(
    df: DataFrame, value: ColumnLike, levels: Sequence[float], exact: bool = True
) -> list[float | None]:
    """Return quantiles over all rows as a list, estimated from one sketch if ``exact=False``."""
    if exact:
        named_levels = {f"level_{i}": level for i, level in enumerate(levels)}
        return list(
            compute_grouped_quantiles(df, [], value, named_levels)
            .select(*named_levels)
            .first()
        )
    approx_df = df.agg(
        F.percentile_approx(finite(value), list(levels), SKETCH_ACCURACY)
    )
    return approx_df.first()[0] or [None] * len(levels)


def compute_column_quantiles(
    df: DataFrame, values: Mapping[str, ColumnLike], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each named expression, with None if it has no values."""
    grouped = compute_column_distributions(df, values).groupBy("column_name")
    quantiles_by_column = dict(grouped.agg(F.array(*map(quantile, levels))).collect())
    return {
        name: quantiles_by_column.get(name, [None] * len(levels)) for name in values
    }


def compute_medians(
    df: DataFrame, values: Mapping[str, ColumnLike]
) -> dict[str, float | None]:
    """Return the exact median of each named expression, or None if it has no values."""
    return {
        name: median
        for name, (median,) in compute_column_quantiles(df, values, [0.5]).items()
    }
