"""Unpivot and reindex helpers that let one aggregation cover many columns or labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from lossrun.functions.numbers import ColumnLike, column
from lossrun.runtime import create_local_df


def alias_columns(values: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column(value).alias(name) for name, value in values.items()]


def unpivot_columns(
    df: DataFrame,
    values: Mapping[str, ColumnLike],
    name: str = "column_name",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to long format, with one row per input row and named expression. Nulls are kept."""
    return df.select(*keep, *alias_columns(values)).unpivot(
        list(keep), list(values), name, value
    )


def reindex_by_labels(
    summary_df: DataFrame, name: str, labels: Iterable[str]
) -> DataFrame:
    """Return one row per label in column ``name``, with nulls for labels not in ``summary_df``."""
    labels_df = create_local_df(
        summary_df.sparkSession, [(label,) for label in labels], f"{name} string"
    )
    return labels_df.join(summary_df, name, "left")
