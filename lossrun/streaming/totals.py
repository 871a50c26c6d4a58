"""Running totals persisted in a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.sources.keyed_table import KeyedTable


def add_to_totals(
    table: KeyedTable, keys: Sequence[str], batch_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's sums to the running totals, upserting only the keys present in the batch."""
    if table.exists():
        existing_df = table.read().join(batch_df, list(keys), "left_semi")
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_df.columns if name not in keys
        ]
        batch_df = batch_df.unionByName(existing_df).groupBy(*keys).agg(*sum_exprs)
    table.upsert(batch_df, revision=batch_id)
