"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and
beyond", 2014. The edge count never grows, and even long chains converge in few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.common.joins import materialize, with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id reachable from it.

    ``edges_df`` has two id columns. No row is returned for the smallest id of each component.
    """
    high, low = F.col("high"), F.col("low")
    endpoints = (
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    )
    edges_df = materialize(edges_df.select(*endpoints).filter(high != low).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star_step(materialize(_large_star_step(edges_df)))
        )
    return edges_df.select(high.alias("doc_id"), low.alias("component_id"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one neighbour."""
    is_inner = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return (
        not _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .count()
    )


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node_agg = {"least": (F.min, F.least("node", "neighbour"))}
    return (
        with_group_aggregates(
            _symmetrize_edges(edges_df), ["node"], ["neighbour"], min_node_agg
        )
        .filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("high"), F.col("least").alias("low"))
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_aggregates(edges_df, ["high"], ["low"], {"least": (F.min, "low")})
        .select(source_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
