"""Test that the data collected to the driver per pass does not grow with the task count."""

from __future__ import annotations

import numpy as np
from pyspark import RDD

from lossrun.models.fitting.blocks import RowBlocks
from tests.support import session_options


def test_partial_sums_are_merged_before_collect(spark, monkeypatch):
    original_collect = RDD.collect
    collected_counts = []

    def collect_spy(rdd):
        collected = original_collect(rdd)
        collected_counts.append(len(collected))
        return collected

    df = spark.range(600, numPartitions=6)
    with session_options(spark, {"spark.lossrun.rowsPerTrainingTask": "100"}):
        blocks = RowBlocks.pack(df, 600, lambda table: {"size": len(table)})
    monkeypatch.setattr(RDD, "collect", collect_spy)
    with blocks:
        (sizes,) = blocks.total(lambda block: [np.full(3, block["size"])])
    assert sizes.tolist() == [600] * 3
    assert collected_counts == [1]
