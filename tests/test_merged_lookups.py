"""Lookups that scale with the fact table can force a sort-merge join, with or without hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lossrun.operators.joins import join_salted


@pytest.mark.parametrize("n_keys", [2, 200])
def test_salted_join_with_always_merge_uses_sort_merge_join(spark, n_keys):
    facts_df = spark.range(200).withColumn("key", F.col("id") % n_keys)
    lookup_df = spark.range(n_keys).toDF("key")
    joined_df = join_salted(
        facts_df, lookup_df, ["key"], ["id"], "inner", always_merge=True
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(200))
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
