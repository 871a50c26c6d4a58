"""Range-partitioned aggregates, as-of joins, quantiles and salted joins match reference results."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lossrun.functions.bins import equal_count_bin
from lossrun.operators.joins import fits_broadcast, join_as_of, join_lookup, join_salted
from lossrun.operators.ordering import (
    SLICE_COL,
    slice_by_range,
    with_searchsorted_index,
)
from lossrun.operators.quantiles import compute_grouped_quantiles, compute_quantiles
from tests.support import assert_same_rows, to_sorted_pandas, session_options


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where most rows share one group and half share one value, with nulls in both."""
    id_col = F.col("id")
    return spark.range(3000).select(
        "id",
        F.when(id_col % 10 < 7, "hot")
        .when(id_col % 10 < 9, (id_col % 97).cast("string"))
        .alias("group"),
        F.when(id_col % 2 == 0, 0.5)
        .when(id_col % 13 > 0, F.sin(id_col))
        .alias("value"),
        F.when(id_col % 5 > 0, id_col % 11).alias("amount"),
    )


def test_cumulative_aggregates_match_native_window(skewed, either_path):
    group_window = Window.partitionBy("group")
    running_window = group_window.orderBy("value", "id")
    remaining_window = running_window.rowsBetween(0, Window.unboundedFollowing)
    expected_df = skewed.select(
        "id",
        F.sum("amount").over(running_window).alias("so_far"),
        F.min("amount").over(remaining_window).alias("least_left"),
        F.max("amount").over(group_window).alias("most"),
    )
    actual_df = slice_by_range(skewed, ["group"], ["value", "id"]).cumulate(
        running={"so_far": (F.sum, "amount")},
        remaining={"least_left": (F.min, "amount")},
        totals={"most": (F.max, "amount")},
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("n_bins", [1, 4, 500])
def test_bins_match_native_window(skewed, either_path, n_bins):
    bin_fn = partial(equal_count_bin, n_bins=n_bins)
    group_window = Window.partitionBy("group")
    position = F.row_number().over(group_window.orderBy("value", "id")) - 1
    expected_df = skewed.withColumn(
        "bin", bin_fn(position, F.count("*").over(group_window))
    )
    assert_same_rows(
        slice_by_range(skewed, ["group"], ["value", "id"]).binned("bin", bin_fn),
        expected_df,
    )


def test_skewed_group_and_value_are_spread_across_slices(skewed, as_if_large):
    slice_sizes = to_sorted_pandas(
        slice_by_range(skewed, ["group"], ["value", "id"])
        .rows.groupBy(SLICE_COL)
        .count()
    )
    assert slice_sizes["count"].max() < 0.05 * slice_sizes["count"].sum()


def test_as_of_join_matches_last_step_at_or_below_value(spark, either_path):
    step_rows = [("a", 1.0, 10.0), ("a", 3.0, None), ("c", 0.0, 7.0)]
    steps_df = spark.createDataFrame(step_rows, "g string, x double, level double")
    fact_keys = [
        ("a", 0.0),
        ("a", 3.0),
        ("b", 2.0),
        ("a", None),
        ("a", 2.5),
        *[("a", 1.0)] * 30,
    ]
    facts_df = spark.createDataFrame(
        [(row_id, *key) for row_id, key in enumerate(fact_keys)],
        "id int, g string, x double",
    )
    joined_df = (
        join_as_of(facts_df, steps_df, ["g"], "x", ["id"])
        .orderBy("id")
        .select("step.*")
    )
    no_match = (None, None)
    assert joined_df.collect() == [
        no_match,
        (3.0, None),
        no_match,
        no_match,
        *[(1.0, 10.0)] * 31,
    ]


def test_grouped_quantiles_match_exact_percentile(skewed, either_path):
    levels = {"lowest": 0.0, "third": 1 / 3, "high": 0.975, "highest": 1.0}
    expected_df = skewed.groupBy("group").agg(
        F.count("value").alias("n_values"),
        *(F.percentile("value", level).alias(name) for name, level in levels.items()),
    )
    assert_same_rows(
        compute_grouped_quantiles(skewed, ["group"], "value", levels), expected_df
    )


@pytest.mark.parametrize("exact", [True, False])
def test_quantiles_skip_non_finite_values(spark, exact):
    df = spark.createDataFrame([(np.nan,), (np.inf,), (None,), (2.0,)], "x double")
    assert compute_quantiles(df, "x", [0.1, 0.9], exact) == [2.0, 2.0]
    assert compute_quantiles(df.where("x != 2"), "x", [0.5], exact) == [None]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(skewed, either_path, how):
    lookup_df = skewed.where("group != '5'").groupBy("group").count()
    joined_df = join_lookup(skewed, lookup_df, ["group"], ["id"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "group", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_salted(
            skewed, skewed.groupBy("group").count(), ["group"], ["id"]
        )
        partition_ids = to_sorted_pandas(
            joined_df.select("count", F.spark_partition_id().alias("task"))
        )["task"]
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_options(spark, {"spark.lossrun.broadcastBytes": "10000"}):
        assert fits_broadcast(spark.range(3).withColumn("text", F.lit("short")))
        assert not fits_broadcast(
            spark.range(3).withColumn("text", F.repeat(F.lit("x"), 5000))
        )


def test_searchsorted_index_counts_ties(spark):
    values = [1, 3, 3, 3, 4, 9, 9]
    result = with_searchsorted_index(
        spark.range(11), "n", F.lit(values), "id", len(values)
    ).collect()
    assert [row.n for row in result] == list(
        np.searchsorted(values, range(11), side="right")
    )


def test_position_on_decile_boundary_falls_in_lower_decile(spark):
    deciles = to_sorted_pandas(
        spark.range(91).select(equal_count_bin("id", F.lit(91), 10).alias("decile"))
    )
    assert deciles["decile"].value_counts().sort_index().tolist() == [10] + [9] * 9
