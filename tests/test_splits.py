"""Splits and samples have exact sizes, are random, and depend only on the seed and row keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lossrun.operators import splits
from lossrun.plans import sampling
from lossrun.sources.store import Store
from tests import brute_force
from tests.support import assert_same_rows, assert_split_proportions, to_sorted_pandas


@pytest.fixture
def rows(spark):
    label = F.when(F.col("id") % 50 > 0, (F.col("id") % 7 == 0).cast("int"))
    return spark.range(30_011).withColumn("label", label)


@pytest.mark.parametrize(
    "shares",
    [splits.TRAIN_TEST_RATIOS, splits.FOUR_WAY_RATIOS, {"none": 0.0, "all": 1.0}],
)
def test_every_stratum_has_exact_split_ratios(rows, shares):
    assignments = to_sorted_pandas(splits.random_split(rows, "id", shares, "label"))
    assert assignments["label"].isna().any()
    for _, stratum in assignments.groupby("label", dropna=False):
        assert_split_proportions(stratum, shares)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3, 7, 10])
def test_small_table_split_sizes_are_within_one_row(spark, n_rows):
    assignments = to_sorted_pandas(
        splits.random_split(spark.range(n_rows), "id", splits.FOUR_WAY_RATIOS)
    )
    assert len(assignments) == n_rows
    assert_split_proportions(assignments, splits.FOUR_WAY_RATIOS)


def test_high_cardinality_target_is_not_stratified(rows):
    assert_split_proportions(
        to_sorted_pandas(splits.random_split(rows, "id", target="id")),
        splits.TRAIN_TEST_RATIOS,
    )


def test_split_depends_on_seed_but_not_row_order(rows):
    baseline = to_sorted_pandas(splits.random_split(rows, "id", target="label"), "id")
    reordered_df = rows.orderBy(F.desc("id")).repartition(5)
    assert baseline.equals(
        to_sorted_pandas(splits.random_split(reordered_df, "id", target="label"), "id")
    )
    reseeded = to_sorted_pandas(
        splits.random_split(rows, "id", target="label", seed=43), "id"
    )
    is_test = baseline["split_name"] == "test"
    assert (reseeded["split_name"][is_test] == "test").mean() == pytest.approx(
        0.2, abs=0.02
    )
    assert brute_force.auc(is_test, baseline["id"]) == pytest.approx(0.5, abs=0.02)


def test_early_stopping_split_does_not_change_test_split(rows):
    three_way_df = splits.random_split(
        rows, "id", splits.TRAIN_STOP_TEST_RATIOS, "label"
    )
    two_way_df = splits.random_split(rows, "id", splits.TRAIN_TEST_RATIOS, "label")
    assert_same_rows(
        three_way_df.select("id", "label", splits.collapse_to_train_test()), two_way_df
    )


def test_split_ratios_must_sum_to_one(rows):
    with pytest.raises(ValueError, match="add up"):
        splits.random_split(rows, "id", {"train": 0.8, "test": 0.3})


def test_walk_forward_folds_expand_without_lookahead(spark):
    blocks_df = splits.walk_forward_blocks(
        spark.range(103).orderBy(F.desc("id")), ["id"], n_folds=4
    )
    for fold in range(1, 5):
        ids_by_split = to_sorted_pandas(
            blocks_df.withColumn("role", splits.assign_fold_split(fold))
        ).groupby("role")["id"]
        assert ids_by_split.size()["train"] == 20 * fold
        assert ids_by_split.size()["test"] == (23 if fold == 4 else 20)
        assert ids_by_split.max()["train"] < ids_by_split.min()["test"]


def test_walk_forward_requires_at_least_two_folds(rows):
    with pytest.raises(ValueError, match="at least 2 folds"):
        splits.walk_forward_blocks(rows, ["id"], n_folds=1)


def test_walk_forward_uses_last_block_when_fewer_rows_than_blocks(spark):
    assert set(
        to_sorted_pandas(splits.walk_forward_blocks(spark.range(3), ["id"]))["block_no"]
    ) == {4}


def test_policy_splits(spark, medium_data, tmp_path):
    four_way_df = sampling.four_way_split(spark, medium_data, tmp_path)
    assert_same_rows(Store(spark, tmp_path).read("four_way_split"), four_way_df)
    two_way_df = sampling.stratified_split(spark, medium_data)
    for split_df, ratios in (
        (four_way_df, splits.FOUR_WAY_RATIOS),
        (two_way_df, splits.TRAIN_TEST_RATIOS),
    ):
        for _, stratum in to_sorted_pandas(split_df).groupby("has_claim"):
            assert_split_proportions(stratum, ratios)


def test_portfolio_sample_has_no_duplicates_or_gaps(
    spark, medium_data, awkward_data, empty_data
):
    sample = to_sorted_pandas(sampling.portfolio_sample(spark, medium_data), "draw_no")
    assert sample["draw_no"].tolist() == list(range(1, 5001))
    assert sample["id_pol"].is_unique
    assert abs(sample["draw_no"].corr(sample["id_pol"])) < 0.05
    reseeded = to_sorted_pandas(sampling.portfolio_sample(spark, medium_data, seed=1))
    assert set(reseeded["id_pol"]) != set(sample["id_pol"])
    assert sampling.portfolio_sample(spark, awkward_data).count() == 240
    assert sampling.portfolio_sample(spark, empty_data).count() == 0


def test_reserve_band_sample_draws_with_replacement(
    spark, awkward_data, empty_data, either_path
):
    sample = to_sorted_pandas(
        sampling.reserve_band_sample(spark, awkward_data), "draw_no"
    )
    assert sample["draw_no"].tolist() == list(range(1, len(sample) + 1))
    assert not sample["id_pol"].is_unique
    assert sample.notna().all(axis=None)
    assert sample["in_band"].equals(
        sample["avg_severity"].between(sample["p50"], sample["p95"])
    )
    assert sample.equals(
        to_sorted_pandas(sampling.reserve_band_sample(spark, awkward_data), "draw_no")
    )
    assert sampling.reserve_band_sample(spark, empty_data).count() == 0
