"""Tests for data transfer, checkpoint cleanup and cache-loss recovery in boosting passes."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from lossrun.files import SharedPath
from lossrun.models.boosting import FeatureSet, Recipe, TrainingSet, passes, training
from lossrun.models.boosting.binning import Binning, BinSplit
from lossrun.models.fitting.blocks import RowBlocks
from lossrun.models.fitting.losses import SquaredLoss
from lossrun.settings import BoostingSettings


@pytest.fixture(scope="module")
def known(spark):
    df = spark.range(4000).withColumns({"density": F.rand(1), "veh_age": F.rand(2)})
    features = FeatureSet(["density", "veh_age"], [])
    target = F.sin(9 * F.col("density")) + F.col("veh_age")
    with TrainingSet(df, "id", features, target, F.lit(False)) as dataset:
        yield dataset


def leaf_values(model) -> list[list[float]]:
    return [tree.leaf_values.tolist() for tree in model.ensemble.trees]


def test_label_and_weight_use_one_byte_each():
    label = np.arange(50_000) % 2.0
    columns = {"density": label, "_target": label, "_weight": 1 + label / 3}
    table = pa.table({**columns, "_held_aside": label > 1})
    block = passes.to_block(Binning({"density": [0.5]}, {}), table)
    assert len(pickle.dumps(block)) < 3.1 * len(table)


@pytest.mark.parametrize("n_rows", [0, 50, 300_000])
def test_joint_aggregation_builds_per_feature_histograms(n_rows):
    rng = np.random.default_rng(1)
    bins_per_feature = [256, 3, 1, 17, 2, 128, 8]
    bins = np.array(
        [rng.integers(n_bins, size=n_rows) for n_bins in bins_per_feature], np.uint8
    )
    grad_hess = rng.integers(-9, 9, n_rows) + 1j * rng.integers(9, size=n_rows)
    offsets = np.cumsum([0, *bins_per_feature])
    expected = np.zeros((2, offsets[-1]), complex)
    for feature_bins, offset in zip(bins, offsets):
        np.add.at(
            expected, ((bins[3] > 5).astype(int), offset + feature_bins), grad_hess
        )
    assert np.array_equal(
        passes._build_histogram([BinSplit(3, 5)], bins, offsets, grad_hess), expected
    )


def test_histograms_are_not_collected_to_driver(spark, known, monkeypatch):
    collected_bytes = []

    def track_result_size(collect):
        def wrapper(data):
            collected = collect(data)
            collected_bytes.append(len(pickle.dumps(collected)))
            return collected

        return wrapper

    for cls, name in ((RDD, "collect"), (type(spark.range(0)), "toArrow")):
        monkeypatch.setattr(cls, name, track_result_size(getattr(cls, name)))
    (model,) = known.train(Recipe(SquaredLoss(), BoostingSettings(trees=3, depth=5)))
    assert [len(tree.splits) for tree in model.ensemble.trees[1:]] == [5] * 3
    assert 0 < sum(collected_bytes) < 20_000


def test_recovers_evicted_blocks_after_checkpoint_cleanup(spark, known, monkeypatch):
    config = Recipe(SquaredLoss(), BoostingSettings(trees=17, depth=2))
    (expected,) = known.train(config)
    original_conclude = RowBlocks.conclude
    checkpoint_dir = SharedPath(spark, spark.sparkContext.getCheckpointDir())

    def clear_cache_and_conclude(blocks, aggregate_rdds, finalize_fn):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        for previous_rdd in aggregate_rdds[:-1]:
            previous_rdd.cleanShuffleDependencies(blocking=True)
        return original_conclude(blocks, aggregate_rdds, finalize_fn)

    monkeypatch.setattr(training, "TREES_PER_REFRESH", 1)
    monkeypatch.setattr(RowBlocks, "conclude", clear_cache_and_conclude)
    existing_checkpoints = set(checkpoint_dir.matches("rdd-*"))
    (model,) = known.train(config)
    assert leaf_values(model) == leaf_values(expected)
    assert 1 <= len(set(checkpoint_dir.matches("rdd-*")) - existing_checkpoints) <= 2
