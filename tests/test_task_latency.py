"""The fixed overhead of a training pass is not repeated for every level of every tree."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import functions as F

from lossrun.models.boosting import FeatureSet, Recipe, TrainingSet, passes
from lossrun.models.fitting.losses import SquaredLoss
from lossrun.settings import BoostingSettings


def test_pass_functions_are_pickled_once_per_fit(spark, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    pickled = []

    def record_pickling(pickler, value):
        if value is passes.measure or value is passes.choose:
            pickled.append(value)
        return original_reducer(pickler, value)

    df = spark.range(500).withColumn("density", F.rand(1))
    features = FeatureSet(["density"], [])
    with TrainingSet(
        df, "id", features, F.col("density"), F.lit(False)
    ) as training_set:
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", record_pickling)
        (model,) = training_set.train(
            Recipe(SquaredLoss(), BoostingSettings(trees=2, depth=2))
        )
    assert model.n_trees == 2
    assert pickled == [passes.measure, passes.choose]


def test_loss_is_pickled_once_per_fit(spark, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    pickled = []

    def record_pickling(pickler, value):
        if value is SquaredLoss:
            pickled.append(value)
        return original_reducer(pickler, value)

    df = spark.range(500).withColumn("density", F.rand(1))
    features = FeatureSet(["density"], [])
    with TrainingSet(
        df, "id", features, F.col("density"), F.lit(False)
    ) as training_set:
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", record_pickling)
        training_set.train(Recipe(SquaredLoss(), BoostingSettings(trees=2, depth=2)))
    assert pickled == [SquaredLoss]
