"""Jointly trained classifiers of different sizes share data passes and match separately trained ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from lossrun.models import catalog
from lossrun.models.boosting import FeatureSet
from lossrun.models.fitting.blocks import RowBlocks
from lossrun.operators.splits import SPLIT_COL, TRAIN
from lossrun.settings import BoostingSettings
from tests.support import session_options


def test_joint_fit_uses_same_number_of_passes_as_longest_separate_fit(
    spark, monkeypatch
):
    df = (
        spark.range(600)
        .toDF("id_pol")
        .withColumns({"density": F.rand(1), SPLIT_COL: F.lit(TRAIN)})
    )
    df = df.withColumn("label", (F.rand(99) < F.col("density")).cast("int"))
    fit_args = (df, FeatureSet(["density"], []), "label")
    configs = [BoostingSettings(2), BoostingSettings(3, 0.3)]
    original_tally, pass_numbers = RowBlocks.tally, []

    def spy_tally(blocks, pass_number, aggregate_fn):
        pass_numbers.append(pass_number)
        return original_tally(blocks, pass_number, aggregate_fn)

    monkeypatch.setattr(RowBlocks, "tally", spy_tally)
    with session_options(spark, {"spark.lossrun.rowsPerClassifierTask": "0"}):
        joint_models = catalog.fit_boosted_classifiers(*fit_args, configs)
        n_shared_passes = len(pass_numbers)
        separate_models = [
            catalog.fit_boosted_classifier(*fit_args, config) for config in configs
        ]
    assert n_shared_passes == max(pass_numbers[n_shared_passes:])
    for joint_model, separate_model in zip(joint_models, separate_models, strict=True):
        assert df.filter(
            joint_model.prediction() != separate_model.prediction()
        ).isEmpty()
