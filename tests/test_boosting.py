"""Test that gradient boosting matches its specification regardless of partitioning."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lossrun.models.boosting import (
    BoostedModel,
    FeatureSet,
    Recipe,
    TrainingSet,
    training,
)
from lossrun.models.fitting.blocks import RowBlocks
from lossrun.models.fitting.losses import (
    GammaLoss,
    LogLoss,
    PinballLoss,
    PoissonLoss,
    SquaredLoss,
)
from lossrun.settings import BoostingSettings
from lossrun.sources.store import Store
from tests import brute_force
from tests.support import to_sorted_pandas

FEATURES = FeatureSet(["density", "veh_age"], ["area"])


@pytest.fixture(scope="module")
def examples() -> pd.DataFrame:
    """Generate examples whose target steps up for high density, missing density and two areas."""
    rng, n_rows = np.random.default_rng(2), 3000
    pdf = pd.DataFrame(
        {
            "id": range(n_rows),
            "density": rng.choice([*range(10), np.nan, np.inf], n_rows),
            "veh_age": rng.normal(size=n_rows),
            "area": rng.choice(["a", "b", "c", "d", None], n_rows),
        }
    )
    is_finite = np.isfinite(pdf["density"])
    pdf["signal"] = (is_finite & (pdf["density"] > 4)) + 2.0 * ~is_finite
    pdf["signal"] += 3.0 * pdf["area"].isin(["a", "d"])
    return pdf.assign(target=pdf["signal"] + rng.normal(scale=0.3, size=n_rows))


def train(
    spark, examples, *configs, target="target", held_aside="false", **options
) -> list[BoostedModel]:
    df = spark.createDataFrame(examples)
    with TrainingSet(
        df, "id", FEATURES, F.expr(target), F.expr(held_aside), **options
    ) as dataset:
        return dataset.train(*configs)


def predict(spark, examples, model) -> np.ndarray:
    scored_df = spark.createDataFrame(examples).select(
        "id", model.prediction().alias("value")
    )
    return to_sorted_pandas(scored_df, "id")["value"].to_numpy()


def test_leaf_values_are_newton_steps_on_current_residuals(
    spark, examples, either_path, monkeypatch
):
    monkeypatch.setattr(training, "TREES_PER_REFRESH", 5)
    examples = examples[examples["area"] == "a"].reset_index(drop=True)
    settings = BoostingSettings(trees=24, rate=0.2, depth=3, leaf_penalty=2.0)
    (model,) = train(spark, examples, Recipe(SquaredLoss(), settings))
    intercept_tree, *trees = model.ensemble.trees
    assert len(trees) == 24
    margin = np.full(len(examples), examples["target"].mean())
    assert intercept_tree.leaf_values == pytest.approx(margin[:1])
    rows = examples.to_dict("records")
    for splits, values, weights in trees:
        leaf_ids = sum(
            np.array([brute_force.evaluate_split(split._asdict(), row) for row in rows])
            << level
            for level, split in enumerate(splits)
        )
        counts = np.bincount(leaf_ids, minlength=len(values))
        steps = np.bincount(leaf_ids, examples["target"] - margin, len(values)) / (
            counts + 2.0
        )
        np.testing.assert_allclose(values, 0.2 * steps, atol=1e-6)
        assert weights.tolist() == np.maximum(counts, 1).tolist()
        margin += values[leaf_ids]
    np.testing.assert_allclose(predict(spark, examples, model), margin)
    assert np.abs(margin - examples["signal"]).mean() < 0.05


def test_splits_maximise_gain_across_features_on_current_residuals(spark, examples):
    examples = examples[:150].assign(
        area="a", density=examples["density"].replace(np.inf, np.nan)
    )
    (model,) = train(
        spark, examples, Recipe(SquaredLoss(), BoostingSettings(3, 0.5, 4, 2.0))
    )
    residual = examples["target"] - examples["target"].mean()

    def score_split(leaf_ids, name, threshold):
        groups = residual.groupby([leaf_ids, examples[name] > threshold])
        return (groups.sum() ** 2 / (groups.size() + 2.0)).sum()

    candidates = [
        (name, value)
        for name in FEATURES.numeric
        for value in {-np.inf, *examples[name]}
    ]
    for splits, values, _ in model.ensemble.trees[1:]:
        leaf_ids = np.zeros(len(examples), int)
        for level, (name, threshold, _) in enumerate(splits):
            best_score = max(
                score_split(leaf_ids, *candidate) for candidate in candidates
            )
            assert score_split(leaf_ids, name, threshold) == pytest.approx(best_score)
            leaf_ids += (examples[name] > threshold).to_numpy() << level
        residual -= values[leaf_ids]


def test_learns_signal_in_top_percentile_of_numeric_feature(spark, examples):
    in_tail = examples["veh_age"] > examples["veh_age"].quantile(0.99)
    train_pdf = examples.assign(target=10.0 * in_tail)
    (model,) = train(
        spark,
        train_pdf,
        Recipe(SquaredLoss(), BoostingSettings(trees=6, rate=0.7, depth=1)),
    )
    predicted = predict(spark, train_pdf, model)
    assert predicted[in_tail].mean() > 8
    assert predicted[~in_tail].mean() < 0.1


def test_unique_categories_do_not_leak_target(spark, examples):
    train_pdf = examples.assign(area=examples["id"].astype(str))
    (model,) = train(
        spark, train_pdf, Recipe(SquaredLoss(), BoostingSettings(trees=3, depth=2))
    )
    assert all(
        split.feature != "area"
        for tree in model.ensemble.trees
        for split in tree.splits
    )


def test_model_depends_on_seed_but_not_execution_mode(spark, examples):
    config = Recipe(LogLoss(), BoostingSettings(trees=10, depth=3))
    distributed, single_task, reseeded = (
        predict(
            spark,
            examples,
            *train(spark, examples, config, target="target > 2", **options),
        )
        for options in ({}, {"task_rows": 3000}, {"task_rows": 3000, "seed": 1})
    )
    assert np.array_equal(distributed, single_task)
    assert not np.array_equal(single_task, reseeded)


def test_categorical_split_selects_optimal_subset(spark, examples):
    (model,) = train(
        spark, examples, Recipe(SquaredLoss(), BoostingSettings(trees=1, depth=1))
    )

    def compute_sse(subset):
        groups = examples["target"].groupby(examples["area"].isin(subset))
        return (groups.var(ddof=0) * groups.size()).sum()

    subsets = [
        subset
        for size in (1, 2, 3, 4)
        for subset in itertools.combinations("abcd", size)
    ]
    predicted = predict(spark, examples, model)
    assert set(examples["area"][predicted == predicted.max()]) == set(
        min(subsets, key=compute_sse)
    )


def test_validation_set_triggers_early_stopping_on_noise(spark, examples):
    config = Recipe(
        SquaredLoss(), BoostingSettings(trees=500, rate=0.3, depth=5, patience=5)
    )
    (model,) = train(
        spark, examples, config, target="target - signal", held_aside="id < 1000"
    )
    assert 1 <= model.n_trees <= 5


def test_joint_training_matches_separate_training(spark, examples):
    configs = [
        Recipe(SquaredLoss(), BoostingSettings(trees=n, depth=n // 2)) for n in (4, 9)
    ]
    for joint_model, config in zip(train(spark, examples, *configs), configs):
        (separate_model,) = train(spark, examples, config)
        np.testing.assert_allclose(
            predict(spark, examples, joint_model),
            predict(spark, examples, separate_model),
        )


def test_clearing_cache_between_passes_preserves_predictions(
    spark, examples, monkeypatch
):
    config = Recipe(SquaredLoss(), BoostingSettings(trees=8, depth=2))
    monkeypatch.setattr(training, "TREES_PER_REFRESH", 1)
    expected = predict(spark, examples, *train(spark, examples, config))
    original_total = RowBlocks.total

    def clear_cache_and_total(blocks, map_fn):
        spark.catalog.clearCache()
        return original_total(blocks, map_fn)

    monkeypatch.setattr(RowBlocks, "total", clear_cache_and_total)
    np.testing.assert_allclose(
        predict(spark, examples, *train(spark, examples, config)), expected
    )


def test_quantile_coverage_matches_nominal_level_in_each_segment(spark, examples):
    cost = np.exp(examples["target"] / 3)
    baseline = cost.quantile(0.8)
    config = Recipe(
        PinballLoss(0.8, baseline, np.log(cost).std()),
        BoostingSettings(80, 0.15, 3),
        baseline,
    )
    (model,) = train(spark, examples, config, target="exp(target / 3)")
    covered = cost <= predict(spark, examples, model)
    np.testing.assert_allclose(
        covered.groupby(examples["signal"]).mean(), 0.8, atol=0.03
    )


def test_predictions_match_after_reload_and_equal_sum_of_contributions(
    spark, examples, tmp_path
):
    (trained,) = train(
        spark, examples, Recipe(SquaredLoss(), BoostingSettings(trees=6, depth=4))
    )
    imputed_features = FeatureSet(
        FEATURES.numeric, FEATURES.categorical, {"density": 7.0, "veh_age": None}
    )
    model = BoostedModel(imputed_features, trained.ensemble, trained.link)
    model.save(Store(spark, tmp_path))
    unseen_pdf = examples.assign(area=examples["area"].replace("b", "never seen"))
    expected = predict(spark, unseen_pdf, model)
    loaded = BoostedModel.load(Store(spark, tmp_path))
    assert np.array_equal(predict(spark, unseen_pdf, loaded), expected)
    contribs = spark.createDataFrame(unseen_pdf).select(
        "id", model.explanation().alias("parts")
    )
    contribs = to_sorted_pandas(contribs.select("id", "parts.*"), "id").drop(
        columns=["id", "margin"]
    )
    np.testing.assert_allclose(contribs.sum(axis=1), expected)


@pytest.mark.parametrize("loss", [SquaredLoss(), LogLoss(), PoissonLoss(), GammaLoss()])
def test_gradient_and_hessian_match_finite_differences(loss):
    margin = np.linspace(-3, 3, 7)
    target = np.linspace(0.1, 0.9, 7)
    step = 1e-4
    f_minus, f_mid, f_plus = (
        loss.values(margin + shift, target) for shift in (-step, 0, step)
    )
    gradient, hessian = loss.slopes(margin, target)
    np.testing.assert_allclose(gradient, (f_plus - f_minus) / (2 * step), atol=1e-6)
    np.testing.assert_allclose(
        hessian, (f_plus - 2 * f_mid + f_minus) / step**2, atol=1e-5
    )
