"""Full-size trained models generalize to held-out data."""

from __future__ import annotations

import itertools
from dataclasses import replace

import numpy as np
import pytest
from lossrun.models.class_balance import MissingClassError
from lossrun.operators.splits import TRAIN_TEST_RATIOS
from lossrun.plans import inputs, training
from lossrun.settings import DEFAULTS, BoostingSettings, TuningSettings
from lossrun.sources.store import Store
from tests import brute_force
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.support import assert_split_proportions, to_sorted_pandas


@pytest.fixture(scope="module")
def baseline(spark, medium_data):
    return to_sorted_pandas(training.logistic_claim_model(spark, medium_data), "id_pol")


def assert_comparable_to_baseline(result, baseline):
    for _, class_df in result.groupby("has_claim"):
        assert_split_proportions(class_df, TRAIN_TEST_RATIOS)
    assert result["claim_prob"].between(0, 1).all()
    is_test = result["split_name"] == "test"
    labels = result["has_claim"][is_test]
    model_auc, baseline_auc = (
        brute_force.auc(labels, df["claim_prob"][is_test]) for df in (result, baseline)
    )
    assert model_auc >= baseline_auc - 1 / np.sqrt(labels.sum())


def test_boosted_severity_outperforms_constant_baseline(spark, medium_data):
    result = to_sorted_pandas(training.boosted_severity_model(spark, medium_data))
    assert_split_proportions(result, TRAIN_TEST_RATIOS)
    actual = np.log1p(result["avg_severity"])
    predicted = np.log1p(result["pred_severity"])
    is_train = result["split_name"] == "train"
    for mask in (is_train, ~is_train):
        baseline_mse = ((actual - actual[is_train].mean())[mask] ** 2).mean()
        assert ((actual - predicted)[mask] ** 2).mean() < baseline_mse


def test_log_target_model_has_lowest_mae_and_total_ratio(spark, medium_data):
    report = to_sorted_pandas(
        training.severity_model_comparison(spark, medium_data)
    ).set_index("model_name")
    assert report["mae"].idxmin() == report["total_ratio"].idxmin() == "boosted_log"
    test_df = to_sorted_pandas(
        training.boosted_severity_model(spark, medium_data)
    ).query("split_name == 'test'")
    assert report["n_policies"].tolist() == [len(test_df)] * 3
    expected_mae = (test_df["pred_severity"] - test_df["avg_severity"]).abs().mean()
    assert report["mae"]["boosted_log"] == pytest.approx(expected_mae)


def test_boosted_frequency_outperforms_constant_baseline(spark, medium_data):
    result = to_sorted_pandas(training.boosted_frequency_model(spark, medium_data))
    assert_split_proportions(result, TRAIN_TEST_RATIOS)
    result = result.merge(
        to_sorted_pandas(
            inputs.policies(spark, medium_data).select("id_pol", "exposure")
        )
    )
    train_df, test_df = (
        result[result["split_name"] == name] for name in TRAIN_TEST_RATIOS
    )

    def poisson_loss(rate):
        return (rate - train_df["claim_frequency"] * np.log(rate)).mean()

    assert poisson_loss(train_df["pred_frequency"]) < poisson_loss(
        train_df["claim_frequency"].mean()
    )
    has_claim = test_df["claim_frequency"] > 0
    exposure = test_df["exposure"]
    expected_claims = test_df["pred_frequency"] * exposure
    assert brute_force.auc(has_claim, expected_claims) > brute_force.auc(
        has_claim, exposure
    )


def test_fraud_model_scores_open_filings(spark, medium_data):
    result = to_sorted_pandas(training.fraud_model_on_verdicts(spark, medium_data))
    assert result["filing_id"].is_unique
    assert result["fraud_prob"].between(0, 1).all()
    assert (result["split_name"] == "open").equals(result["is_fraud"].isna())
    for _, class_df in result.groupby("is_fraud"):
        assert_split_proportions(class_df, TRAIN_TEST_RATIOS)
    test_df = result.query("split_name == 'test'")
    assert brute_force.auc(test_df["is_fraud"], test_df["fraud_prob"]) > 0.6


def test_held_out_labels_do_not_leak_into_training(spark, awkward_data, tmp_path):
    settings = replace(DEFAULTS, boosting=BoostingSettings(trees=10, depth=3))
    original = to_sorted_pandas(
        training.boosted_severity_model(spark, awkward_data, settings=settings),
        "id_pol",
    )
    tables = generate_edge_case_tables()
    test_ids = original.query("split_name == 'test'")["id_pol"]
    tables["claim_amounts"] += [
        {"id_pol": id_pol, "claim_amount": 1e6} for id_pol in test_ids
    ]
    modified_dir = write_tables(tmp_path, tables)
    retrained = to_sorted_pandas(
        training.boosted_severity_model(spark, modified_dir, settings=settings),
        "id_pol",
    )
    np.testing.assert_allclose(
        retrained["pred_severity"], original["pred_severity"], rtol=1e-6
    )


@pytest.mark.parametrize(
    ("query", "folder", "n_trials"),
    [
        (training.tune_logistic_model, "logistic_search", 30),
        (training.tune_boosted_model, "boosted_search", 3),
    ],
    ids=["logistic", "boosted"],
)
def test_hyperparameter_search_reports_best_trial(
    spark, medium_data, baseline, tmp_path, query, folder, n_trials
):
    settings = replace(DEFAULTS, tuning=TuningSettings(boosted_trials=3))
    trials = to_sorted_pandas(query(spark, medium_data, tmp_path, settings), "trial_no")
    assert trials["trial_no"].tolist() == list(range(1, n_trials + 1))
    assert (
        not trials.drop(columns=["trial_no", "valid_auc", "is_best"]).duplicated().any()
    )
    assert list(trials.index[trials["is_best"]]) == [trials["valid_auc"].idxmax()]
    predictions = to_sorted_pandas(
        Store(spark, tmp_path).read(f"{folder}/best_validation_predictions")
    )
    best_auc = brute_force.auc(predictions["has_claim"], predictions["probability"])
    assert trials["valid_auc"].max() == pytest.approx(best_auc)
    baseline_auc = brute_force.auc(baseline["has_claim"], baseline["claim_prob"])
    assert best_auc >= baseline_auc - 1 / np.sqrt(predictions["has_claim"].sum())


@pytest.mark.parametrize(
    "query",
    [
        training.boosted_claim_model,
        training.forest_claim_model,
        training.fraud_model_on_verdicts,
        training.tune_boosted_model,
        training.tune_logistic_model,
    ],
)
def test_single_class_raises_missing_class_error(spark, tmp_path, query):
    policies = [{"id_pol": id_pol, "claim_nb": 0} for id_pol in range(20)]
    with pytest.raises(MissingClassError):
        query(spark, write_tables(tmp_path, {"policies": policies}))
