"""Every trained model recovers a signal planted in data with edge cases, measured on the test split."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from lossrun.plans import inputs, training
from lossrun.settings import DEFAULTS, AnomalySettings, BoostingSettings, ForestSettings
from tests import brute_force
from tests.made_up_tables import generate_planted_signal_tables, write_tables
from tests.support import LARGE_DATA_LIMITS, to_sorted_pandas, records, session_options

SMALL_BOOSTING = BoostingSettings(trees=15, rate=0.3, depth=2)
SETTINGS = replace(
    DEFAULTS,
    boosting=SMALL_BOOSTING,
    fraud_boosting=SMALL_BOOSTING,
    reserve_boosting=SMALL_BOOSTING,
    forest=ForestSettings(trees=20, depth=4),
    anomaly=AnomalySettings(trees=5),
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("planted"), generate_planted_signal_tables()
    )


def held_out(spark, data_dir, query) -> pd.DataFrame:
    return to_sorted_pandas(query(spark, data_dir, settings=SETTINGS)).query(
        "split_name == 'test'"
    )


@pytest.mark.parametrize(
    ("query", "label", "score"),
    [
        (training.boosted_claim_model, "has_claim", "claim_prob"),
        (training.forest_claim_model, "has_claim", "claim_prob"),
        (training.fraud_model_on_verdicts, "is_fraud", "fraud_prob"),
    ],
)
def test_classifiers_rank_high_risk_policies_first(spark, planted, query, label, score):
    test_set = held_out(spark, planted, query)
    assert brute_force.auc(test_set[label], test_set[score]) > 0.7


@pytest.mark.parametrize(
    ("query", "key", "predictions"),
    [
        (training.boosted_severity_model, "id_pol", ["pred_severity"]),
        (training.boosted_frequency_model, "id_pol", ["pred_frequency"]),
        (training.quantile_reserve_models, "id_pol", ["p50", "p75", "p95"]),
    ],
)
def test_predictions_recover_planted_risk_ratio(
    spark, planted, query, key, predictions
):
    test_set = held_out(spark, planted, query)
    assert np.isfinite(test_set[predictions]).all(axis=None)
    high_risk_ids = [
        row["id_pol"]
        for row in records(planted, "policies")
        if row["bonus_malus"] == 125
    ]
    medians = test_set[predictions].groupby(test_set[key].isin(high_risk_ids)).median()
    assert (medians.loc[True] / medians.loc[False]).between(4, 12).all()


def test_forest_is_invariant_to_row_order_parallelism_and_size_limits(
    spark, planted, tmp_path, monkeypatch
):
    expected = to_sorted_pandas(
        training.forest_claim_model(spark, planted, settings=SETTINGS), "id_pol"
    )
    reversed_dir = write_tables(
        tmp_path, {"policies": generate_planted_signal_tables()["policies"][::-1]}
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    with session_options(spark, LARGE_DATA_LIMITS):
        actual = to_sorted_pandas(
            training.forest_claim_model(spark, reversed_dir, settings=SETTINGS),
            "id_pol",
        )
    np.testing.assert_allclose(expected["claim_prob"], actual["claim_prob"])


def test_boosting_recovers_signal_in_high_cardinality_feature(spark, tmp_path):
    regions = np.repeat(np.arange(655), np.where(np.arange(655) < 255, 70, 60))
    claims = np.random.default_rng(0).random(len(regions)) < np.where(
        regions < 455, 0.03, 0.3
    )
    policies = [
        {
            "id_pol": policy_id,
            "claim_nb": int(has_claim),
            "region_code": f"R{region:03d}",
        }
        for policy_id, (region, has_claim) in enumerate(zip(regions, claims))
    ]
    data_dir = write_tables(tmp_path, {"policies": policies})
    test_set = to_sorted_pandas(training.boosted_claim_model(spark, data_dir)).query(
        "split_name == 'test'"
    )
    region_auc = brute_force.auc(test_set["has_claim"], regions[test_set["id_pol"]])
    tolerance = 1.5 / np.sqrt(test_set["has_claim"].sum())
    assert (
        brute_force.auc(test_set["has_claim"], test_set["claim_prob"])
        >= region_auc - tolerance
    )
