"""Scores and feature attributions from saved trees match a row-by-row reference implementation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from lossrun.columns import CATEGORICAL_RATING_COLUMNS, RATING_COLUMNS
from lossrun.plans import scoring
from tests import brute_force
from tests.made_up_tables import write_tables
from tests.support import (
    assert_risk_scores_match_saved_trees,
    to_sorted_pandas,
    records,
)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_portfolio_scores(spark, request, data, either_path):
    data_dir = request.getfixturevalue(data)
    policies = sorted(
        records(data_dir, "policies"), key=lambda policy: policy["id_pol"]
    )
    assert_risk_scores_match_saved_trees(
        to_sorted_pandas(scoring.score_portfolio(spark, data_dir), "id_pol"),
        policies,
        data_dir,
    )


def test_scenarios_cover_every_complete_profile(spark, awkward_data, either_path):
    result = to_sorted_pandas(scoring.scenario_grid_scoring(spark, awkward_data))
    policies = pd.DataFrame(records(awkward_data, "policies"))
    profiles = policies[list(CATEGORICAL_RATING_COLUMNS)].dropna().drop_duplicates()
    assert len(
        result.drop_duplicates(["scenario", *CATEGORICAL_RATING_COLUMNS])
    ) == 4 * len(profiles)
    preset_cols = ("driv_age", "veh_age", "bonus_malus", "exposure", "density")
    presets = {
        "low_risk": (45, 8, 80, 1.0, 250),
        "young_driver": (22, 2, 115, 0.5, 3000),
        "senior_driver": (76, 6, 95, 0.8, 400),
        "high_risk": (24, 1, 150, 1.0, 9000),
    }
    risks = [
        dict(zip(preset_cols, presets[row["scenario"]]), **row)
        for row in result.to_dict("records")
    ]
    assert_risk_scores_match_saved_trees(result, risks, awkward_data)


def test_contributions_are_shapley_values(spark, awkward_data):
    trees = [
        tree
        for tree in records(awkward_data, "model_trees")
        if tree["model_name"] == "claim"
    ]
    result = to_sorted_pandas(
        scoring.feature_attributions(spark, awkward_data)
    ).set_index("id_pol")
    for policy in records(awkward_data, "policies")[:40]:
        shap_by_tree = [
            brute_force.reference_shapley_values(tree, policy) for tree in trees
        ]
        expected = {
            f"phi_{name}": sum(phi.get(name, 0) for phi in shap_by_tree)
            for name in RATING_COLUMNS
        }
        expected["margin"] = brute_force.margin(trees, "claim", policy)
        expected["base_value"] = sum(
            brute_force.coalition_value(tree, policy, set()) for tree in trees
        )
        assert result.loc[policy["id_pol"]].to_dict() == pytest.approx(
            expected, abs=1e-12
        )


def test_contributions_sum_to_margin_and_match_importance_report(spark, medium_data):
    attributions = to_sorted_pandas(
        scoring.feature_attributions(spark, medium_data), "id_pol"
    ).set_index("id_pol")
    np.testing.assert_allclose(
        attributions.drop(columns="margin").sum(axis=1),
        attributions["margin"],
        atol=1e-12,
    )
    report = to_sorted_pandas(
        scoring.feature_importance_report(spark, medium_data), "importance_rank"
    )
    contributions = attributions["phi_" + report["feature"]]
    assert report["importance_rank"].tolist() == list(range(1, 11))
    assert report["mean_abs_contribution"].is_monotonic_decreasing
    np.testing.assert_allclose(
        report["mean_abs_contribution"], contributions.abs().mean()
    )
    np.testing.assert_allclose(report["min_contribution"], contributions.min())
    np.testing.assert_allclose(report["max_contribution"], contributions.max())
    assert set(report["top_id_pol"]) == {attributions["margin"].idxmax()}
    np.testing.assert_allclose(
        report["top_contribution"], contributions.loc[attributions["margin"].idxmax()]
    )


def test_effects_are_summarised_by_category_and_quantile_band(spark, awkward_data):
    policies = pd.DataFrame(records(awkward_data, "policies"), dtype=object)
    attributions = policies.merge(
        to_sorted_pandas(scoring.feature_attributions(spark, awkward_data))
    )
    profile = to_sorted_pandas(
        scoring.feature_effect_profile(spark, awkward_data), "category", "band_no"
    )
    metric_cols = [
        "n_policies",
        "mean_contribution",
        "min_contribution",
        "max_contribution",
    ]
    for name in RATING_COLUMNS:
        if name in CATEGORICAL_RATING_COLUMNS:
            level = attributions[name].map(str, na_action="ignore")
        else:
            values = attributions[name].astype(float).where(np.isfinite)
            bin_edges = values.quantile(np.arange(1, 10) / 10)
            level = pd.Series(np.searchsorted(bin_edges, values)).where(values.notna())
        by_level = attributions[f"phi_{name}"].groupby(level, dropna=False)
        expected = by_level.agg(["size", "mean", "min", "max"])
        np.testing.assert_allclose(
            profile[profile["feature"] == name][metric_cols], expected
        )


def test_quote_explanations_rank_shapley_values_without_duplicates(spark, awkward_data):
    trees = [
        tree
        for tree in records(awkward_data, "model_trees")
        if tree["model_name"] == "claim"
    ]
    quotes = {
        quote["quote_id"]: quote for quote in records(awkward_data, "quote_requests")
    }
    reasons = to_sorted_pandas(
        scoring.quote_explanations(spark, awkward_data), "quote_id", "reason_rank"
    )
    assert reasons["reason_rank"].tolist() == list(range(1, 11)) * len(quotes)
    for quote_id, quote_reasons in reasons.groupby("quote_id"):
        shap_by_tree = [
            brute_force.reference_shapley_values(tree, quotes[quote_id])
            for tree in trees
        ]
        expected = [
            sum(phi.get(name, 0) for phi in shap_by_tree)
            for name in quote_reasons["feature"]
        ]
        np.testing.assert_allclose(quote_reasons["contribution"], expected, atol=1e-12)
        assert quote_reasons["contribution"].abs().is_monotonic_decreasing


def test_scoring_handles_empty_policy_or_tree_tables(spark, empty_data, tmp_path):
    assert scoring.feature_effect_profile(spark, empty_data).count() == 0
    assert scoring.feature_importance_report(spark, empty_data).count() == 0
    (scored_row,) = scoring.score_portfolio(
        spark, write_tables(tmp_path, {"policies": [{"id_pol": 1}]})
    ).collect()
    assert (scored_row.raw_prob, scored_row.severity, scored_row.portfolio_pct) == (
        0.5,
        0.0,
        100.0,
    )


@pytest.mark.parametrize(
    ("values", "weights", "query"),
    [
        ([0.1], [1, 1], scoring.score_portfolio),
        ([0.1, math.nan], [1, 1], scoring.score_portfolio),
        ([0.1, None], [1, 1], scoring.score_portfolio),
        ([0.1, 0.2], [1, 0], scoring.feature_attributions),
        ([0.1, 0.2], [1], scoring.feature_attributions),
    ],
)
def test_malformed_tree_raises(spark, tmp_path, values, weights, query):
    tree = {
        "tree_id": 1,
        "model_name": "claim",
        "splits": [{"feature": "density", "threshold": 1}],
    }
    tree |= {"leaf_values": values, "leaf_weights": weights}
    with pytest.raises(ValueError, match="leaf"):
        query(spark, write_tables(tmp_path, {"model_trees": [tree]}))


def test_trees_exceeding_size_limit_raise(spark, tmp_path, monkeypatch):
    split = {"feature": "region_code", "categories": [f"R{i}" for i in range(1000)]}
    tree = {"tree_id": 1, "model_name": "claim", "splits": [split]}
    tree |= {"leaf_values": [0.1, 0.2], "leaf_weights": [1, 1]}
    monkeypatch.setattr("lossrun.models.boosting.trees.MAX_SAVED_BYTES", 4000)
    with pytest.raises(ValueError, match="4,000 bytes"):
        scoring.score_portfolio(spark, write_tables(tmp_path, {"model_trees": [tree]}))
