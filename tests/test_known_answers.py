"""Test reports on four synthetic policies against hand-calculated results."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest

from lossrun.plans import evaluation, features, pricing, scoring
from tests.made_up_tables import write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory) -> str:
    q1_end = datetime(2024, 3, 31, 23, 59)
    q3_start = datetime(2024, 7, 1)
    age_split = {"feature": "driv_age", "threshold": 25.0}
    tables = {
        "policies": table(
            "id_pol claim_nb exposure region_code driv_age bonus_malus",
            (1, 2, 1.0, "north", 20.0, 120.0),
            (2, 0, 0.5, "north", 30.0, 50.0),
            (3, 1, 1.0, "south", 30.0, 50.0),
            (4, 0, 0.5, "south", 30.0, 50.0),
        ),
        "claim_amounts": table(
            "id_pol claim_amount", (1, 600.0), (1, 200.0), (3, 100.0), (9, 100.0)
        ),
        "tariff_predictions": table(
            "id_pol freq_boosted sev_glm",
            (1, 0.4, 1000.0),
            (2, 0.2, 2000.0),
            (3, 0.1, 1000.0),
            (4, 0.1, 2000.0),
        ),
        "reserve_estimates": table(
            "id_pol p50 p75 p95", (1, 300.0, 200.0, 900.0), (3, -5.0, 1.0, 2.0)
        ),
        "model_scores": table(
            "score_id model_name scored_at y_prob y_true",
            (1, "m", q1_end, 0.05, 0),
            (2, "m", q1_end, 0.55, 1),
            (2, "m", q1_end, 0.55, 1),
            (3, "m", q3_start, 0.25, 0),
            (4, "m", q3_start, 1.25, 1),
        ),
        "model_trees": table(
            "tree_id model_name splits leaf_values leaf_weights",
            (1, "claim", [age_split], [1.0, -1.0], [1, 3]),
        ),
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), tables)


def test_regional_pure_premium_is_mean_frequency_times_mean_severity(spark, tiny):
    ranked = sorted(pricing.regional_risk_profile(spark, tiny).collect())
    assert [(row.region_code, row.risk_rank) for row in ranked] == [
        ("north", 1),
        ("south", 2),
    ]
    assert [row.pred_pure_premium for row in ranked] == pytest.approx([450, 150])


def test_penalised_driver_premium_covers_half_of_losses(spark, tiny):
    adequacy_df = pricing.segment_price_adequacy(spark, tiny).filter(
        "segment = 'penalised_driver'"
    )
    assert sorted(row.ratio for row in adequacy_df.collect()) == pytest.approx(
        [400 / 800, 400 / 100]
    )


def test_provisions_fix_quantile_crossing_and_scale_by_claim_count(spark, tiny):
    provisions = sorted(pricing.regional_reserve_provisions(spark, tiny).collect())
    assert [tuple(row)[-3:] for row in provisions] == [(400, 600, 1800), (0, 1, 2)]


def test_top_quartile_of_claims_accounts_for_60_percent_of_loss(spark, tiny):
    shares_df = pricing.loss_concentration(spark, tiny, [1, 25, 50, 100])[
        "top_pct", "loss_pct"
    ]
    assert dict(shares_df.collect()) == {1: 60, 25: 60, 50: 80, 100: 100}


def test_young_driver_predicted_frequency_is_twice_the_mean(spark, tiny):
    audit = pricing.fairness_audit(spark, tiny).collect()
    assert sorted(row.impact_ratio for row in audit) == pytest.approx([2 / 3, 2])


def test_ordered_target_encoding_uses_preceding_policies_in_region(spark, tiny):
    rows = features.ordered_target_encoding(spark, tiny).collect()
    encoded = {row.id_pol: row.te_region_code for row in rows}
    for pair in ((1, 2), (3, 4)):
        first, second = sorted(
            pair, key=lambda id_pol: hashlib.md5(f"{id_pol}:42".encode()).hexdigest()
        )
        assert (encoded[first], encoded[second]) == (
            0.5,
            0.75 if first in (1, 3) else 0.25,
        )


def test_lorenz_curve_interpolates_linearly_across_tied_predictions(spark, tiny):
    grid = sorted(
        pricing.lorenz_grid(spark, tiny, 8).filter("weighting = 'policies'").collect()
    )
    expected = [0, 0.125, 0.25, 0.375, 0.5, 0.5, 0.5, 0.75, 1]
    assert [row.claim_share for row in grid] == pytest.approx(expected)


def test_risk_histogram_includes_empty_bins(spark, tiny, empty_data):
    bins = sorted(scoring.calibrated_risk_histogram(spark, tiny).collect())
    assert [row.n_policies for row in bins] == [3, *[0] * 58, 1]
    assert [row.cum_pct for row in bins] == [*[75] * 59, 100]
    assert sum(row.prob_density * row.width for row in bins) == pytest.approx(1)
    assert scoring.calibrated_risk_histogram(spark, empty_data).count() == 0


def test_run_history_compares_each_quarter_with_previous_run(spark, tiny):
    history = evaluation.run_history_comparison(spark, tiny).collect()
    entries = {(row.run_no, row.entry_name): tuple(row)[-3:] for row in history}
    assert len(history) == len(entries) == 16
    assert entries[1, "period"] == ("2024-Q1", None, None)
    assert entries[2, "period"] == ("2024-Q3", None, None)
    assert entries[1, "roc_auc"] == (None, 1, None)
    assert entries[2, "roc_auc"] == (None, None, None)
    assert entries[2, "n_scores"] == (None, 1, -1)
    assert entries[2, "review_pct"] == (None, 100, 100)
    assert entries[2, "brier_score"] == pytest.approx((None, 0.0625, 0.0625 - 0.1025))
