"""Tests for jobs that score new quotes and filings with saved models or refit with tuned settings."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from lossrun.jobs.new_filings import filing_reserve_job, filing_triage_job
from lossrun.jobs.tuned_refit import tuned_refit_job
from lossrun.models.boosting import TrainingSet
from lossrun.operators.splits import FOUR_WAY_RATIOS
from lossrun.plans import training
from lossrun.settings import DEFAULTS, BoostingSettings, TuningSettings
from lossrun.sources.store import Store
from tests import brute_force
from tests.made_up_tables import (
    generate_edge_case_tables,
    generate_planted_signal_tables,
    write_table,
    write_tables,
)
from tests.support import to_sorted_pandas, records

SMALL_BOOSTING = BoostingSettings(trees=8, rate=0.4, depth=2, patience=3)
SETTINGS = replace(
    DEFAULTS,
    boosting=SMALL_BOOSTING,
    fraud_boosting=SMALL_BOOSTING,
    reserve_boosting=SMALL_BOOSTING,
    tuning=TuningSettings(boosted_trials=3),
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    tables = generate_planted_signal_tables() | {
        "quote_requests": generate_edge_case_tables()["quote_requests"]
    }
    return write_tables(tmp_path_factory.mktemp("served"), tables)


def test_triage_routes_by_both_scores_and_reuses_models_for_new_filings(
    spark, tmp_path, monkeypatch
):
    tables = generate_planted_signal_tables()
    output_dir = tmp_path / "output"
    filings = tables.pop("claim_filings")
    for name, rows in tables.items():
        write_table(tmp_path, name, rows)
    write_table(tmp_path, "claim_filings", filings, part="first")
    first_run = to_sorted_pandas(
        filing_triage_job(spark, tmp_path, output_dir, SETTINGS), "filing_id"
    )
    test_set = first_run.query("split_name == 'test'")
    assert brute_force.auc(test_set["is_fraud"], test_set["fraud_prob"]) > 0.7

    def compute_cost(threshold):
        is_alert = test_set["fraud_prob"] >= threshold
        is_fraud = test_set["is_fraud"] == 1
        return 5000 * (is_fraud & ~is_alert).sum() + 150 * (is_alert & ~is_fraud).sum()

    best_threshold = min(sorted(set(test_set["fraud_prob"])), key=compute_cost)
    for row in first_run.dropna(subset="cal_prob").itertuples():
        high_risk_route = "specialist" if row.fraud_prob >= best_threshold else "review"
        expected_route = (
            "auto-settle"
            if row.cal_prob < 0.1
            else "review" if row.cal_prob < 0.4 else high_risk_route
        )
        assert (row.threshold, row.route) == (best_threshold, expected_route)

    second_batch = [
        filings[0],
        filings[0] | {"filing_id": -1},
        filings[0] | {"filing_id": -2, "id_pol": None},
    ]
    write_table(tmp_path, "claim_filings", second_batch, part="second")
    monkeypatch.delattr(TrainingSet, "train")
    second_run = to_sorted_pandas(
        filing_triage_job(spark, tmp_path, output_dir, SETTINGS)
    ).set_index("filing_id")
    assert len(second_run) == len(first_run) + 2
    score_cols = ["fraud_prob", "cal_prob", "route"]
    assert second_run.loc[-1, score_cols].equals(
        second_run.loc[filings[0]["filing_id"], score_cols]
    )
    assert second_run.loc[-1, "split_name"] == "open"
    assert second_run.loc[-2].dropna().to_dict() == {
        "lane": "unmatched",
        "route": "unmatched",
    }


def test_filing_reserves_match_sorted_policy_quantiles(
    spark, awkward_data, tmp_path, monkeypatch
):
    quantile_cols = ["p50", "p75", "p95"]
    predictions = to_sorted_pandas(
        training.quantile_reserve_models(spark, awkward_data, tmp_path, SETTINGS)
    )
    monkeypatch.delattr(TrainingSet, "train")
    reserves = to_sorted_pandas(
        filing_reserve_job(spark, awkward_data, tmp_path, SETTINGS)
    )
    filing_ids = {row["filing_id"] for row in records(awkward_data, "claim_filings")}
    assert sorted(reserves["filing_id"]) == sorted(filing_ids)
    has_policy = reserves["id_pol"].isin(
        [row["id_pol"] for row in records(awkward_data, "policies")]
    )
    assert np.isfinite(reserves[quantile_cols]).all(axis=1).equals(has_policy)
    claimant_reserves = reserves[reserves["id_pol"].isin(predictions["id_pol"])]
    expected = predictions.set_index("id_pol").loc[
        claimant_reserves["id_pol"], quantile_cols
    ]
    np.testing.assert_allclose(
        claimant_reserves[quantile_cols], np.sort(expected, axis=1)
    )
    coverage = to_sorted_pandas(
        Store(spark, tmp_path).read("filing_reserve_coverage"), "reserve_level"
    )
    paid_filings = reserves[has_policy & (reserves["claim_amount"] > 0)]
    is_covered = paid_filings[quantile_cols].ge(paid_filings["claim_amount"], axis=0)
    np.testing.assert_allclose(coverage["coverage"], is_covered.mean())
    np.testing.assert_allclose(coverage["total_reserve"], reserves[quantile_cols].sum())
