"""Calibrator tests and reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from lossrun.plans import calibration
from tests import brute_force
from tests.support import run_reference_query, to_sorted_pandas


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    """Provide the portfolio scores, or edge-case scores with large-data code paths enabled."""
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def get_holdout_sets(data_dir):
    """Yield (model name, calibration set, test set) for each model that has both sets."""
    scores = to_sorted_pandas(
        run_reference_query(data_dir, "usable_scores"), "score_id"
    )
    for name, pdf in scores.groupby("model_name"):
        calibration_pdf, test_pdf = (
            pdf[pdf["holdout"] == split] for split in ("calibration", "test")
        )
        if len(calibration_pdf) and len(test_pdf):
            yield name, calibration_pdf, test_pdf


def predict_calibrated_scores(method, calibration_pdf, scores):
    """Fit a sigmoid or beta calibrator and apply it to ``scores``.

    Return None if the calibrator cannot be fitted.
    """

    def clip_scores(values):
        return (
            np.asarray(values)
            if method == "sigmoid"
            else np.clip(values, 1e-9, 1 - 1e-9)
        )

    def build_design_matrix(p):
        if method == "sigmoid":
            return np.column_stack([p, p**0]), 0.0, []
        a, b, c = np.log(p), -np.log(1 - p), p**0
        columns, offset, bounded_indices = {
            "beta": ([a, b, c], 0.0, [0, 1]),
            "beta_ab": ([a + np.log(2), b - np.log(2)], 0.0, [0, 1]),
            "beta_am": ([a + b, c], 0.0, [0]),
            "beta_bm": ([b, c], a, [0]),
        }[method]
        return np.column_stack(columns), offset, bounded_indices

    p = clip_scores(calibration_pdf["y_prob"].to_numpy())
    labels = calibration_pdf["y_true"].to_numpy()
    p_pos, p_neg = p[labels == 1], p[labels == 0]
    overlap = (
        len(p_pos)
        and len(p_neg)
        and p_pos.min() < p_neg.max()
        and p_neg.min() < p_pos.max()
    )
    if len(set(p)) < 3 or not overlap:
        return None
    features, offset, bounded_indices = build_design_matrix(p)
    coefficients = brute_force.fit_bounded_logistic(
        features, labels, offset, bounded_indices
    )
    features, offset, _ = build_design_matrix(clip_scores(scores.to_numpy()))
    return brute_force.logistic(features @ coefficients + offset)


def assert_calibrated(result, column, data_dir, reference_fn):
    result = to_sorted_pandas(result, "score_id")
    n_expected = 0
    for name, calibration_pdf, test_pdf in get_holdout_sets(data_dir):
        expected = reference_fn(calibration_pdf, test_pdf["y_prob"])
        if expected is not None:
            n_expected += len(expected)
            actual = result[result["model_name"] == name]
            assert actual["score_id"].tolist() == test_pdf["score_id"].tolist()
            np.testing.assert_allclose(actual[column], expected, rtol=1e-7, atol=1e-12)
    assert len(result) == n_expected > 0


@pytest.mark.parametrize(
    "query",
    [
        calibration.calibrator_selection,
        calibration.beta_calibration_variants,
        calibration.drift_recalibration,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).count() == 0
