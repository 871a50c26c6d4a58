"""Known-value and input validation tests for the evaluation, routing, fraud and pricing operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lossrun.functions.outcomes import lane
from lossrun.operators import ranking
from lossrun.plans import features, quality
from lossrun.settings import LaneThresholds
from lossrun.sources.store import Store
from tests.support import to_sorted_pandas


def create_scored_df(spark, labels, scores):
    scored_pdf = pd.DataFrame({"y_true": labels, "y_prob": scores}).reset_index(
        names="id"
    )
    return spark.createDataFrame(scored_pdf)


@pytest.mark.parametrize(
    ("labels", "scores", "gini"),
    [
        ([0, 0, 1, 1], [0.05, 0.3, 0.7, 0.95], 1.0),
        ([1, 1, 0, 0], [0.05, 0.3, 0.7, 0.95], -1.0),
        ([0, 1, 0, 1], [0.5, 0.5, 0.5, 0.5], 0.0),
        ([0, 1, 0, 1], [-3.0, 0.6, 2.0, 40.0], 0.5),
        ([1, 1], [0.2, 0.4], None),
    ],
)
def test_gini_depends_only_on_score_order(spark, labels, scores, gini):
    assert ranking.roc_auc(create_scored_df(spark, labels, scores)).first().gini == gini


def test_gini_is_near_zero_for_random_scores(spark):
    rng = np.random.default_rng(11)
    scored_df = create_scored_df(spark, rng.integers(0, 2, 4000), rng.random(4000))
    assert abs(ranking.roc_auc(scored_df).first().gini) < 0.06


def test_average_precision_is_not_interpolated(spark):
    scored_df = create_scored_df(spark, [0, 1, 0, 1], [0.1, 0.3, 0.4, 0.8])
    report = ranking.build_classification_report(scored_df).first()
    assert report.avg_precision == pytest.approx((1 + 2 / 3) / 2)


def test_gains_and_lorenz_curves_reach_100_percent(spark):
    rng = np.random.default_rng(12)
    scores = rng.random(300)
    scored_df = create_scored_df(spark, (rng.random(300) < scores).astype(int), scores)
    gains = to_sorted_pandas(ranking.compute_gains_and_lift(scored_df, "id"), "decile")
    assert gains["n_scores"].tolist() == [30] * 10
    assert gains["cum_capture_pct"].is_monotonic_increasing
    assert gains["cum_capture_pct"].iloc[-1] == 100
    assert gains["lift"].iloc[0] > 1 > gains["lift"].iloc[-1]
    assert set(
        to_sorted_pandas(ranking.compute_lorenz_curve(scored_df), "score")
        .drop(columns="score")
        .iloc[-1]
    ) == {1.0}


def test_invalid_labels_and_probabilities_raise(spark):
    with pytest.raises(PySparkException, match="labels must be 0/1, found 2"):
        ranking.roc_auc(create_scored_df(spark, [0, 1, 2], [0.2, 0.4, 0.6]))
    with pytest.raises(PySparkException, match=r"must lie in \[0, 1\], found 1.5"):
        create_scored_df(spark, [0], [1.5]).select(lane("y_prob")).collect()


def test_lane_thresholds_are_inclusive_lower_bounds(spark):
    scored_df = create_scored_df(spark, [0] * 4, [0.0, 0.1, 0.4, 1.0]).orderBy("id")
    lanes = to_sorted_pandas(
        scored_df.select(
            lane("y_prob").alias("usual"), lane("y_prob", LaneThresholds(0.2, 0.5))
        )
    )
    assert lanes["usual"].tolist() == [
        "auto-settle",
        "review",
        "investigate",
        "investigate",
    ]
    assert lanes.iloc[:, 1].tolist() == [
        "auto-settle",
        "auto-settle",
        "review",
        "investigate",
    ]


def test_quality_checks_quarantine_invalid_rows(spark, awkward_data, tmp_path):
    store = Store(spark, tmp_path)
    report = to_sorted_pandas(quality.score_validation(spark, awkward_data, tmp_path))
    invalid_df = store.read("quarantine/model_scores").where(F.size("reasons") > 0)
    assert invalid_df.count() == (report["n_scores"] - report["n_usable"]).sum()
    issues = to_sorted_pandas(
        quality.claim_reconciliation(spark, awkward_data, tmp_path)
    )
    reason_counts = to_sorted_pandas(store.read("quarantine/claim_amounts"))[
        "reason"
    ].value_counts()
    assert (
        reason_counts["unknown_policy"]
        == issues.query("issue == 'no_policy'")["claim_rows"].sum()
    )
    assert reason_counts["null_policy"] > 0


def test_warns_on_missing_engineered_feature_values(spark, awkward_data):
    with pytest.warns(UserWarning, match=r"\d+ values are missing"):
        features.risk_features(spark, awkward_data)
