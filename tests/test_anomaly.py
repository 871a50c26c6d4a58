"""Tests for isolation forest flags and the combined anomaly score."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lossrun.models import anomaly
from lossrun.plans import fraud
from tests.support import run_reference_query, to_sorted_pandas


def create_points_df(spark, points):
    pdf = pd.DataFrame(points, dtype=float).add_prefix("x").reset_index(names="id")
    return spark.createDataFrame(pdf)


def load_claimant_features(data_dir):
    features = to_sorted_pandas(
        run_reference_query(data_dir, "anomaly_feature_matrix"), "id_pol"
    )
    return features.pop("id_pol").to_numpy(), features.to_numpy()


def test_isolation_forest_flags_top_five_percent(spark, medium_data):
    scores = to_sorted_pandas(fraud.isolation_forest_scores(spark, medium_data))
    assert scores["flagged"].equals(
        scores["iso_score"] > scores["iso_score"].quantile(0.95)
    )


def test_combined_score_averages_min_max_scaled_scores_and_ranks_top_ten(
    spark, awkward_data
):
    result = to_sorted_pandas(
        fraud.combined_anomaly_score(spark, awkward_data), "id_pol"
    )
    scores = result[["iso_score", "lof"]]
    expected = ((scores - scores.min()) / (scores.max() - scores.min())).mean(axis=1)
    np.testing.assert_allclose(result["anomaly_score"], expected)
    ranks = result.sort_values("anomaly_score", ascending=False, kind="stable")[
        "top_rank"
    ]
    assert ranks.head(10).tolist() == list(range(1, 11))
    assert ranks.count() == 10
