"""Approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossrun.operators import ranking


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, level):
    tolerance = 0.001 + 1 / len(values)
    low, high = np.quantile(
        values, np.clip([level - tolerance, level + tolerance], 0, 1)
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_approximate_auc_is_accurate_for_narrow_score_range(spark):
    score = 0.3 + F.floor(F.col("id") / 7) * 1e-13
    label = (F.pmod(F.hash("id"), F.lit(100_000)) < F.col("id")).cast("int")
    scored_df = spark.range(100_000).select(
        score.alias("y_prob"), label.alias("y_true")
    )
    exact_auc = ranking.roc_auc(scored_df).first().roc_auc
    assert ranking.approximate_roc_auc(scored_df).first().roc_auc == pytest.approx(
        exact_auc, abs=0.0012
    )
