"""Tests for linear model fitting and prediction."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from lossrun.models import catalog
from lossrun.plans import inputs, training
from lossrun.sql_definitions import load_sql_definitions
from tests.made_up_tables import write_tables
from tests.support import to_sorted_pandas, run_duckdb_query


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def design(data_dir, train_ids) -> np.ndarray:
    """Build the design matrix for all policies via SQL, including an intercept column.

    Preprocessing statistics come only from the policies in ``train_ids``.
    """
    sql = load_sql_definitions()
    train_cte = (
        f"policies AS (SELECT * FROM main.policies WHERE id_pol IN {tuple(train_ids)})"
    )
    query = f"""
        WITH scalers AS (WITH {train_cte} SELECT * FROM ({sql["number_scalers"]})),
            codes AS (WITH {train_cte} SELECT * FROM ({sql["category_codes"]}))
        SELECT * FROM ({sql["prepared_features"]})
    """
    return (
        to_sorted_pandas(run_duckdb_query(data_dir, query), "id_pol")
        .assign(id_pol=1)
        .to_numpy(float)
    )


def test_exposure_weighted_fit_matches_total_claim_count(spark, small_data):
    policies_df = inputs.policies(spark, small_data).where(
        "was_exposed AND claim_nb >= 0"
    )
    model = catalog.fit_poisson_frequency(policies_df, weigh_by_exposure=True)
    result = to_sorted_pandas(model.predict(policies_df, "id_pol", "rate"))
    assert result["rate"] @ result["exposure"] == pytest.approx(
        result["claim_nb"].sum()
    )


@pytest.mark.parametrize(
    "query",
    [
        training.logistic_claim_model,
        training.gamma_severity_model,
        training.poisson_frequency_model,
    ],
)
def test_predictions_are_null_without_claims(spark, tmp_path, empty_data, query):
    policies = [
        {"id_pol": id_pol, "claim_nb": 0, "exposure": 1.0} for id_pol in range(3)
    ]
    rows = query(spark, write_tables(tmp_path, {"policies": policies})).collect()
    assert [row[-1] for row in rows] == [None] * 3
    assert query(spark, empty_data).count() == 0
