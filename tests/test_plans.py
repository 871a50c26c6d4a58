"""Query plans push down filters, prune columns, and avoid cartesian products and row-wise Python UDFs."""

from __future__ import annotations

import re

import pytest

from lossrun.plans import evaluation, fraud, pricing, quality, routing, scoring


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    plan = get_explain_output(evaluation.reliability_table(spark, small_data), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(y_prob,0\.0\)", plan)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "score_id",
        "model_name",
        "y_prob",
        "y_true",
    ]


@pytest.mark.parametrize(
    "query",
    [
        fraud.fraud_proxy_validation,
        pricing.policy_pure_premium,
        pricing.loss_cost_summary,
        quality.claim_reconciliation,
        routing.lane_summary,
        scoring.feature_attributions,
    ],
)
def test_plans_avoid_expensive_operators(spark, small_data, capsys, query):
    plan = get_explain_output(query(spark, small_data), capsys)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|narrative", plan
    )
