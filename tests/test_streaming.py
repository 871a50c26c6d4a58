"""Streaming jobs match batch results regardless of micro-batching, duplicates and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from lossrun.columns import CATEGORICAL_RATING_COLUMNS
from lossrun.sources.store import Store
from lossrun.sources.tables import stream_table
from lossrun.streaming import filings, monitoring, quotes
from lossrun.streaming.consumer import consume
from tests import brute_force
from tests.made_up_tables import generate_edge_case_tables, write_table
from tests.support import (
    assert_risk_scores_match_saved_trees,
    assert_same_rows,
    to_sorted_pandas,
    records,
)

FORM_FIELD_RANGES = {
    "driv_age": (18, 100),
    "veh_age": (0, 30),
    "bonus_malus": (50, 350),
    "exposure": (0, 1),
    "density": (1, 30_000),
}
STREAMING_JOBS = [
    (filings.stream_route_filings, "claim_filings"),
    (filings.stream_daily_lane_load, "claim_filings"),
    (filings.stream_claims_merge, "claim_filings"),
    (monitoring.stream_calibration_drift, "model_scores"),
    (quotes.stream_quote_assessment, "quote_requests"),
]


def get_expected_routing(data_dir) -> pd.DataFrame:
    trees = records(data_dir, "model_trees")
    assessments = pd.DataFrame(
        dict(brute_force.reference_assessment(trees, policy), id_pol=policy["id_pol"])
        for policy in records(data_dir, "policies")
    )
    unique_filings = pd.DataFrame(records(data_dir, "claim_filings")).drop_duplicates(
        "filing_id"
    )
    routed = unique_filings.merge(assessments, on="id_pol", how="left").fillna(
        {"lane": "unmatched"}
    )
    return routed.sort_values("filing_id", ignore_index=True)


def test_routes_filings_to_policy_lane(spark, awkward_data):
    result = to_sorted_pandas(
        filings.stream_route_filings(spark, awkward_data), "filing_id"
    )
    pd.testing.assert_frame_equal(
        result, get_expected_routing(awkward_data)[result.columns]
    )


def test_lane_load_aggregates_by_filing_date(spark, awkward_data):
    routed = get_expected_routing(awkward_data).dropna(subset="filed_at")
    amounts = routed["claim_amount"].where(np.isfinite(routed["claim_amount"]))
    expected = amounts.groupby([routed["filed_at"].dt.date, routed["lane"]]).agg(
        ["size", "sum"]
    )
    result = to_sorted_pandas(
        filings.stream_daily_lane_load(spark, awkward_data), "filed_on", "lane"
    )
    assert list(zip(result["filed_on"], result["lane"])) == list(expected.index)
    np.testing.assert_allclose(result[["n_filings", "total_amount"]], expected)


def test_quotes_are_assessed_or_rejected_on_first_invalid_column(
    spark, awkward_data, either_path
):
    policies = records(awkward_data, "policies")

    def find_first_invalid_column(quote):
        for name, (low, high) in FORM_FIELD_RANGES.items():
            if quote[name] is None or not low <= quote[name] <= high:
                return name
        for name in CATEGORICAL_RATING_COLUMNS:
            if quote[name] is None or all(
                policy[name] != quote[name] for policy in policies
            ):
                return name
        return None

    requests = {
        quote["quote_id"]: quote for quote in records(awkward_data, "quote_requests")
    }
    result = to_sorted_pandas(
        quotes.stream_quote_assessment(spark, awkward_data), "quote_id"
    )
    assert result["quote_id"].tolist() == sorted(requests)
    expected_failures = [
        find_first_invalid_column(requests[quote_id]) for quote_id in sorted(requests)
    ]
    assert result["failed_column"].tolist() == expected_failures
    is_valid = result["failed_column"].isna()
    assert (
        result[~is_valid]
        .drop(columns=["quote_id", "failed_column"])
        .isna()
        .all(axis=None)
    )
    valid = result[is_valid]
    assert_risk_scores_match_saved_trees(
        valid, [requests[quote_id] for quote_id in valid["quote_id"]], awkward_data
    )


@pytest.mark.parametrize(("job", "streamed"), STREAMING_JOBS)
def test_output_is_unchanged_by_batching_and_restart_after_each_write(
    spark, awkward_data, tmp_path, monkeypatch, as_if_large, job, streamed
):
    expected = job(spark, awkward_data).toArrow()
    tables = generate_edge_case_tables()
    stream_rows = tables.pop(streamed)
    for name, rows in tables.items():
        write_table(tmp_path, name, rows)
    write_table(tmp_path, streamed, stream_rows[0::3], part="first")
    output_dir = str(tmp_path / "output")
    job(spark, tmp_path, output_dir)

    write_table(tmp_path, streamed, stream_rows[1::3] + stream_rows[:30], part="second")
    write_table(tmp_path, streamed, stream_rows[2::3], part="third")
    # Later batches must rely on the portfolio data persisted by the first run.
    write_table(tmp_path, "policies", [])
    original_write = Store.write
    injected_failures = []

    def write_then_fail(store, name, *args, **kwargs):
        original_write(store, name, *args, **kwargs)
        injected_failures.append(name)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Store, "write", write_then_fail)
    result = None
    while result is None:
        try:
            result = job(spark, tmp_path, output_dir)
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            assert len(injected_failures) < 10
    assert len(injected_failures) >= 2
    assert_same_rows(result, expected)


def test_running_stream_ingests_new_files(spark, tmp_path):
    write_table(tmp_path, "claim_filings", [{"filing_id": 1}], part="first")
    stream = stream_table(spark, tmp_path, "claim_filings", ["filing_id"])
    batches = []

    def process_batch(batch_df, batch_id):
        batches.append([row.filing_id for row in batch_df.collect()])
        if batch_id:
            raise RuntimeError("stopped by the test")
        write_table(
            tmp_path,
            "claim_filings",
            [{"filing_id": 1}, {"filing_id": 2}],
            part="second",
        )

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        consume(
            stream,
            "filing_id",
            Store(spark, tmp_path / "output"),
            process_batch,
            every="1 second",
        )
    assert batches == [[1], [2]]


def test_invalid_records_are_quarantined(spark, awkward_data, tmp_path):
    store = Store(spark, tmp_path)
    merged = to_sorted_pandas(
        filings.stream_claims_merge(spark, awkward_data, tmp_path)
    )
    unmatched_df = store.read_batches(
        "claims_merge/quarantine", "filing_id bigint, reason string"
    )
    assert set(to_sorted_pandas(unmatched_df)["reason"]) == {
        "null_policy",
        "unknown_policy",
    }
    assert unmatched_df.count() + merged["new_filings"].sum() == 240

    monthly = to_sorted_pandas(
        monitoring.stream_calibration_drift(spark, awkward_data, tmp_path)
    )
    invalid_df = store.read_batches("calibration_drift/quarantine", "score_id bigint")
    assert invalid_df.count() + monthly["n_scores"].sum() == 960


@pytest.mark.parametrize(("job", "streamed"), STREAMING_JOBS)
def test_empty_source_directory_returns_no_rows(spark, tmp_path: Path, job, streamed):
    (tmp_path / f"{streamed}.parquet").mkdir()
    for name in ("policies", "claim_amounts", "model_trees"):
        write_table(tmp_path, name, [])
    assert job(spark, tmp_path).count() == 0


def test_stream_raises_on_missing_table_or_column(spark, tmp_path: Path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        monitoring.stream_calibration_drift(spark, tmp_path)
    pq.write_table(pa.table({"score_id": [1]}), tmp_path / "model_scores.parquet")
    with pytest.raises(ValueError, match="y_prob"):
        monitoring.stream_calibration_drift(spark, tmp_path)
