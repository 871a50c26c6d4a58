"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lossrun.sources.tables import SCHEMAS
from lossrun.sql_definitions import load_sql_definitions
from tests import brute_force

LARGE_DATA_LIMITS = {
    "spark.lossrun.rowsPerSlice": "7",
    "spark.lossrun.rowsPerBucket": "50",
    "spark.lossrun.rowsPerTrainingTask": "400",
    "spark.lossrun.rowsPerClassifierTask": "0",
    "spark.lossrun.broadcastBytes": "0",
    "spark.lossrun.inlineCategories": "0",
    "spark.lossrun.groupsPerFit": "2",
    "spark.lossrun.partialsPerMerge": "3",
    "spark.lossrun.filesPerBatch": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_duckdb_query(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(query).to_arrow_table()


def run_reference_query(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_duckdb_query(data_dir, load_sql_definitions()[name])


def records(data_dir: str | Path, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def assert_split_proportions(
    pdf: pd.DataFrame, fractions: Mapping[str, float], split_col="split_name"
) -> None:
    """Assert every row is in a known split and each split is within one row of its target size."""
    counts = pdf[split_col].value_counts(dropna=False)
    assert set(counts.index) <= set(fractions)
    for name, fraction in fractions.items():
        assert abs(counts.get(name, 0) - fraction * len(pdf)) < 1


def to_sorted_pandas(data: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    pdf = table.to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_risk_scores_match_saved_trees(
    result: pd.DataFrame, risks: list[dict], data_dir: str
) -> None:
    """Assert ``result`` matches the saved trees' reference scores for ``risks``, in order."""
    trees = records(data_dir, "model_trees")
    expected = pd.DataFrame(
        brute_force.reference_assessment(trees, risk) for risk in risks
    )
    portfolio_margins = sorted(
        brute_force.margin(trees, "claim", row) for row in records(data_dir, "policies")
    )
    n_at_or_below = np.searchsorted(
        portfolio_margins, expected["claim_margin"], side="right"
    )
    expected["portfolio_pct"] = 100 * n_at_or_below / len(portfolio_margins)
    assert result["lane"].tolist() == expected.pop("lane").tolist()
    common_cols = expected.columns.intersection(result.columns)
    np.testing.assert_allclose(
        result[common_cols], expected[common_cols], rtol=1e-9, atol=1e-12
    )
