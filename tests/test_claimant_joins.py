"""Test that claimant-level tables are joined on the executors and never broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from lossrun.jobs.new_filings import filing_reserve_job
from lossrun.operators.portfolio import is_claimant
from lossrun.plans import inputs
from lossrun.settings import BoostingSettings, Settings


def has_broadcast_exchange(df: DataFrame) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_claimant_join_does_not_broadcast_claim_totals(spark, awkward_data):
    claimants_df = inputs.claimants(spark, awkward_data)
    expected_df = inputs.build_analytical_table(spark, awkward_data).filter(
        is_claimant()
    )
    assert sorted(map(str, claimants_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
    assert not has_broadcast_exchange(claimants_df)


def test_reserve_training_and_scoring_do_not_broadcast_tables(
    spark, awkward_data, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    broadcast_flags = []

    def parquet_spy(writer, *args, **kwargs):
        broadcast_flags.append(has_broadcast_exchange(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    # The few hot keys are broadcast by design, so ensure no key is classified as hot here.
    monkeypatch.setattr("lossrun.operators.joins.SAMPLED_PER_PIECE", 10**6)
    settings = Settings(reserve_boosting=BoostingSettings(trees=1, depth=1))
    filing_reserve_job(spark, awkward_data, settings=settings)
    assert broadcast_flags and not any(broadcast_flags)
