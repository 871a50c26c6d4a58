"""Streaming jobs for claim filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import CLAIM_TOTAL_COLUMNS, TARGET_COLUMNS
from lossrun.functions.numbers import finite, zero_if_null
from lossrun.functions.outcomes import UNMATCHED, lane
from lossrun.operators import portfolio
from lossrun.operators.joins import join_lookup
from lossrun.operators.quality import without_policy
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.settings import DEFAULTS, LaneThresholds, Settings
from lossrun.sources.keyed_table import KeyedTable
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table, stream_table
from lossrun.streaming.consumer import consume
from lossrun.streaming.totals import add_to_totals

ROUTED_SCHEMA = "filing_id bigint, id_pol bigint, cal_prob double, lane string"
LANE_LOAD_SCHEMA = "filed_on date, lane string, n_filings bigint, total_amount double"


def stream_route_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Route each incoming filing to a lane using the saved claim model's score for its policy.

    Each filing is stored exactly once, even if it arrives late or is duplicated. Filings with no
    matching policy are assigned to the ``unmatched`` lane.
    """
    store = Store(spark, output_dir).child("filing_routing")
    policy_table = _get_or_create_scored_policies(data_dir, store)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append_batch(
            "routed", batch_id, _assign_lanes(batch_df, policy_table, settings.lanes)
        )

    consume(_filings(spark, data_dir), "filing_id", store, route_batch, every)
    return store.read_batches("routed", ROUTED_SCHEMA)


def stream_daily_lane_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Maintain claim counts and amounts by filing date and lane for adjuster workload planning.

    Late-arriving filings update the totals for their original filing date.
    """
    store = Store(spark, output_dir).child("lane_load")
    policy_table = _get_or_create_scored_policies(data_dir, store)
    keys = ["filed_on", "lane"]
    totals_table = KeyedTable(store.child("daily_totals"), keys)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            _assign_lanes(batch_df, policy_table, settings.lanes)
            .groupBy(F.to_date("filed_at").alias("filed_on"), "lane")
            .agg(
                F.count("*").alias("n_filings"),
                zero_if_null(F.sum(finite("claim_amount"))).alias("total_amount"),
            )
        )
        add_to_totals(totals_table, keys, batch_totals_df, batch_id)

    filings_df = _filings(spark, data_dir, "filed_at", "claim_amount").filter(
        F.isnotnull("filed_at")
    )
    consume(filings_df, "filing_id", store, update_totals, every)
    return totals_table.read(LANE_LOAD_SCHEMA)


def stream_claims_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge claim filings into the stored analytical table, updating its totals and targets.

    Each batch reads only the affected partitions and upserts only the affected policies. Filings
    with no matching policy are quarantined.
    """
    store = Store(spark, output_dir).child("claims_merge")
    table = KeyedTable(store.child("analytical_table"), ["id_pol"])
    if not table.exists():
        counters = {"claim_nb": F.col("claim_nb"), "new_filings": F.lit(0)}
        bigint_counters = {
            name: count.cast("bigint") for name, count in counters.items()
        }
        table.upsert(
            inputs.build_analytical_table(spark, data_dir).withColumns(bigint_counters),
            revision=0,
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_df = materialise(table.rows_for(batch_df))
        store.append_batch(
            "quarantine", batch_id, without_policy(batch_df, current_df, "filing_id")
        )
        table.upsert(
            portfolio.build_claim_upserts(current_df, batch_df), revision=batch_id + 1
        )

    filings_df = _filings(spark, data_dir, "filed_at", "claim_amount")
    consume(filings_df, "filing_id", store, merge_batch, every)
    return table.read().select(
        "id_pol", "new_filings", "claim_nb", *CLAIM_TOTAL_COLUMNS, *TARGET_COLUMNS
    )


def _get_or_create_scored_policies(data_dir: str, store: Store) -> KeyedTable:
    """Return the table of ``cal_prob`` by policy, computed once per output directory."""
    table = KeyedTable(store.child("scored_policies"), ["id_pol"])
    if not table.exists():
        models = inputs.load_production_models(store.spark, data_dir)
        scored_df = models.assess(read_table(store.spark, data_dir, "policies"))
        table.upsert(scored_df.select("id_pol", "cal_prob"))
    return table


def _assign_lanes(
    filings_df: DataFrame, policy_table: KeyedTable, thresholds: LaneThresholds
) -> DataFrame:
    scored_df = join_lookup(
        filings_df, policy_table.rows_for(filings_df), ["id_pol"], ["filing_id"]
    )
    return scored_df.withColumn(
        "lane", F.coalesce(lane("cal_prob", thresholds), F.lit(UNMATCHED))
    )


def _filings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return stream_table(
        spark, data_dir, "claim_filings", ["filing_id", "id_pol", *extra_columns]
    )
