"""Triage and reserving jobs for newly filed claims, using models trained once and then reused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import RATING_COLUMNS
from lossrun.functions.numbers import clip_lower, finite
from lossrun.functions.outcomes import AUTO_SETTLE, REVIEW, SPECIALIST, UNMATCHED, lane
from lossrun.models.boosting import BoostedModel
from lossrun.models.catalog import ReserveModels
from lossrun.models.serving import ClaimModel, split_portfolio
from lossrun.operators import fraud, reserving
from lossrun.operators.joins import join_lookup, join_salted
from lossrun.operators.routing import two_score_route
from lossrun.operators.splits import SPLIT_COL, TEST, in_split
from lossrun.plans import inputs, training
from lossrun.runtime import run_in_parallel, create_local_df, materialise
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.keyed_table import KeyedTable
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table, stream_table
from lossrun.streaming.consumer import consume

TRIAGED_SCHEMA = (
    "filing_id bigint, id_pol bigint, is_fraud int, split_name string, fraud_prob double, "
    "threshold double, fraud_alert boolean, cal_prob double, lane string, route string"
)
ROUTES = (AUTO_SETTLE, REVIEW, SPECIALIST, UNMATCHED)

_FILING_COLUMNS = ("filing_id", "id_pol", "claim_amount")
_THRESHOLD_PATH = "models/fraud_threshold"


def filing_triage_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming claim with the saved fraud and claim models, and queue it by route.

    A claim is routed to a specialist if its policy is in the investigate lane and its fraud score
    reaches the threshold that minimised cost on the test set. Missing models are trained first.
    Filings seen during training keep their verdict and split; all others are marked ``open`` and
    can be scored without a review.
    """
    store = Store(spark, output_dir)
    triage_store = store.child("filing_triage")
    policy_table = KeyedTable(triage_store.child("policies"), ["id_pol"])
    verdict_table = KeyedTable(triage_store.child("verdicts"), ["filing_id"])

    def prepare_policies() -> None:
        if not ClaimModel.is_saved(store):
            portfolio = split_portfolio(inputs.policies(spark, data_dir), settings)
            ClaimModel.train(portfolio, store, settings)
        if not policy_table.exists():
            rating_df = read_table(spark, data_dir, "policies").select(
                "id_pol", *RATING_COLUMNS
            )
            policy_table.upsert(ClaimModel.load(store).score(rating_df, "id_pol"))

    def prepare_fraud_model() -> None:
        if not store.has(training.FRAUD_SCORES):
            training.fraud_model_on_verdicts(spark, data_dir, store.root, settings)
        if not store.has(_THRESHOLD_PATH):
            labelled_df = store.read(training.FRAUD_SCORES).filter(
                F.isnotnull("is_fraud")
            )
            verdict_table.upsert(labelled_df.drop("fraud_prob"), revision=0)
            store.write(
                _THRESHOLD_PATH,
                _build_threshold_table(labelled_df.filter(in_split(TEST)), settings),
            )

    run_in_parallel(spark, [prepare_policies, prepare_fraud_model])
    fraud_model = BoostedModel.load(store.child(training.FRAUD_MODEL))
    threshold = store.read(_THRESHOLD_PATH).first().threshold
    output_columns = create_local_df(spark, [], TRIAGED_SCHEMA).columns

    def triage_batch(filings_df: DataFrame, batch_id: int) -> None:
        has_policy = F.isnotnull("cal_prob")
        score_columns = {
            SPLIT_COL: F.when(has_policy, F.coalesce(SPLIT_COL, F.lit(training.OPEN))),
            "fraud_prob": F.when(has_policy, fraud_model.prediction()),
            "threshold": F.when(has_policy, threshold),
            "lane": F.coalesce(lane("cal_prob", settings.lanes), F.lit(UNMATCHED)),
        }
        triaged_df = (
            join_lookup(
                filings_df, policy_table.rows_for(filings_df), ["id_pol"], ["filing_id"]
            )
            .join(verdict_table.rows_for(filings_df), "filing_id", "left")
            .withColumns(score_columns)
            .withColumn("fraud_alert", F.col("fraud_prob") >= F.col("threshold"))
            .withColumn("route", two_score_route())
        )
        triaged_df = materialise(triaged_df.select(output_columns))
        for route in ROUTES:
            triage_store.append_batch(
                f"queues/{route}", batch_id, triaged_df.filter(F.col("route") == route)
            )

    filings_stream = stream_table(spark, data_dir, "claim_filings", _FILING_COLUMNS)
    consume(filings_stream, "filing_id", triage_store, triage_batch, every)
    queue_dfs = (
        triage_store.read_batches(f"queues/{route}", TRIAGED_SCHEMA) for route in ROUTES
    )
    return reduce(DataFrame.unionByName, queue_dfs)


def filing_reserve_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate best, prudent and stressed reserves for each filing with the saved quantile models.

    The models are shared with ``quantile_reserve_models`` and trained only if missing from the
    output directory. Quantile crossing is corrected, and filings with no matching policy get null
    reserves. Also writes each level's total and its coverage of the positive claim amounts.
    """
    store = Store(spark, output_dir)
    levels = reserving.RESERVE_LEVELS
    model_store = store.child(training.RESERVE_MODELS_PATH)
    if not ReserveModels.is_saved(model_store):
        training.quantile_reserve_models(spark, data_dir, store.root, settings)
    predictions = ReserveModels.load(model_store).predictions()

    filings_df = read_table(spark, data_dir, "claim_filings").select(*_FILING_COLUMNS)
    filings_df = materialise(
        filings_df.withColumn("claim_amount", finite("claim_amount")).distinct()
    )
    matched_policies_df = read_table(spark, data_dir, "policies").join(
        filings_df.select("id_pol").distinct().hint("merge"), "id_pol", "left_semi"
    )
    estimates_df = matched_policies_df.select(
        "id_pol",
        *(clip_lower(predictions[level], 0.0).alias(level) for level in levels),
    )
    estimates_df = materialise(reserving.uncrossed(estimates_df))
    reserves_df = join_salted(
        filings_df, estimates_df, ["id_pol"], ["filing_id"], always_merge=True
    )
    reserves_df = store.write(
        "filing_reserves", reserves_df.select(*_FILING_COLUMNS, *levels)
    )
    paid_df = reserves_df.withColumn(
        "paid", F.when(F.col("claim_amount") > 0, F.col("claim_amount"))
    )
    coverage_df = reserving.reserve_coverage(paid_df, "paid").withColumnRenamed(
        "n_policies", "n_filings"
    )
    store.write("filing_reserve_coverage", coverage_df.drop("n_crossed"))
    return reserves_df


def _build_threshold_table(test_df: DataFrame, settings: Settings) -> DataFrame:
    cost_curve = fraud.cost_curve(test_df, "fraud_prob", "is_fraud", settings.costs)
    min_cost_threshold = fraud.cheapest_threshold(cost_curve)
    threshold = (
        fraud.DEFAULT_THRESHOLD if min_cost_threshold is None else min_cost_threshold
    )
    return create_local_df(test_df.sparkSession, [(threshold,)], "threshold double")
