"""Cleaned views of the input tables, shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import RATING_COLUMNS
from lossrun.functions.outcomes import is_valid_label, is_valid_scored_row
from lossrun.models.production import ProductionModels
from lossrun.operators import portfolio
from lossrun.operators.joins import join_salted
from lossrun.operators.pricing import usable_prediction
from lossrun.settings import LaneThresholds
from lossrun.sources.tables import read_table

TARIFF_PREDICTION_COLUMNS = ("freq_glm", "freq_boosted", "sev_glm", "sev_boosted")


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned policies for queries that do not need claim amounts."""
    return portfolio.clean_policies(read_table(spark, data_dir, "policies"))


def build_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned policies with their claim totals and all four targets."""
    return portfolio.analytical_table(
        read_table(spark, data_dir, "policies"),
        read_table(spark, data_dir, "claim_amounts"),
    )


def claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytical table rows for policies with a claim.

    Claimants and claim totals have similar row counts, so a sort-merge join hint is used to avoid
    a broadcast.
    """
    policies_df = read_table(spark, data_dir, "policies").hint("merge")
    analytical_df = portfolio.analytical_table(
        policies_df, read_table(spark, data_dir, "claim_amounts")
    )
    return analytical_df.filter(portfolio.is_claimant())


def join_tariff_predictions(
    spark: SparkSession, data_dir: str, policies_df: DataFrame
) -> DataFrame:
    """Left join cleaned external predictions to ``policies_df``, keeping one row per policy."""
    # Rows for a policy are exact duplicates, so any aggregate deduplicates them. Spark prunes
    # unused aggregates.
    dedup_aggs = [
        F.max(usable_prediction(name)).alias(name) for name in TARIFF_PREDICTION_COLUMNS
    ]
    predictions = (
        read_table(spark, data_dir, "tariff_predictions")
        .groupBy("id_pol")
        .agg(*dedup_aggs)
    )
    return policies_df.join(predictions, "id_pol", "left")


def scores(
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str | Column,
    where: Column | None = None,
) -> DataFrame:
    """Return deduplicated scores with their model, probability, label and ``extra_cols``.

    Keeps only scores with a valid label and probability unless ``where`` overrides the filter.
    """
    raw_scores = read_table(spark, data_dir, "model_scores")
    filtered_scores = raw_scores.filter(
        is_valid_scored_row() if where is None else where
    )
    return filtered_scores.select(
        "score_id", "model_name", "y_prob", "y_true", *extra_cols
    ).distinct()


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated quote requests with their raw rating values."""
    return (
        read_table(spark, data_dir, "quote_requests")
        .select("quote_id", *RATING_COLUMNS)
        .distinct()
    )


def read_closed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud reviews that have a verdict and a valid probability."""
    reviews = read_table(spark, data_dir, "fraud_reviews")
    return reviews.filter(is_valid_scored_row("fraud_prob", "is_fraud"))


def read_filings_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated filings of known policies with rating values and nullable ``is_fraud``."""
    filings = read_table(spark, data_dir, "claim_filings")
    filings = filings.select("filing_id", "id_pol", "claim_amount").distinct()
    policies_df = read_table(spark, data_dir, "policies").select(
        "id_pol", *RATING_COLUMNS
    )
    reviews = read_table(spark, data_dir, "fraud_reviews")
    verdicts = reviews.filter(is_valid_label("is_fraud")).select(
        "filing_id", "is_fraud"
    )
    matched_filings = join_salted(
        filings, policies_df, ["id_pol"], ["filing_id"], "inner"
    )
    return matched_filings.join(verdicts, "filing_id", "left")


def load_production_models(
    spark: SparkSession, data_dir: str, lanes: LaneThresholds = LaneThresholds()
) -> ProductionModels:
    """Load and validate the saved claim and severity tree models for scoring."""
    return ProductionModels.load(read_table(spark, data_dir, "model_trees"), lanes)
