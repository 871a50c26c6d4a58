"""Data quality checks to run before modelling or evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import ANALYTICAL_COLUMNS, MODEL_GROUP_KEYS, RISK_FEATURES
from lossrun.functions.features import features
from lossrun.functions.numbers import holds
from lossrun.functions.outcomes import is_valid_scored_row, score_error_reasons
from lossrun.operators import quality
from lossrun.plans import inputs
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table


def claim_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report orphan claims and policies whose claim count does not match their paid claims.

    Claim rows with no matching policy are quarantined.
    """
    policies = read_table(spark, data_dir, "policies")
    claims = read_table(spark, data_dir, "claim_amounts")
    # Claims have no primary key, so add a row ID to spread identical rows of a policy across
    # partitions.
    claims_with_id = claims.withColumn("row_no", F.monotonically_increasing_id())
    orphan_claims = quality.without_policy(claims_with_id, policies, "row_no").drop(
        "row_no"
    )
    Store(spark, output_dir).write("quarantine/claim_amounts", orphan_claims)
    return quality.reconcile_claims(policies, claims)


def score_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count duplicate scores, non-binary labels and invalid probabilities per model.

    Invalid scores are quarantined with their error reasons. With ``strict``, an invalid label or an
    out-of-range probability fails the job.
    """
    raw_scores = read_table(spark, data_dir, "model_scores")
    invalid_scores = raw_scores.filter(~holds(is_valid_scored_row())).distinct()
    Store(spark, output_dir).write(
        "quarantine/model_scores",
        invalid_scores.withColumn("reasons", score_error_reasons()),
    )
    if strict:
        quality.require_valid_scores(raw_scores)
    score_counts = raw_scores.groupBy("score_id", "model_name", "y_prob", "y_true").agg(
        F.count("*").alias("copies")
    )
    return quality.validate_scores(score_counts, MODEL_GROUP_KEYS)


def prediction_alignment(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report policy IDs with missing, orphan or duplicate predictions.

    With ``strict``, any mismatch fails the job.
    """
    policies = read_table(spark, data_dir, "policies")
    predictions = read_table(spark, data_dir, "tariff_predictions")
    if strict:
        quality.require_aligned(policies, predictions)
    return quality.misaligned_predictions(policies, predictions)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each analytical table column and engineered feature.

    Identifies the columns that need imputation before model fitting. NaN and infinite values count
    as missing; empty strings do not.
    """
    analytical_df = inputs.build_analytical_table(spark, data_dir).withColumns(
        features(RISK_FEATURES)
    )
    return quality.missing_values(analytical_df, ANALYTICAL_COLUMNS + RISK_FEATURES)
