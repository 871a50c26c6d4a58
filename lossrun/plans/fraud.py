"""Detect suspicious claimants and prioritise claims for fraud investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun.columns import FRAUD_FLAGS, NUMERIC_RATING_COLUMNS
from lossrun.functions.features import features
from lossrun.models import anomaly
from lossrun.operators import fraud
from lossrun.operators.portfolio import is_claimant
from lossrun.operators.ranking import compute_gains_and_lift
from lossrun.operators.reshape import alias_columns
from lossrun.plans import inputs
from lossrun.plans.features import anomaly_feature_matrix
from lossrun.settings import DEFAULTS, Settings

# Floating-point tolerance for comparing local outlier factors with the flagging threshold.
LOF_ROUNDING_TOLERANCE = 1e-9


def fraud_proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four fraud flags and a rule-based proxy label from exact severity percentiles.

    The proxy substitutes for ground-truth labels where none exist. It marks claimants with severity
    in the top 2.5%, in the top 5% on a new vehicle, or in the top 10% on a penalised policy.
    """
    labelled = fraud.with_proxy_label(_read_claimants(spark, data_dir))
    return labelled.select(
        "id_pol", "avg_severity", *alias_columns(features(FRAUD_FLAGS)), "fraud_proxy"
    )


def approx_fraud_proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud proxy labels from approximate percentiles and include the thresholds used.

    Avoids the cost of exact percentiles on very large portfolios. Labels can differ from
    ``fraud_proxy_labels`` only for claimants close to a threshold.
    """
    threshold_aliases = {
        "t90": "penalised_limit",
        "t95": "new_vehicle_limit",
        "t975": "extreme_limit",
    }
    labelled = fraud.with_proxy_label(_read_claimants(spark, data_dir), exact=False)
    return labelled.select(
        "id_pol", "avg_severity", *alias_columns(threshold_aliases), "fraud_proxy"
    )


def fraud_proxy_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the proxy rules, individually and combined, against verdicts on filed claims.

    Thresholds are derived from the portfolio's paid claims, so the filings are an out-of-sample
    test. ``savings`` is the cost reduction from a rule's alerts relative to no investigations.
    """
    labelled_filings = inputs.read_filings_with_verdicts(spark, data_dir).dropna(
        subset="is_fraud"
    )
    with_thresholds = labelled_filings.withColumns(
        fraud.severity_limits(_read_claimants(spark, data_dir))
    )
    return fraud.rule_outcomes(
        with_thresholds, "claim_amount", "is_fraud", settings.costs
    )


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score claimants with an isolation forest and flag the highest scores.

    Detects global outliers without using labels or claim amounts.
    """
    features_df = anomaly_feature_matrix(spark, data_dir)
    scores = anomaly.isolation_scores(
        features_df, "id_pol", settings.anomaly, settings.seed
    )
    return anomaly.with_flag(scores, "iso_score", settings.anomaly.flagged_share)


def local_outlier_factor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each claimant's local outlier factor (LOF) from its exact nearest neighbours.

    A factor near 1 indicates an inlier. LOF detects claimants with a lower local density than their
    neighbours, which an isolation forest misses. The highest factors are flagged.
    """
    features_df = anomaly_feature_matrix(spark, data_dir)
    lof_scores = anomaly.local_outlier_factors(
        features_df, "id_pol", settings.anomaly.neighbours
    )
    flagged_share = settings.anomaly.flagged_share
    return anomaly.with_flag(
        lof_scores.drop("neighbour_ids"), "lof", flagged_share, LOF_ROUNDING_TOLERANCE
    )


def approx_local_outlier_factor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rotations: int = anomaly.ROTATIONS,
) -> DataFrame:
    """Compute LOF using approximate nearest neighbour search and include the neighbour IDs.

    The search runs ``rotations`` times per claimant, regardless of portfolio size. More rotations
    improve neighbour recall.
    """
    features_df = anomaly_feature_matrix(spark, data_dir)
    k = settings.anomaly.neighbours
    return anomaly.local_outlier_factors(features_df, "id_pol", k, rotations).drop(
        "local_density"
    )


def combined_anomaly_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the isolation forest and LOF scores, and rank the ten most anomalous claimants.

    Both scores are scaled to [0, 1] and averaged, giving the fraud model a single feature that
    covers global and local outliers.
    """
    features_df = anomaly_feature_matrix(spark, data_dir)
    scores = anomaly.combined_anomaly_scores(
        features_df, "id_pol", settings.anomaly, settings.seed
    )
    return anomaly.with_top_rank(scores, "id_pol", "anomaly_score")


def fraud_cost_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and total cost at each candidate alert threshold in the reviews.

    A false negative costs far more than a false positive, so thresholds are compared by cost in
    euros. Only reviews with a verdict are included.
    """
    reviews = inputs.read_closed_reviews(spark, data_dir)
    return fraud.cost_curve(reviews, "fraud_prob", "is_fraud", settings.costs)


def fraud_business_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute savings at the minimum-cost and default alert thresholds versus no investigations.

    Ties on cost are broken by the lowest threshold. Savings are negative when alerts cost more than
    the losses they prevent.
    """
    return fraud.business_impact(
        fraud_cost_curve(spark, data_dir, settings), settings.costs
    )


def fraud_gains_lift(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Compute cumulative gains and lift for confirmed fraud by fraud score decile.

    Useful for sizing the investigation team. Here, ``claim_rate`` is the share of a decile's
    filings that were fraudulent.
    """
    reviews = inputs.read_closed_reviews(spark, data_dir)
    gains = compute_gains_and_lift(
        reviews, "filing_id", [], "fraud_prob", "is_fraud", n_bins=n_bins
    )
    return gains.withColumnRenamed("cum_exposure_pct", "cum_filings_pct")


def _read_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    claimants = inputs.build_analytical_table(spark, data_dir).filter(is_claimant())
    return claimants.select("id_pol", "avg_severity", *NUMERIC_RATING_COLUMNS)
