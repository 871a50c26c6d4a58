"""Compare prices and reserves from external models with actual policy losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import MODEL_GROUP_KEYS
from lossrun.functions.bins import FAIRNESS_AGE_BANDS
from lossrun.functions.features import feature
from lossrun.operators import pricing, profiling, ranking, reserving
from lossrun.operators.portfolio import has_severity, is_claimant
from lossrun.operators.quantiles import compute_grouped_quantiles
from lossrun.plans import inputs
from lossrun.sources.tables import read_table

RISK_SEGMENTS = (
    "penalised_driver",
    "young_driver",
    "senior_driver",
    "new_vehicle",
    "urban_area",
)


def policy_pure_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's predicted pure premium (frequency times severity) and actual loss cost.

    The pure premium is the expected loss per policy year, before expenses. Policies without a
    valid prediction are kept, with a null predicted premium.
    """
    return _read_priced_policies_with_claims(spark, data_dir).select(
        "id_pol",
        F.col("freq_boosted").alias("pred_frequency"),
        F.col("sev_glm").alias("pred_severity"),
        pricing.pure_premium("freq_boosted", "sev_glm").alias("pred_pure_premium"),
        F.col("pure_premium").alias("actual_pure_premium"),
    )


def loss_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual loss per policy year for each severity model.

    Policies are weighted by exposure. A ratio below 1 means that the premiums would not cover the
    claims.
    """
    premiums = {
        "glm": pricing.pure_premium("freq_boosted", "sev_glm"),
        "boosted": pricing.pure_premium("freq_boosted", "sev_boosted"),
    }
    return pricing.loss_cost_summary(
        _read_priced_policies_with_claims(spark, data_dir), premiums
    )


def segment_price_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price adequacy in each high-risk segment with the rest of the portfolio.

    Each segment has one row for members and one for non-members. A lower ratio for members
    indicates cross-subsidy from non-members.
    """
    segments = {name: feature(name) == 1 for name in RISK_SEGMENTS}
    premium = pricing.pure_premium("freq_boosted", "sev_glm")
    return pricing.price_adequacy(
        _read_priced_policies_with_claims(spark, data_dir), premium, segments
    )


def regional_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by predicted pure premium for use in a risk map.

    A region's premium is its mean predicted frequency times its mean predicted severity. The
    observed claim rate is included as a sanity check.
    """
    return pricing.regional_risk_profile(
        _read_priced_policies(spark, data_dir), "freq_boosted", "sev_glm"
    )


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit predicted frequency for disparate impact by age and its potential proxies.

    A group is flagged for review if its mean prediction is below 0.8 or above 1.25 times the
    portfolio mean. Its actual claim rate shows whether claim experience justifies the difference.
    """
    groupings = {
        "veh_brand": "veh_brand",
        "area": "area",
        "age_band": FAIRNESS_AGE_BANDS.label("driv_age"),
    }
    return pricing.fairness_audit(
        _read_priced_policies(spark, data_dir), "freq_boosted", groupings
    )


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute, squared and relative error for each frequency and severity model.

    Frequency is evaluated on policies with actual exposure, and severity on claimants with a
    positive cost. Relative error is of limited use for frequency, which is mostly zero.
    """
    frequency = F.when(F.col("was_exposed"), F.col("claim_frequency"))
    severity = F.when(has_severity(), F.col("avg_severity"))
    actuals = {
        "freq_glm": frequency,
        "freq_boosted": frequency,
        "sev_glm": severity,
        "sev_boosted": severity,
    }
    return pricing.compare_regressions(
        _read_priced_policies_with_claims(spark, data_dir), actuals
    )


def frequency_gini_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini lift of the boosted frequency model over the GLM.

    Only policies with predictions from both models are evaluated. Lift is the Gini improvement as a
    percentage of the GLM's Gini.
    """
    lift = pricing.gini_lift(
        _read_priced_policies(spark, data_dir), "freq_glm", "freq_boosted"
    )
    return lift.withColumnsRenamed(
        {"gini_baseline": "gini_glm", "gini_challenger": "gini_boosted"}
    )


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lorenz curves of both frequency models, by policy count and by exposure.

    Policies are accumulated in ascending order of predicted risk, with ties grouped together. The
    further the curve falls below the diagonal, the better the model separates risks.
    """
    return pricing.lorenz_curves(
        _read_priced_policies(spark, data_dir), ["freq_glm", "freq_boosted"]
    )


def lorenz_grid(spark: SparkSession, data_dir: str, n_steps: int = 100) -> DataFrame:
    """Evaluate both frequency models' Lorenz curves on an evenly spaced grid of portfolio shares.

    Values are exact linear interpolations between the points of ``lorenz_curve``. The grid size is
    independent of portfolio size, so the result is suitable for plotting.
    """
    return ranking.interpolate_lorenz_curve(
        lorenz_curve(spark, data_dir), MODEL_GROUP_KEYS, n_steps
    )


def reserve_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each reserve level over claimants with a paid cost.

    Estimates are used as is, including negative values and crossed quantiles. Quartiles are exact.
    """
    profile = profiling.describe(
        _read_claimants_with_reserves(spark, data_dir), [*reserving.RESERVE_LEVELS]
    )
    return profile.withColumnRenamed("column_name", "reserve_level")


def reserve_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical severity coverage and total reserves for each reserve level.

    A well-calibrated level has coverage close to its nominal quantile. ``n_crossed`` counts
    quantile crossings, where an estimate is below that of the previous level.
    """
    return reserving.reserve_coverage(_read_claimants_with_reserves(spark, data_dir))


def segment_reserve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baseline reserves from the exact severity quantiles of each region and area.

    These require no model and serve as the benchmark for quantile models.
    """
    segment_keys = ["region_code", "area"]
    claimants = (
        inputs.build_analytical_table(spark, data_dir)
        .filter(has_severity())
        .dropna(subset=segment_keys)
    )
    reserves = compute_grouped_quantiles(
        claimants, segment_keys, "avg_severity", reserving.RESERVE_LEVELS
    )
    return reserves.withColumnRenamed("n_values", "n_policies")


def regional_reserve_provisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the best-estimate, prudent and stressed provisions for reported claims by region.

    Crossed quantile estimates are reordered first. Claimants with a null region form their own
    group.
    """
    claimants = inputs.policies(spark, data_dir).filter(is_claimant())
    estimates = read_table(spark, data_dir, "reserve_estimates")
    return reserving.provisions(
        claimants.join(estimates, "id_pol", "left"), ["region_code"]
    )


def loss_concentration(
    spark: SparkSession,
    data_dir: str,
    top_percents: Sequence[int] = (1, 5, 10, 25, 50, 100),
) -> DataFrame:
    """Compute the share of paid loss from the largest claims at each of ``top_percents``.

    This measures all amounts paid, so unlike the policy-level loss metrics it includes orphan
    claims.
    """
    claims = read_table(spark, data_dir, "claim_amounts")
    return reserving.loss_concentration(claims, "claim_amount", top_percents)


def _read_claimants_with_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    claimants = inputs.build_analytical_table(spark, data_dir).filter(has_severity())
    return claimants.join(read_table(spark, data_dir, "reserve_estimates"), "id_pol")


def _read_priced_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.join_tariff_predictions(
        spark, data_dir, inputs.policies(spark, data_dir)
    )


def _read_priced_policies_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.join_tariff_predictions(
        spark, data_dir, inputs.build_analytical_table(spark, data_dir)
    )
