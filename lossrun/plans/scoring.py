"""Batch scoring and feature attribution with the saved production models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.columns import (
    CATEGORICAL_RATING_COLUMNS,
    NUMERIC_RATING_COLUMNS,
    RATING_COLUMNS,
)
from lossrun.functions.numbers import percent
from lossrun.models.production import ASSESSMENT_COLUMNS, build_rating_exprs
from lossrun.operators.explanations import (
    effect_profile,
    feature_importance,
    ranked_reasons,
)
from lossrun.operators.profiling import histograms
from lossrun.operators.ranking import compute_value_frequencies, with_percentile
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table

# Preset policyholder profiles for the what-if grid, defined by their numeric rating values.
SCENARIO_COLUMNS = ("driv_age", "veh_age", "bonus_malus", "exposure", "density")
SCENARIOS = {
    "low_risk": (45, 8, 80, 1.0, 250),
    "young_driver": (22, 2, 115, 0.5, 3000),
    "senior_driver": (76, 6, 95, 0.8, 400),
    "high_risk": (24, 1, 150, 1.0, 9000),
}


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each policy's claim probability, severity, expected loss, triage lane and percentile.

    Expected loss is the calibrated claim probability multiplied by the predicted severity.
    ``portfolio_pct`` is the percentage of policies with an equal or lower risk score.
    """
    models = inputs.load_production_models(spark, data_dir, settings.lanes)
    predictions = models.assess(read_table(spark, data_dir, "policies"))
    scored = materialise(
        predictions.select("id_pol", "claim_margin", "raw_prob", *ASSESSMENT_COLUMNS)
    )
    frequencies = compute_value_frequencies(scored, "claim_margin")
    ranked = with_percentile(scored, frequencies, "claim_margin", ["id_pol"])
    return Store(spark, output_dir).write(
        "scored_portfolio", ranked.drop("claim_margin")
    )


def calibrated_risk_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 60
) -> DataFrame:
    """Count policies in equal-width bins of calibrated claim probability.

    This is the reference distribution for comparing an individual risk. ``cum_pct`` is the
    cumulative percentage of policies up to each bin's upper edge.
    """
    policies = read_table(spark, data_dir, "policies")
    scored = (
        inputs.load_production_models(spark, data_dir)
        .assess(policies)
        .select("cal_prob")
    )
    bins = histograms(materialise(scored), {"cal_prob": ("cal_prob", n_bins)})
    series_window = Window.partitionBy("series_name")
    count_sum = F.sum("n_values")
    cum_pct = percent(
        count_sum.over(series_window.orderBy("bin_no")), count_sum.over(series_window)
    )
    bins = bins.withColumn("cum_pct", cum_pct).drop("series_name")
    return bins.withColumnRenamed("n_values", "n_policies")


def scenario_grid_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score four preset policyholders for each distinct vehicle and location combination.

    Each row gets a percentile rank against the actual portfolio, showing how a new risk compares.
    """
    models = inputs.load_production_models(spark, data_dir, settings.lanes)
    policies = read_table(spark, data_dir, "policies")
    literals = [
        F.lit(value)
        for name, row in SCENARIOS.items()
        for value in (name, *map(float, row))
    ]
    scenarios = F.stack(F.lit(len(SCENARIOS)), *literals).alias(
        "scenario", *SCENARIO_COLUMNS
    )
    grid = (
        policies.select(*CATEGORICAL_RATING_COLUMNS)
        .dropna()
        .distinct()
        .select("*", scenarios)
    )
    key_cols = ["scenario", *CATEGORICAL_RATING_COLUMNS]
    scored = models.assess(grid).select(*key_cols, "claim_margin", *ASSESSMENT_COLUMNS)
    ranked = with_percentile(
        scored, models.margin_frequencies(policies), "claim_margin", key_cols
    )
    return ranked.drop("claim_margin")


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each policy's claim log-odds into exact Shapley values for the rating columns.

    ``base_value`` is the expected score when no feature values are known. It and the ten ``phi_``
    columns sum to ``margin``.
    """
    return _explain_policies(spark, data_dir).drop(*RATING_COLUMNS)


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rating columns by importance and break down the highest-risk policy's score.

    Importance is the mean absolute Shapley value over all policies.
    """
    return feature_importance(
        feature_attributions(spark, data_dir), "id_pol", RATING_COLUMNS
    )


def feature_effect_profile(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Summarise how much the values of each rating column raise or lower the claim score.

    This is the data for a beeswarm plot, computed over all policies rather than a sample.
    """
    rating_exprs = build_rating_exprs()
    numeric_exprs = {name: rating_exprs[name] for name in NUMERIC_RATING_COLUMNS}
    categorical_exprs = {
        name: rating_exprs[name] for name in CATEGORICAL_RATING_COLUMNS
    }
    return effect_profile(
        _explain_policies(spark, data_dir), numeric_exprs, categorical_exprs, n_bins
    )


def quote_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's feature contributions, ranked by magnitude, for underwriters.

    ``base_value`` and a quote's ten contributions sum to its ``margin``, in log-odds.
    """
    attributions = inputs.load_production_models(spark, data_dir).explain(
        inputs.read_quotes(spark, data_dir)
    )
    return ranked_reasons(attributions, ["quote_id"], build_rating_exprs())


def _explain_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = read_table(spark, data_dir, "policies").select("id_pol", *RATING_COLUMNS)
    return inputs.load_production_models(spark, data_dir).explain(policies)
