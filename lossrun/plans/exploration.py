"""Exploratory reports on portfolio composition and claim experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun.operators import portfolio_reports as reports
from lossrun.operators import profiling
from lossrun.plans import inputs


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio KPIs: size, claim rate, exposure, severity and class balance.

    Returns a single row that also includes ``pos_weight``, the positive class weight that balances
    claimants against non-claimants in training.
    """
    return profiling.compute_portfolio_kpis(
        inputs.build_analytical_table(spark, data_dir)
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per numeric column.

    Returns one row per quantitative column of the analytical table. Missing values are ignored, and
    quartiles are interpolated between adjacent values.
    """
    return profiling.describe(
        inputs.build_analytical_table(spark, data_dir), reports.PROFILED_NUMBERS
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in one pass, with approximate quartiles and distinct counts.

    A cheaper alternative to ``numeric_profile`` for routine checks. Counts, minimums and maximums
    are exact, and raw values are not shuffled.
    """
    analytical_df = inputs.build_analytical_table(spark, data_dir)
    return profiling.approx_describe(analytical_df, reports.SKETCHED_NUMBERS)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for categories and claim counts, sorted for use as form options.

    Values are not normalised, so inconsistent spellings of a code appear separately. Percentages
    are relative to all policies, including those with a missing value.
    """
    return profiling.value_counts(
        inputs.policies(spark, data_dir), reports.PROFILED_CATEGORIES
    )


def portfolio_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of age, bonus-malus level, severity and policy ID.

    Each histogram spans its own range and includes empty bins. Severity is binned on both the raw
    and log scales because its heavy tail makes the raw histogram hard to read.
    """
    return reports.histograms(inputs.build_analytical_table(spark, data_dir))


def brand_severity_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log severity for the eight most common vehicle brands.

    Shows whether severity differs by brand. Whiskers extend to the furthest value within 1.5 * IQR
    of the quartiles, and claimants beyond them are counted as outliers.
    """
    return reports.brand_severity(inputs.build_analytical_table(spark, data_dir))


def density_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median population density per area code.

    Shows how redundant the area code is with density. Policies with a missing density are
    excluded.
    """
    return reports.density_by_area(inputs.policies(spark, data_dir))


def claim_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands, areas and regions by claim rate, with the portfolio rate as a baseline.

    The claim rate is the share of policies with a claim. Each row includes the segment size because
    small segments can have extreme rates by chance.
    """
    return profiling.claim_rate_by_category(
        inputs.policies(spark, data_dir), reports.SEGMENTS
    )


def claim_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the policy count and claim rate for each of the six age bands.

    Shows the elevated risk of the youngest and oldest drivers. Missing and implausible ages are not
    assigned to a band but are included in the denominator of the shares.
    """
    return reports.claim_rate_by_age(inputs.policies(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations of the numeric rating columns and claim targets.

    Returns the full symmetric matrix in long format. The correlation is undefined if either column
    is constant.
    """
    return profiling.compute_correlations(
        inputs.policies(spark, data_dir), reports.CORRELATED
    )


def claim_rate_by_id_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim rate per policy ID quintile to detect temporal drift.

    IDs are issued in ascending order, so a trend indicates that a random train/test split would
    overestimate model performance.
    """
    return reports.claim_rate_by_id_quintile(inputs.policies(spark, data_dir))
