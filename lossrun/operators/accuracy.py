"""Model evaluation metrics: calibration and regression errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.bins import probability_bin
from lossrun.functions.numbers import ColumnLike, clip_lower, column
from lossrun.functions.outcomes import validate_label, validate_probability
from lossrun.operators.ranking import build_classification_report

CALIBRATION_BINS = 10
# The expected calibration error above which a model in production should be recalibrated.
DRIFT_THRESHOLD = 0.01
# Round errors before comparing them, so floating-point summation order cannot affect the result.
COMPARISON_DECIMALS = 9
# Lower bound on the denominator of a relative error.
MIN_ACTUAL = 1e-6

COMPARISON_METRICS = (
    "roc_auc",
    "gini",
    "avg_precision",
    "brier_score",
    "cohen_kappa",
    "ece",
    "mce",
)


def squared_error(predicted: ColumnLike, actual: ColumnLike) -> Column:
    return (column(predicted) - column(actual)) ** 2


def compute_calibration_bins(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "y_prob",
    label_col: str = "y_true",
    n_bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Return counts and sums per group and non-empty probability bin, additive across batches."""
    bin_no = probability_bin(validate_probability(score_col), n_bins)
    return df.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_scores"),
        F.sum(score_col).alias("prob_sum"),
        F.sum(validate_label(label_col)).alias("label_sum"),
        F.sum(squared_error(score_col, label_col)).alias("squared_error_sum"),
    )


def build_reliability_table(
    bins_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the predicted rate, observed rate and weight of each calibration bin."""
    bin_size = F.col("n_scores")
    return bins_df.select(
        *group_cols,
        "bin_no",
        "n_scores",
        (F.col("prob_sum") / bin_size).alias("mean_prob"),
        (F.col("label_sum") / bin_size).alias("claim_rate"),
        (bin_size / F.sum(bin_size).over(Window.partitionBy(*group_cols))).alias(
            "weight"
        ),
    )


def compute_calibration_errors(
    bins_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate bins into each group's Brier score and expected and maximum calibration error."""
    group_size = F.sum("n_scores")
    abs_error = F.abs(F.col("label_sum") - F.col("prob_sum"))
    max_error = F.max(abs_error / F.col("n_scores"))
    return bins_df.groupBy(*group_cols).agg(
        group_size.alias("n_scores"),
        (F.sum("prob_sum") / group_size).alias("mean_prob"),
        (F.sum("squared_error_sum") / group_size).alias("brier_score"),
        F.least(F.sum(abs_error) / group_size, max_error).alias("ece"),
        max_error.alias("mce"),
    )


def has_drifted(threshold: float = DRIFT_THRESHOLD) -> Column:
    """Return whether a row from ``compute_calibration_errors`` calls for recalibration."""
    return F.round("ece", COMPARISON_DECIMALS) > threshold


def compare_models(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "y_prob",
    label_col: str = "y_true",
    threshold: float = 0.5,
    n_bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Return each group's classification report joined with its calibration errors."""
    errors_df = compute_calibration_errors(
        compute_calibration_bins(df, group_cols, score_col, label_col, n_bins),
        group_cols,
    )
    report_df = build_classification_report(
        df, group_cols, score_col, label_col, threshold
    )
    return report_df.join(errors_df.select(*group_cols, "ece", "mce"), list(group_cols))


def build_error_aggs(predicted_col: str, actual_col: str) -> list[Column]:
    """Return count, MAE, RMSE and MAPE aggregates over rows where both values are non-null."""
    abs_error = F.abs(F.col(predicted_col) - F.col(actual_col))
    return [
        F.count(abs_error).alias("n_policies"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(abs_error / clip_lower(actual_col, MIN_ACTUAL)).alias("mape"),
    ]


def compute_regression_errors(
    df: DataFrame, predicted_col: str, actual_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``build_error_aggs`` metrics for each group."""
    return df.groupBy(*group_cols).agg(*build_error_aggs(predicted_col, actual_col))
