"""Calibrate each model's logged probabilities so they can be used as risk estimates.

Calibrators are fitted on a model's ``calibration`` scores and applied to its ``test`` scores.
If a method cannot be fitted for a model, no rows are returned for that model and method.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.functions.bins import month_start
from lossrun.functions.outcomes import is_valid_scored_row
from lossrun.models.calibration import (
    METHODS,
    Calibrator,
    fit_calibrators,
    load_calibrator,
)
from lossrun.operators.accuracy import (
    compute_calibration_bins,
    compute_calibration_errors,
    has_drifted,
    squared_error,
)
from lossrun.operators.joins import join_lookup
from lossrun.operators.reshape import unpivot_columns, alias_columns
from lossrun.operators.splits import CALIBRATION, TEST
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.sources.store import Store

UNCALIBRATED = "uncalibrated"


def sigmoid_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's probabilities with a fitted sigmoid and save the calibrators.

    With only two parameters it needs little data, but it corrects only sigmoid-shaped
    miscalibration.
    """
    return _calibrate(spark, data_dir, output_dir, "sigmoid")


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's probabilities with isotonic regression and save the calibrators.

    The method is non-parametric, so it suits models with many held-out claims. Pooled scores
    become ties.
    """
    return _calibrate(spark, data_dir, output_dir, "isotonic")


def beta_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply three-parameter beta calibration to each model and save the calibrators.

    It adjusts the lower and upper tails independently and preserves the ranking, which suits the
    skewed score distributions of rare claims.
    """
    return _calibrate(spark, data_dir, output_dir, "beta")


def beta_calibration_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-parameter beta variants: fixed midpoint (ab), equal shapes (am), a = 1 (bm).

    With one parameter fewer, they are more stable than the full model on small calibration sets.
    """
    variants = {"prob_ab": "beta_ab", "prob_am": "beta_am", "prob_bm": "beta_bm"}
    calibrators = fit_calibrators(
        _read_holdout_scores(spark, data_dir, CALIBRATION), list(variants.values())
    )
    calibrated_df = _apply_calibrators(
        calibrators, _read_holdout_scores(spark, data_dir, TEST)
    )
    return calibrated_df.select(
        "score_id", "model_name", *alias_columns(variants)
    ).dropna()


def venn_abers_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Venn-Abers probability interval and point estimate for each test score.

    ``p0`` and ``p1`` are the isotonic fits obtained by labelling the score as no claim and claim,
    respectively. Intervals are wider where calibration data is sparse.
    """
    method = "venn_abers"
    calibrator = fit_calibrators(
        _read_holdout_scores(spark, data_dir, CALIBRATION), [method]
    )[method]
    test_df = _read_holdout_scores(spark, data_dir, TEST).drop("y_true")
    return calibrator.intervals(test_df, "score_id").dropna()


def calibrator_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Compare calibration methods on each model's test scores and save the best one per model.

    The method with the lowest expected calibration error is selected, with ties broken by the
    order of ``methods``.
    """
    store = Store(spark, output_dir)
    calibrators = fit_calibrators(
        _read_holdout_scores(spark, data_dir, CALIBRATION), methods
    )
    probabilities_df = unpivot_columns(
        _apply_calibrators(calibrators, _read_holdout_scores(spark, data_dir, TEST)),
        {UNCALIBRATED: "y_prob", **{method: method for method in methods}},
        name="method_name",
        value="probability",
        keep=["score_id", "model_name", "y_true"],
    )
    saved_df = store.write(
        "calibrated_test_scores", probabilities_df.filter(F.isnotnull("probability"))
    )

    group_cols = ["model_name", "method_name"]
    errors_df = compute_calibration_errors(
        compute_calibration_bins(saved_df, group_cols, "probability"), group_cols
    )
    method_priority = F.array_position(F.lit(list(methods)), F.col("method_name"))
    sort_key = F.when(method_priority > 0, F.struct("ece", method_priority))
    best_method = F.min_by("method_name", sort_key).over(
        Window.partitionBy("model_name")
    )
    is_best = best_method.eqNullSafe(F.col("method_name"))
    report_df = store.write(
        "calibrator_comparison", errors_df.withColumn("selected", is_best)
    )

    def get_selected_calibrators(method: str) -> DataFrame:
        selected_df = report_df.filter(
            F.col("selected") & (F.col("method_name") == method)
        )
        return calibrators[method].table.join(selected_df, "model_name", "left_semi")

    store.child("selected_calibrators").write_all(
        {method: partial(get_selected_calibrators, method) for method in methods}
    )
    return report_df


def drift_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the beta calibrator for each model and month with drift; evaluate on the next month.

    Each refitted calibrator is saved with the month it takes effect.
    """
    period_cols = ["model_name", "month_start"]
    scores_df = materialise(
        inputs.scores(spark, data_dir, month_start("scored_at").alias("month_start"))
    )
    errors_df = compute_calibration_errors(
        compute_calibration_bins(scores_df, period_cols), period_cols
    )
    drifted_periods_df = materialise(
        errors_df.filter(has_drifted()).select(
            *period_cols, F.col("ece").alias("trigger_ece")
        )
    )
    drifted_scores_df = join_lookup(
        scores_df, drifted_periods_df, period_cols, ["score_id"], "inner"
    )
    refitted_df = fit_calibrators(drifted_scores_df, ["beta"], period_cols)[
        "beta"
    ].table
    effective_dated_df = refitted_df.withColumn(
        "applies_from", F.add_months("month_start", 1)
    )
    saved_df = Store(spark, output_dir).write(
        "calibrators/monthly_beta", effective_dated_df
    )

    shifted_scores_df = scores_df.withColumn(
        "month_start", F.add_months("month_start", -1)
    )
    next_month_metrics_df = (
        load_calibrator("beta", saved_df, period_cols)
        .apply(shifted_scores_df, "score_id")
        .groupBy(period_cols)
        .agg(
            F.count("*").alias("n_next"),
            F.avg(squared_error("y_prob", "y_true")).alias("brier_before"),
            F.avg(squared_error("cal_prob", "y_true")).alias("brier_after"),
        )
    )
    return drifted_periods_df.join(next_month_metrics_df, period_cols, "left").fillna(
        0, ["n_next"]
    )


def _read_holdout_scores(
    spark: SparkSession, data_dir: str, split_name: str
) -> DataFrame:
    return inputs.scores(
        spark, data_dir, where=is_valid_scored_row() & (F.col("holdout") == split_name)
    )


def _calibrate(
    spark: SparkSession, data_dir: str, output_dir: str | None, method: str
) -> DataFrame:
    calibrator = fit_calibrators(
        _read_holdout_scores(spark, data_dir, CALIBRATION), [method]
    )[method]
    saved_df = Store(spark, output_dir).write(f"calibrators/{method}", calibrator.table)
    test_df = _read_holdout_scores(spark, data_dir, TEST).drop("y_true")
    return load_calibrator(method, saved_df).apply(test_df, "score_id").dropna()


def _apply_calibrators(
    calibrators: Mapping[str, Calibrator], scores_df: DataFrame
) -> DataFrame:
    for method, calibrator in calibrators.items():
        scores_df = calibrator.apply(scores_df, "score_id", output=method)
    return scores_df
