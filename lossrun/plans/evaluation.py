"""Evaluate claim models from their logged scores, excluding duplicate and invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.columns import MODEL_GROUP_KEYS
from lossrun.functions.bins import month_start
from lossrun.functions.outcomes import LANES, is_valid_probability
from lossrun.operators import accuracy, ranking
from lossrun.operators.joins import join_salted
from lossrun.operators.reshape import alias_columns
from lossrun.operators.routing import lane_summary
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.run_log import RunLog, as_entries
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute confusion counts, AUC, Gini, average precision, Brier score and kappa per model.

    Returns one row per model. AUC, Gini and average precision measure ranking quality, with tied
    scores grouped together. The Brier score measures probability accuracy. Confusion counts and
    kappa are evaluated at ``threshold``.
    """
    scores = inputs.scores(spark, data_dir)
    return ranking.build_classification_report(
        scores, MODEL_GROUP_KEYS, threshold=threshold
    )


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC (to within 0.002) and Gini for low-cost monitoring.

    Uses a fixed-size sketch per class to avoid sorting all scores. Counts are exact.
    """
    return ranking.approximate_roc_auc(inputs.scores(spark, data_dir), MODEL_GROUP_KEYS)


def decile_gains_lift(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute claim gains and lift over the mean claim rate for each model and score decile.

    Decile 1 holds the highest-risk 10%, so the cumulative columns give the claims captured and the
    exposure covered when reviewing in descending score order.
    """
    scores = inputs.scores(spark, data_dir, "exposure")
    return ranking.compute_gains_and_lift(
        scores, "score_id", MODEL_GROUP_KEYS, exposure="exposure", n_bins=n_bins
    )


def reliability_table(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with the observed claim rate per model and bin.

    Provides the data for a reliability diagram: for a calibrated model, the two match in every bin.
    Empty bins are omitted.
    """
    bins = accuracy.compute_calibration_bins(
        inputs.scores(spark, data_dir), MODEL_GROUP_KEYS, n_bins=n_bins
    )
    return accuracy.build_reliability_table(bins, MODEL_GROUP_KEYS)


def calibration_error(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute expected and maximum calibration error per model and flag the lowest-ECE model.

    Routing and pricing use the probabilities directly, so good ranking is not enough. ``ece`` is
    the mean absolute difference between predicted and observed rates, weighted by bin size, and
    ``mce`` is the maximum difference.
    """
    bins = accuracy.compute_calibration_bins(
        inputs.scores(spark, data_dir), MODEL_GROUP_KEYS, n_bins=n_bins
    )
    errors = materialise(accuracy.compute_calibration_errors(bins, MODEL_GROUP_KEYS))
    sort_key = F.struct(F.round("ece", accuracy.COMPARISON_DECIMALS), "model_name")
    best_model = errors.agg(F.min_by("model_name", sort_key)).scalar()
    is_best = F.col("model_name") == best_model
    return errors.select(
        "model_name", "n_scores", "ece", "mce", is_best.alias("is_best")
    )


def monthly_auc_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly AUC, its mean and standard deviation, and the pooled AUC.

    Pooled AUC alone can hide model degradation. Months are derived from ``scored_at``, and AUC is
    null for months with only one class.
    """
    scores = inputs.scores(spark, data_dir, month_start("scored_at").alias("month"))
    # Duplicate each score under a null month to compute the pooled AUC in the same pass.
    exploded_scores = scores.withColumn(
        "month_start", F.explode(F.array("month", F.lit(None)))
    )
    aucs = ranking.roc_auc(exploded_scores, ["model_name", "month_start"])
    is_monthly = F.isnotnull("month_start")
    monthly_auc = F.when(is_monthly, F.col("roc_auc"))
    pooled_auc = F.when(~is_monthly, F.col("roc_auc"))
    model_window = Window.partitionBy("model_name")
    return aucs.select(
        "model_name",
        "month_start",
        "n_scores",
        "n_positives",
        monthly_auc.alias("auc"),
        F.avg(monthly_auc).over(model_window).alias("mean_auc"),
        F.stddev_pop(monthly_auc).over(model_window).alias("sd_auc"),
        F.max(pooled_auc).over(model_window).alias("pooled_auc"),
    ).filter(is_monthly)


def model_quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics per model and region to locate weak performance.

    The region comes from the scored policy. Scores with an unknown policy or region are excluded.
    """
    group_keys = ["model_name", "region_code"]
    regions = (
        read_table(spark, data_dir, "policies").select("id_pol", "region_code").dropna()
    )
    scores = inputs.scores(spark, data_dir, "id_pol")
    regional_scores = materialise(
        join_salted(scores, regions, ["id_pol"], ["score_id"], "inner")
    )
    metrics = regional_scores.groupBy(group_keys).agg(
        F.count("*").alias("n_scores"),
        F.count_distinct("id_pol").alias("n_policies"),
        F.avg("y_true").alias("claim_rate"),
        F.avg("y_prob").alias("mean_prob"),
        F.avg(accuracy.squared_error("y_prob", "y_true")).alias("brier_score"),
    )
    return metrics.join(
        ranking.roc_auc(regional_scores, group_keys).select(*group_keys, "roc_auc"),
        group_keys,
    )


def score_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's percentile rank: the percentage of its model's scores at or below it.

    Ranks are easier to interpret than small probabilities and are comparable across models. Tied
    scores share a rank, and labels are not required.
    """
    scores = _read_valid_probabilities(spark, data_dir)
    frequencies = ranking.compute_value_frequencies(scores, "y_prob", MODEL_GROUP_KEYS)
    return ranking.with_percentile(
        scores, frequencies, "y_prob", ["score_id"], MODEL_GROUP_KEYS
    )


def approx_percentile_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approximate each score's percentile rank to within 0.5 percentage points.

    Uses a fixed-size summary per model to avoid sorting the scores. The summary is persisted and
    can be reused to rank new scores.
    """
    scores = materialise(_read_valid_probabilities(spark, data_dir))
    summary = ranking.build_percentile_summary(scores, "y_prob", MODEL_GROUP_KEYS)
    stored_summary = Store(spark, output_dir).write("score_summaries", summary)
    return ranking.with_approximate_percentile(
        scores, stored_summary, "y_prob", ["score_id"], MODEL_GROUP_KEYS
    )


def experiment_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
    n_bins: int = 10,
) -> DataFrame:
    """Record each model's evaluation as a run and return the stored log.

    Runs are recorded twice to simulate a job retry. Recording is idempotent, so the second write
    adds no rows.
    """
    scores = materialise(inputs.scores(spark, data_dir))
    runs = accuracy.compare_models(
        scores, MODEL_GROUP_KEYS, threshold=threshold, n_bins=n_bins
    )
    parameters = {"threshold": F.lit(float(threshold)), "n_bins": F.lit(float(n_bins))}
    runs = runs.withColumns(parameters)
    entries = materialise(
        as_entries(runs, "model_name", parameters, accuracy.COMPARISON_METRICS)
    )
    run_log = RunLog(Store(spark, output_dir))
    run_log.record(entries)
    run_log.record(entries)
    return (
        run_log.read()
        .filter(run_log.is_own())
        .select("run_name", "kind", "entry_name", "amount")
    )


def run_history_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log each model's quarterly evaluation and return the history with run-over-run changes.

    Each quarter is a separate run, with ``period`` as a string parameter. ``amount_change`` is the
    difference from the same entry in the model's previous run. The latest runs are recorded twice
    to simulate a job retry, which adds no rows.
    """
    period = F.date_format(month_start("scored_at"), "yyyy-'Q'Q").alias("period")
    scores = materialise(inputs.scores(spark, data_dir, period))
    run_keys = ["model_name", "period"]
    lane_pct_aggs = {
        f"{lane.replace('-', '_')}_pct": F.max(
            F.when(F.col("lane") == lane, F.col("pct"))
        )
        for lane in LANES
    }
    lane_pcts = (
        lane_summary(scores, run_keys, lanes=settings.lanes)
        .groupBy(run_keys)
        .agg(*alias_columns(lane_pct_aggs))
    )
    runs = accuracy.compare_models(scores, run_keys).join(lane_pcts, run_keys)
    metrics = ["roc_auc", "brier_score", "ece", *lane_pct_aggs]
    entries = materialise(
        as_entries(runs, "model_name", ["period", "n_scores"], metrics)
    )

    run_log = RunLog(Store(spark, output_dir))
    entry_window = Window.partitionBy("run_name", "entry_name")
    run_log.record(entries, "period")
    with_last_period = entries.withColumn(
        "last_period", F.max("period").over(entry_window)
    )
    run_log.record(
        with_last_period.filter(F.col("period") == F.col("last_period")), "period"
    )
    history = run_log.read().filter(run_log.is_own())
    ordered_window = entry_window.orderBy("run_id")
    return history.select(
        F.col("run_name").alias("model_name"),
        F.row_number().over(ordered_window).alias("run_no"),
        "kind",
        "entry_name",
        "text_value",
        "amount",
        (F.col("amount") - F.lag("amount").over(ordered_window)).alias("amount_change"),
    )


def _read_valid_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.scores(spark, data_dir, where=is_valid_probability("y_prob")).drop(
        "y_true"
    )
