"""Ranking metrics for model scores: AUC, precision, gains, Lorenz curves and percentiles.

Most of these need only the row count and positive count at each distinct score. Pre-aggregating
those counts handles ties exactly and reduces the data before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.bins import equal_count_bin
from lossrun.functions.numbers import (
    ColumnLike,
    clip_lower,
    column,
    finite,
    zero_if_null,
    percent,
)
from lossrun.functions.outcomes import validate_label, validate_probability
from lossrun.operators.joins import join_lookup
from lossrun.operators.ordering import (
    aggregate_as_of,
    slice_by_range,
    with_searchsorted_index,
)
from lossrun.operators.quantiles import SKETCH_ACCURACY
from lossrun.operators.reshape import unpivot_columns

# Number of quantiles per class for the approximate AUC; the absolute error is at most 0.0012.
AUC_SKETCH_POINTS = 1000
# Number of quantiles for approximate percentiles; the error is at most 0.2 percentage points.
PERCENTILE_SKETCH_POINTS = 400

_CLASS_COUNT_COLUMNS = ("positives", "negatives")


def count_labels_by_score(
    df: DataFrame, group_cols: Sequence[str], score: ColumnLike, label: ColumnLike
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    positives = F.sum(validate_label(label))
    return df.groupBy(*group_cols, column(score).alias("score")).agg(
        positives.alias("positives"), (F.count("*") - positives).alias("negatives")
    )


def compute_confusion_by_threshold(
    df: DataFrame, group_cols: Sequence[str], score: ColumnLike, label: ColumnLike
) -> DataFrame:
    """Add confusion counts to ``count_labels_by_score``, with each score as inclusive threshold."""
    cumulative_df = slice_by_range(
        count_labels_by_score(df, group_cols, score, label),
        group_cols,
        [-F.col("score")],
    ).cumulate(
        running={"tp": (F.sum, "positives"), "fp": (F.sum, "negatives")},
        totals={f"all_{name}": (F.sum, name) for name in _CLASS_COUNT_COLUMNS},
    )
    return cumulative_df.withColumns(
        {
            "fn": F.col("all_positives") - F.col("tp"),
            "tn": F.col("all_negatives") - F.col("fp"),
        }
    )


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "y_prob",
    label: str = "y_true",
) -> DataFrame:
    """Compute ROC AUC and Gini per group. Ties count as half; scores need not be probabilities."""
    return (
        compute_confusion_by_threshold(df, group_cols, score, label)
        .groupBy(*group_cols)
        .agg(
            zero_if_null(F.sum(F.col("positives") + F.col("negatives"))).alias(
                "n_scores"
            ),
            zero_if_null(F.sum("positives")).alias("n_positives"),
            _roc_auc_agg().alias("roc_auc"),
        )
        .withColumn("gini", _gini())
    )


def build_classification_report(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "y_prob",
    label: str = "y_true",
    threshold: float = 0.5,
) -> DataFrame:
    """Compute classification metrics per group.

    Returns confusion counts and Cohen's kappa at ``threshold``, plus ROC AUC, Gini, average
    precision and Brier score.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    probability = F.col("score")
    predicted_positive = probability >= threshold
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    squared_errors = positives * (1 - probability) ** 2 + negatives * probability**2
    metrics_df = (
        compute_confusion_by_threshold(
            df, group_cols, validate_probability(score), label
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(positives + negatives).alias("n_scores"),
            F.sum(F.when(predicted_positive, positives).otherwise(0)).alias("tp"),
            F.sum(F.when(predicted_positive, negatives).otherwise(0)).alias("fp"),
            F.sum(F.when(predicted_positive, 0).otherwise(positives)).alias("fn"),
            F.sum(F.when(predicted_positive, 0).otherwise(negatives)).alias("tn"),
            _roc_auc_agg().alias("roc_auc"),
            (2 * _roc_auc_agg() - 1).alias("gini"),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "avg_precision"
            ),
            (F.sum(squared_errors) / F.sum(positives + negatives)).alias("brier_score"),
        )
    )
    tp, fp, fn, tn = (F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    kappa = F.try_divide(
        2 * (tp * tn - fp * fn), (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
    )
    return metrics_df.withColumn("cohen_kappa", kappa)


def compute_gains_and_lift(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str] = (),
    score: str = "y_prob",
    label: str = "y_true",
    exposure: str | None = None,
    n_bins: int = 10,
) -> DataFrame:
    """Compute cumulative gains, cumulative exposure and lift per group and score decile.

    Deciles are ordered by descending score, with ties broken by ``key``. Without an ``exposure``
    column, every row has weight 1.
    """
    weight = (
        F.lit(1.0)
        if exposure is None
        else zero_if_null(clip_lower(finite(exposure), 0.0))
    )
    scored_df = df.select(
        *group_cols,
        key,
        validate_probability(score).alias("score"),
        validate_label(label).alias("label"),
        weight.alias("weight"),
    )
    deciles_df = (
        slice_by_range(scored_df, group_cols, [-F.col("score"), key])
        .binned("decile", partial(equal_count_bin, n_bins=n_bins))
        .groupBy(*group_cols, "decile")
        .agg(
            F.count("*").alias("n_scores"),
            F.sum("label").alias("n_positives"),
            F.sum("weight").alias("weight"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("decile")
    positives = F.sum("n_positives")
    weights = F.sum("weight")
    claim_rate = F.col("n_positives") / F.col("n_scores")
    overall_rate = positives.over(group_window) / F.sum("n_scores").over(group_window)
    return deciles_df.select(
        *group_cols,
        "decile",
        "n_scores",
        "n_positives",
        positives.over(running_window).alias("cum_positives"),
        claim_rate.alias("claim_rate"),
        zero_if_null(F.try_divide(claim_rate, overall_rate)).alias("lift"),
        zero_if_null(
            percent(positives.over(running_window), positives.over(group_window))
        ).alias("cum_capture_pct"),
        percent(weights.over(running_window), weights.over(group_window)).alias(
            "cum_exposure_pct"
        ),
    )


def compute_lorenz_curve(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "y_prob",
    label: str = "y_true",
    exposure: str | None = None,
) -> DataFrame:
    """Compute cumulative shares of rows, positives and their exposure per group and score."""
    weight = F.lit(1.0) if exposure is None else F.col(exposure)
    measures = {
        "policy": F.lit(1),
        "claimant": validate_label(label),
        "exposure": weight,
        "claim_exposure": weight * F.col(label),
    }
    score_totals_df = df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    curve_df = slice_by_range(score_totals_df, group_cols, ["score"]).cumulate(
        running={f"cum_{name}": (F.sum, name) for name in measures},
        totals={f"all_{name}": (F.sum, name) for name in measures},
    )
    shares = [
        zero_if_null(F.try_divide(f"cum_{name}", f"all_{name}")).alias(
            f"cum_{name}_share"
        )
        for name in measures
    ]
    return curve_df.select(*group_cols, "score", *shares)


def interpolate_lorenz_curve(
    curve_df: DataFrame, group_cols: Sequence[str] = (), n_steps: int = 100
) -> DataFrame:
    """Interpolate ``compute_lorenz_curve`` output at ``n_steps + 1`` evenly spaced shares.

    Returns both the policy-weighted and the exposure-weighted curve. Only the first and last
    point in each grid interval can bracket a grid point, so a regular aggregation reduces the
    curve to those points before interpolating.
    """
    if n_steps < 1:
        raise ValueError("a grid needs at least one step")
    axes = {
        "policies": ("policy", "claimant"),
        "exposure": ("exposure", "claim_exposure"),
    }
    points = {
        name: F.struct(
            F.col(f"cum_{x}_share").alias("x"), F.col(f"cum_{y}_share").alias("y")
        )
        for name, (x, y) in axes.items()
    }
    x = F.col("portfolio_share")
    origin = F.struct(F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    left = F.coalesce(F.array_max(F.filter("ends", lambda point: point.x <= x)), origin)
    right = F.array_min(F.filter("ends", lambda point: point.x > x))
    interpolated_y = left.y + zero_if_null(
        (right.y - left.y) * (x - left.x) / (right.x - left.x)
    )
    final_y = F.signum(F.array_max("ends").y)
    return (
        unpivot_columns(curve_df, points, "weighting", "point", keep=group_cols)
        .groupBy(*group_cols, "weighting", F.ceil(n_steps * F.col("point.x")))
        .agg(F.array(F.min("point"), F.max("point")).alias("ends"))
        .groupBy(*group_cols, "weighting")
        .agg(F.flatten(F.collect_list("ends")).alias("ends"))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_steps))))
        .withColumn("portfolio_share", F.col("point_no") / n_steps)
        .withColumn(
            "claim_share",
            F.when(x < 1, F.least(interpolated_y, final_y)).otherwise(final_y),
        )
        .drop("ends")
    )


def compute_value_frequencies(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group and value to build the frequency table for ``with_percentile``."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("frequency"))


def with_percentile(
    df: DataFrame,
    frequencies_df: DataFrame,
    value_col: str,
    key: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``portfolio_pct``, the percentage of the portfolio at or below the row's value."""
    cumulative_df = aggregate_as_of(
        df,
        frequencies_df,
        group_cols,
        value_col,
        key,
        at_or_below={"_no_higher": (F.sum, "frequency")},
        totals={"_portfolio": (F.sum, "frequency")},
    )
    percentile = percent(zero_if_null("_no_higher"), "_portfolio")
    return cumulative_df.select(*df.columns, percentile.alias("portfolio_pct"))


def build_percentile_summary(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with a fixed-size array of evenly spaced approximate quantiles."""
    return df.groupBy(*group_cols).agg(
        _approx_quantile_grid(F.col(value_col), PERCENTILE_SKETCH_POINTS).alias(
            "quantiles"
        )
    )


def with_approximate_percentile(
    df: DataFrame,
    summary_df: DataFrame,
    value_col: str,
    key: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add ``portfolio_pct`` from ``build_percentile_summary`` output, without sorting the rows."""
    joined_df = join_lookup(df, summary_df, group_cols, key)
    indexed_df = with_searchsorted_index(
        joined_df, "passed", "quantiles", value_col, PERCENTILE_SKETCH_POINTS
    )
    percentile = percent("passed", F.lit(PERCENTILE_SKETCH_POINTS))
    return indexed_df.select(*df.columns, percentile.alias("portfolio_pct"))


def approximate_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "y_prob",
    label: str = "y_true",
) -> DataFrame:
    """Estimate ``roc_auc`` from one quantile sketch per class, in one pass without sorting rows.

    Each class is represented by evenly spaced quantiles of its scores, and the AUC is computed
    on those. Quantiles adapt to narrow score ranges and preserve ties.
    """
    is_positive = validate_label(label) == 1
    sketches_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("n_scores"),
        F.count_if(is_positive).alias("n_positives"),
        _approx_quantile_grid(
            F.when(is_positive, F.col(score)), AUC_SKETCH_POINTS
        ).alias("positives"),
        _approx_quantile_grid(
            F.when(~is_positive, F.col(score)), AUC_SKETCH_POINTS
        ).alias("negatives"),
    )
    summary_cols = [*group_cols, "n_scores", "n_positives"]
    running_window = Window.partitionBy(*group_cols).orderBy("score")
    return (
        sketches_df.select(
            *summary_cols,
            F.posexplode_outer(F.concat(*_CLASS_COUNT_COLUMNS)).alias("place", "score"),
        )
        .groupBy(*summary_cols, "score")
        .agg(
            F.count_if(F.col("place") < AUC_SKETCH_POINTS).alias("positives"),
            F.count_if(F.col("place") >= AUC_SKETCH_POINTS).alias("negatives"),
        )
        .withColumn("tn", F.sum("negatives").over(running_window) - F.col("negatives"))
        .groupBy(*summary_cols)
        .agg(_roc_auc_agg().alias("roc_auc"))
        .withColumn("gini", _gini())
    )


def _roc_auc_agg() -> Column:
    """Aggregate per-score counts to the AUC using the Mann-Whitney U statistic.

    Each positive is credited with the ``tn`` lower-scored negatives plus half of the tied ones.
    """
    u_statistic = F.sum(F.col("positives") * (F.col("tn") + F.col("negatives") / 2))
    return F.try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )


def _gini() -> Column:
    return 2 * F.col("roc_auc") - 1


def _approx_quantile_grid(value: Column, n_points: int) -> Column:
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}d' for i in range(n_points))})"
    )
    return F.percentile_approx(value, midpoints, SKETCH_ACCURACY)
