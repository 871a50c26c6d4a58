"""Production model monitoring on the stream of logged scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lossrun.functions.bins import month_start
from lossrun.functions.numbers import holds
from lossrun.functions.outcomes import is_valid_scored_row, score_error_reasons
from lossrun.operators import accuracy
from lossrun.runtime import materialise
from lossrun.sources.keyed_table import KeyedTable
from lossrun.sources.store import Store
from lossrun.sources.tables import stream_table
from lossrun.streaming.consumer import consume
from lossrun.streaming.totals import add_to_totals

MONTHLY_SCHEMA = (
    "model_name string, month_start date, n_scores bigint, ece double, mce double, "
    "recalibrate boolean"
)

logger = logging.getLogger(__name__)


def stream_calibration_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = accuracy.DRIFT_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Track each model's monthly calibration error and alert when it exceeds ``limit``.

    Running totals are stored per probability bin, so late scores update their month without
    rereading earlier scores. Scores with an invalid label or probability are quarantined.
    """
    store = Store(spark, output_dir).child("calibration_drift")
    month_keys = ["model_name", "month_start"]
    bin_keys = [*month_keys, "bin_no"]
    bin_table = KeyedTable(store.child("bins"), bin_keys)
    monthly_table = KeyedTable(store.child("monthly"), month_keys)

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(~holds(is_valid_scored_row()))
        store.append_batch(
            "quarantine",
            batch_id,
            invalid_df.withColumn("reasons", score_error_reasons()),
        )

        valid_df = batch_df.filter(is_valid_scored_row()).withColumn(
            "month_start", month_start("scored_at")
        )
        batch_bins_df = materialise(
            accuracy.compute_calibration_bins(valid_df, month_keys)
        )
        add_to_totals(bin_table, bin_keys, batch_bins_df, batch_id)
        errors_df = accuracy.compute_calibration_errors(
            bin_table.read().join(batch_bins_df, month_keys, "left_semi"), month_keys
        )
        drift_flag = accuracy.has_drifted(limit).alias("recalibrate")
        monthly_table.upsert(
            errors_df.select(*month_keys, "n_scores", "ece", "mce", drift_flag),
            revision=batch_id,
        )

    columns = ["score_id", "model_name", "scored_at", "y_prob", "y_true"]
    scores_df = stream_table(spark, data_dir, "model_scores", columns)
    consume(scores_df, "score_id", store, update_metrics, every)
    metrics_df = monthly_table.read(MONTHLY_SCHEMA)
    n_alerts = metrics_df.filter("recalibrate").count()
    if n_alerts:
        logger.warning(
            "%d model months have a calibration error above %s", n_alerts, limit
        )
    return metrics_df
