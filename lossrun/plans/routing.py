"""Route policies and claims to processing lanes and work queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import MODEL_GROUP_KEYS
from lossrun.functions.numbers import holds
from lossrun.functions.outcomes import is_valid_probability, probability_error_reason
from lossrun.operators import fraud, routing
from lossrun.plans import inputs
from lossrun.runtime import run_in_parallel
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table


def policy_lane_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Route each scored policy by its latest probability per model and write partitioned by lane.

    Scores with a missing or invalid probability are quarantined instead of routed.
    """
    is_routable = is_valid_probability("y_prob")
    scores = inputs.scores(spark, data_dir, "id_pol", "scored_at", where=is_routable)
    unroutable = inputs.scores(
        spark, data_dir, "id_pol", "scored_at", where=~holds(is_routable)
    )
    store = Store(spark, output_dir)
    reason = probability_error_reason("y_prob")
    store.write("quarantine/unroutable_scores", unroutable.withColumn("reason", reason))
    routed = routing.route_by_latest_score(scores, settings.lanes)
    return store.write("routed_policies", routed, partition_by=["lane"])


def lane_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the score count and observed claim rate per model and lane.

    Counts show how much work is settled automatically, and claim rates should increase with lane
    risk. Empty lanes are included.
    """
    scores = inputs.scores(spark, data_dir, where=is_valid_probability("y_prob"))
    return routing.lane_summary(scores, MODEL_GROUP_KEYS, lanes=settings.lanes)


def two_score_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Route filings by claim probability and fraud score, and write queues partitioned by route.

    A filing goes to specialists only if its policy is high-risk and its fraud score is at or above
    the minimum-cost alert threshold.
    """

    def compute_alert_threshold() -> float | None:
        reviews = inputs.read_closed_reviews(spark, data_dir)
        curve = fraud.cost_curve(reviews, "fraud_prob", "is_fraud", settings.costs)
        return fraud.cheapest_threshold(curve)

    def assign_filing_lanes() -> DataFrame:
        filings = read_table(spark, data_dir, "claim_filings").select(
            "filing_id", "id_pol"
        )
        models = inputs.load_production_models(spark, data_dir, settings.lanes)
        return models.route(filings.distinct(), read_table(spark, data_dir, "policies"))

    threshold, filings = run_in_parallel(
        spark, [compute_alert_threshold, assign_filing_lanes]
    )
    is_fraud_alert = holds(
        is_valid_probability("fraud_prob") & (F.col("fraud_prob") >= F.lit(threshold))
    )
    routed = (
        filings.join(read_table(spark, data_dir, "fraud_reviews"), "filing_id", "left")
        .select("filing_id", "lane", is_fraud_alert.alias("fraud_alert"))
        .withColumn("route", routing.two_score_route())
    )
    return Store(spark, output_dir).write("work_queues", routed, partition_by=["route"])
