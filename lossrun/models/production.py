"""Risk scoring with the claim and severity ensembles saved in ``model_trees``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.columns import CATEGORICAL_RATING_COLUMNS, NUMERIC_RATING_COLUMNS
from lossrun.functions.features import categoricals_as_strings
from lossrun.functions.numbers import finite, log_logistic, logistic
from lossrun.functions.outcomes import UNMATCHED, lane
from lossrun.models.boosting.trees import Ensemble, load_ensembles
from lossrun.operators.joins import join_lookup
from lossrun.operators.ranking import compute_value_frequencies
from lossrun.settings import LaneThresholds

# Beta calibration parameters (a, b, c) for the saved claim model.
CLAIM_CALIBRATION = (1.05, 0.95, -2.7)

ASSESSMENT_COLUMNS = ("cal_prob", "severity", "expected_loss", "lane")


@dataclass(frozen=True)
class ProductionModels:
    """``claim`` predicts class-balanced log-odds and ``severity`` predicts ``ln(1 + cost)``."""

    claim: Ensemble
    severity: Ensemble
    lanes: LaneThresholds = LaneThresholds()

    @classmethod
    def load(
        cls, trees_df: DataFrame, lane_thresholds: LaneThresholds = LaneThresholds()
    ) -> ProductionModels:
        return cls(*load_ensembles(trees_df, "claim", "severity"), lane_thresholds)

    def assess(self, risks_df: DataFrame) -> DataFrame:
        """Score each risk, adding ``claim_margin``, ``raw_prob`` and ``ASSESSMENT_COLUMNS``."""
        a, b, c = CLAIM_CALIBRATION
        margin = F.col("claim_margin")
        cal_prob = logistic(a * log_logistic(margin) - b * log_logistic(-margin) + c)
        predictions = {
            "claim_margin": self.claim.margin(build_rating_exprs()),
            "severity": F.expm1(self.severity.margin(build_rating_exprs())),
        }
        return (
            risks_df.withColumns(predictions)
            .withColumns({"raw_prob": logistic(margin), "cal_prob": cal_prob})
            .withColumn("expected_loss", F.col("cal_prob") * F.col("severity"))
            .withColumn("lane", lane("cal_prob", self.lanes))
        )

    def margin_frequencies(self, policies_df: DataFrame) -> DataFrame:
        """Return the portfolio's claim margin distribution, used to rank other risks."""
        return compute_value_frequencies(self.assess(policies_df), "claim_margin")

    def route(self, filings_df: DataFrame, policies_df: DataFrame) -> DataFrame:
        """Add the policy's ``cal_prob`` and ``lane`` to filings, scoring each matched policy once."""
        matched_df = policies_df.join(
            filings_df.select("id_pol").distinct(), "id_pol", "left_semi"
        )
        lanes_df = self.assess(matched_df).select("id_pol", "cal_prob", "lane")
        return join_lookup(filings_df, lanes_df, ["id_pol"], ["filing_id"]).fillna(
            {"lane": UNMATCHED}
        )

    def explain(self, risks_df: DataFrame) -> DataFrame:
        """Add the claim ``margin``, its ``base_value`` and one contribution per rating column."""
        explained_df = risks_df.withColumn(
            "_parts", self.claim.explanation(build_rating_exprs())
        )
        return explained_df.select(*risks_df.columns, "_parts.*")


def build_rating_exprs() -> dict[str, Column]:
    """Return the model input expression for each rating column.

    The saved trees were trained on raw rating values, so exposure is not floored.
    """
    return {
        name: finite(name) for name in NUMERIC_RATING_COLUMNS
    } | categoricals_as_strings(CATEGORICAL_RATING_COLUMNS)
