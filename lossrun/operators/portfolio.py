"""The analytical table: one row per policy with its claim totals and modelling targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.columns import ANALYTICAL_COLUMNS, NUMERIC_RATING_COLUMNS, POLICY_COLUMNS
from lossrun.functions.features import features
from lossrun.functions.numbers import finite, to_indicator, holds, zero_if_null

UPSERT, DELETE = "upsert", "delete"


def clean_policies(policies_df: DataFrame) -> DataFrame:
    """Replace non-finite numbers with null, floor the exposure and add the count-based targets.

    ``was_exposed`` records whether the exposure was positive before it was floored.
    """
    cleaned_df = policies_df.withColumns(
        {
            "claim_nb": zero_if_null("claim_nb"),
            "was_exposed": holds(finite("exposure") > 0),
            **features(NUMERIC_RATING_COLUMNS),
        }
    )
    return cleaned_df.withColumns(_build_count_target_exprs())


def aggregate_claims(claims_df: DataFrame) -> DataFrame:
    """Return each policy's claim row count, and the count and sum of its finite claim amounts."""
    amount = finite("claim_amount")
    return (
        claims_df.filter(F.isnotnull("id_pol"))
        .groupBy("id_pol")
        .agg(
            F.count("*").alias("claim_rows"),
            F.count(amount).alias("num_claims"),
            zero_if_null(F.sum(amount)).alias("total_claim_amount"),
        )
    )


def with_targets(policies_df: DataFrame) -> DataFrame:
    """Derive the four targets from ``claim_nb``, ``total_claim_amount`` and ``exposure``."""
    total_amount = F.col("total_claim_amount")
    return policies_df.withColumns(
        {
            **_build_count_target_exprs(),
            "avg_severity": F.when(
                F.col("claim_nb") > 0, F.try_divide(total_amount, "claim_nb")
            ),
            "pure_premium": total_amount / F.col("exposure"),
        }
    )


def analytical_table(policies_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Return cleaned policies with claim totals and targets, followed by any extra columns.

    Claims are aggregated before the join, so policies with many claims do not cause skew.
    """
    totals_df = aggregate_claims(claims_df).drop("claim_rows")
    joined_df = clean_policies(policies_df).join(totals_df, "id_pol", "left")
    result_df = with_targets(joined_df.fillna(0, ["total_claim_amount", "num_claims"]))
    return result_df.select(
        *ANALYTICAL_COLUMNS,
        *(name for name in result_df.columns if name not in ANALYTICAL_COLUMNS),
    )


def is_claimant() -> Column:
    return F.col("claim_nb") > 0


def has_severity() -> Column:
    """Match claimants with a positive average severity, used to train severity and reserve models."""
    return is_claimant() & (F.col("avg_severity") > 0)


def has_frequency() -> Column:
    """Match policies with positive raw exposure and a valid claim count, for frequency models."""
    return F.col("was_exposed") & (F.col("claim_nb") >= 0)


def is_valid_change_kind() -> Column:
    return holds(F.col("change_kind").isin(UPSERT, DELETE))


def init_change_tracking(analytical_df: DataFrame) -> DataFrame:
    """Initialise the change-tracking columns that ``build_policy_upserts`` expects."""
    return analytical_df.select(
        *ANALYTICAL_COLUMNS,
        "was_exposed",
        F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(False).alias("deleted"),
    )


def build_policy_upserts(
    target_df: DataFrame, changes_df: DataFrame, claims_df: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``target_df`` for a batch of policy changes.

    Keeps the latest change per policy, and only if it is newer than the one already applied.
    Deleted policies remain as ``deleted`` tombstones, so late-arriving changes cannot restore them.
    """
    change = F.struct(
        F.col("changed_at").alias("last_changed_at"),
        F.col("change_id").alias("last_change_id"),
        (F.col("change_kind") == DELETE).alias("deleted"),
        *POLICY_COLUMNS[1:],
    )
    latest_df = (
        changes_df.filter(is_valid_change_kind())
        .groupBy("id_pol")
        .agg(F.max(change).alias("change"))
        .select("id_pol", "change.*")
    )
    version = F.struct("last_changed_at", "last_change_id")
    applied_df = target_df.filter(F.isnotnull("last_change_id")).select(
        "id_pol", version.alias("applied")
    )
    newer_df = latest_df.join(applied_df, "id_pol", "left").filter(
        ~holds(version <= F.col("applied"))
    )
    return analytical_table(newer_df, claims_df).select(target_df.columns)


def build_claim_upserts(target_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Return the ``target_df`` rows that match a filing, with updated counts, totals and targets."""
    increments_df = aggregate_claims(filings_df).toDF(
        "id_pol", "_filings", "_amounts", "_total"
    )
    update_exprs = {
        "claim_nb": F.col("claim_nb") + F.col("_filings"),
        "new_filings": F.col("new_filings") + F.col("_filings"),
        "num_claims": F.col("num_claims") + F.col("_amounts"),
        "total_claim_amount": F.col("total_claim_amount") + F.col("_total"),
    }
    return with_targets(
        target_df.join(increments_df, "id_pol").withColumns(update_exprs)
    ).select(target_df.columns)


def _build_count_target_exprs() -> dict[str, Column]:
    return {
        "has_claim": to_indicator(is_claimant()),
        "claim_frequency": F.col("claim_nb") / F.col("exposure"),
    }
