"""Train/test splits, folds and samples. All are deterministic for a given seed and input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.functions.numbers import finite
from lossrun.operators import splits
from lossrun.operators.portfolio import has_severity
from lossrun.operators.reserving import RESERVE_LEVELS
from lossrun.operators.splits import TEST, TRAIN
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    target: str = "has_claim",
    test_ratio: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Split policies into train and test sets, stratified by a low-cardinality target.

    Claims are rare, so an unstratified test set could contain too few. Split sizes match the
    ratios to within one row.
    """
    ratios = {TRAIN: 1 - test_ratio, TEST: test_ratio}
    policies = inputs.policies(spark, data_dir).select("id_pol", target)
    return splits.random_split(policies, "id_pol", ratios, target, seed)


def four_way_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: Mapping[str, float] = splits.FOUR_WAY_RATIOS,
    seed: int = 42,
) -> DataFrame:
    """Split policies into train, early-stopping, calibration and test sets and write the result.

    The sets are stratified to have the same claim rate. They are disjoint to prevent leakage: no
    modelling step is evaluated on rows used by an earlier step.
    """
    policies = inputs.policies(spark, data_dir).select("id_pol", "has_claim")
    split_df = splits.random_split(policies, "id_pol", ratios, "has_claim", seed)
    return Store(spark, output_dir).write("four_way_split", split_df)


def severity_holdout(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Select claimants with positive severity, add log severity and hold out 20% for testing.

    These are the only policies that can be used to train a severity model.
    """
    claimants = inputs.build_analytical_table(spark, data_dir).filter(has_severity())
    severity_df = materialise(claimants.select("id_pol", "avg_severity"))
    log_severity_df = severity_df.withColumn("log_severity", F.log1p("avg_severity"))
    return splits.random_split(log_severity_df, "id_pol", seed=seed)


def walk_forward_blocks(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Assign each policy a split in every walk-forward fold, using policy ID as a proxy for time.

    Policies are divided into equal-sized blocks. Each fold trains on an expanding window of blocks
    and tests on the next one, so test data never precedes training data.
    """
    policy_ids = read_table(spark, data_dir, "policies").select("id_pol")
    split_exprs = {
        f"fold{fold}_role": splits.assign_fold_split(fold)
        for fold in range(1, n_folds + 1)
    }
    return splits.walk_forward_blocks(policy_ids, ["id_pol"], n_folds).withColumns(
        split_exprs
    )


def walk_forward_by_start_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_folds: int = 3
) -> DataFrame:
    """Build walk-forward folds by start date, write the blocks and return per-fold statistics.

    Each row has a fold's train and test row counts, date boundaries and claim rates. Policies with
    a null start date are excluded, and ties on start date are broken by policy ID.
    """
    dated_policies = inputs.policies(spark, data_dir).filter(F.isnotnull("start_date"))
    blocks = splits.walk_forward_blocks(
        dated_policies.select("id_pol", "start_date", "has_claim"),
        ["start_date", "id_pol"],
        n_folds,
    )
    saved_blocks = Store(spark, output_dir).write("walk_forward_blocks", blocks)
    fold_stats = F.array(*map(_build_fold_stats, range(1, n_folds + 1)))
    return saved_blocks.agg(fold_stats.alias("folds")).select(F.inline("folds"))


def portfolio_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Sample policies without replacement as the comparison group for risk charts.

    Sampling is uniform, and the stored values are returned unmodified.
    """
    policies = read_table(spark, data_dir, "policies").select(
        "id_pol", "claim_nb", "region_code"
    )
    return splits.sample_rows(policies, "id_pol", size, seed)


def reserve_band_sample(
    spark: SparkSession, data_dir: str, size: int = 300, seed: int = 0
) -> DataFrame:
    """Sample claimants with reserve estimates, with replacement, to chart actual cost vs. reserves.

    The reserve band spans the best (p50) to the stressed (p95) estimate; ``in_band`` indicates
    whether the average severity falls within it.
    """
    estimates = read_table(spark, data_dir, "reserve_estimates")
    valid_estimates = estimates.withColumns(
        {name: finite(name) for name in RESERVE_LEVELS}
    ).dropna()
    claimants = inputs.build_analytical_table(spark, data_dir).filter(has_severity())
    candidates = claimants.select("id_pol", "avg_severity").join(
        valid_estimates, "id_pol"
    )
    in_band = F.col("avg_severity").between(F.col("p50"), F.col("p95"))
    return splits.sample_with_replacement(candidates, "id_pol", size, seed).select(
        "draw_no", *candidates.columns, in_band.alias("in_band")
    )


def _build_fold_stats(fold: int) -> Column:
    def mask_to_split(split: str, col_name: str) -> Column:
        return F.when(splits.assign_fold_split(fold) == split, F.col(col_name))

    return F.struct(
        F.lit(fold).alias("fold"),
        F.count(mask_to_split(TRAIN, "id_pol")).alias("n_train"),
        F.count(mask_to_split(TEST, "id_pol")).alias("n_test"),
        F.max(mask_to_split(TRAIN, "start_date")).alias("train_end"),
        F.min(mask_to_split(TEST, "start_date")).alias("test_start"),
        F.max(mask_to_split(TEST, "start_date")).alias("test_end"),
        F.avg(mask_to_split(TRAIN, "has_claim")).alias("train_rate"),
        F.avg(mask_to_split(TEST, "has_claim")).alias("test_rate"),
    )
