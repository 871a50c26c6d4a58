"""Feature tables for the claim, severity and anomaly models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun.columns import (
    CATEGORICAL_RATING_COLUMNS,
    MODEL_NUMERIC_FEATURES,
    NUMERIC_RATING_COLUMNS,
    RATING_COLUMNS,
    RISK_FEATURES,
)
from lossrun.functions.features import features
from lossrun.models.anomaly import anomaly_features
from lossrun.models.catalog import fit_preprocessor
from lossrun.models.preparation import Preprocessor, impute_missing
from lossrun.operators import encoding
from lossrun.operators.portfolio import is_claimant
from lossrun.operators.quality import warn_if_missing
from lossrun.operators.reshape import alias_columns
from lossrun.plans import inputs
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six engineered risk features for each policy and warn on missing values.

    The features capture non-linear effects that linear models cannot learn directly: U-shaped age
    risk, the penalised range of bonus-malus and the long tail of density.
    """
    policies = read_table(spark, data_dir, "policies")
    features_df = policies.select("id_pol", *alias_columns(features(RISK_FEATURES)))
    warn_if_missing(features_df, RISK_FEATURES)
    return features_df


def linear_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, standardise and encode the 15 linear model features, and save the preprocessor.

    Missing values are imputed with the median or mode. Numeric features are scaled to zero mean and
    unit variance, and categories are ordinal-encoded in sorted order.
    """
    policies = read_table(spark, data_dir, "policies")
    preprocessor = fit_preprocessor(policies)
    preprocessor.save(Store(spark, output_dir).child("models/linear_preparation"))
    return preprocessor.transform(policies, "id_pol").select(
        "id_pol", *preprocessor.outputs
    )


def tree_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the ten rating columns, the only preprocessing tree models need.

    Numeric columns use the exact median and categorical columns use the mode.
    """
    policies = read_table(spark, data_dir, "policies")
    return impute_missing(
        policies, NUMERIC_RATING_COLUMNS, CATEGORICAL_RATING_COLUMNS
    ).select("id_pol", *RATING_COLUMNS)


def quote_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform new quotes with a preprocessor fitted on the portfolio, then saved and reloaded.

    Unseen categories are encoded as -1, so each quote is transformed independently of the others.
    """
    model_store = Store(spark, output_dir).child("models/quote_preparation")
    policies = read_table(spark, data_dir, "policies")
    Preprocessor.fit(
        policies, MODEL_NUMERIC_FEATURES, CATEGORICAL_RATING_COLUMNS, logged=["density"]
    ).save(model_store)
    preprocessor = Preprocessor.load(model_store)
    quotes = inputs.read_quotes(spark, data_dir)
    return preprocessor.transform(quotes, "quote_id").select(
        "quote_id", *preprocessor.outputs
    )


def ordered_target_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Target-encode categories using the claim rate of preceding policies in a random permutation.

    A policy's own label is excluded from its encoding to prevent target leakage. The overall
    encoding of each category is persisted for scoring new rows.
    """
    result = encoding.ordered_target_encoding(
        inputs.policies(spark, data_dir),
        "id_pol",
        CATEGORICAL_RATING_COLUMNS,
        "has_claim",
        settings.seed,
    )
    Store(spark, output_dir).write("category_encodings", result.categories)
    return result.encoded


def anomaly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the nine anomaly detection features over claimants.

    Distance metrics require all features to be on the same scale. Policies without claims are
    excluded so that they do not distort the baseline for claimants.
    """
    return anomaly_features(
        read_table(spark, data_dir, "policies").filter(is_claimant())
    )
