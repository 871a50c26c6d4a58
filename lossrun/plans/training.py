"""Training jobs that fit a model, save it with its preprocessor and return its predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import (
    CATEGORICAL_RATING_COLUMNS,
    FRAUD_FLAGS,
    NUMERIC_RATING_COLUMNS,
    RATING_COLUMNS,
)
from lossrun.functions.numbers import clip_lower, holds
from lossrun.models import catalog, tuning
from lossrun.models.boosting import BoostedModel, FeatureSet
from lossrun.models.forest import ForestModel
from lossrun.operators.accuracy import build_error_aggs, compute_regression_errors
from lossrun.operators.portfolio import has_frequency, has_severity
from lossrun.operators.ranking import build_classification_report
from lossrun.operators.reserving import reserve_coverage
from lossrun.operators.reshape import unpivot_columns, alias_columns
from lossrun.operators.splits import (
    SPLIT_COL,
    TEST,
    TRAIN,
    TRAIN_STOP_TEST_RATIOS,
    TRAIN_TEST_RATIOS,
    in_split,
    random_split,
    collapse_to_train_test,
)
from lossrun.plans import inputs
from lossrun.runtime import run_in_parallel, materialise
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.run_log import RunLog
from lossrun.sources.store import Store

FILING_FEATURES = FeatureSet(
    ("claim_amount", *NUMERIC_RATING_COLUMNS, *FRAUD_FLAGS), CATEGORICAL_RATING_COLUMNS
)
OPEN = "open"

# Artifact paths that downstream jobs read, relative to the output directory.
FRAUD_MODEL = "models/fraud_on_verdicts"
FRAUD_SCORES = "fraud_scores"
RESERVE_MODELS_PATH = "models/reserves"


def logistic_claim_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the class-balanced logistic baseline for claim occurrence and score every policy.

    The model is fitted on all policies and saved with its named coefficients. Class balancing
    inflates the scores, so calibrate them before using them as probabilities.
    """
    policies = inputs.policies(spark, data_dir)
    model = catalog.fit_logistic_claims(policies)
    model.save(Store(spark, output_dir).child("models/logistic_claims"))
    scored = model.predict(policies, "id_pol", "claim_prob")
    return scored.select("id_pol", "has_claim", "claim_prob")


def forest_claim_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a class-balanced random forest on 80% of the policies and score every policy.

    It shows the gain from feature interactions over the linear baseline, without any tuning. The
    model is saved with its preprocessor.
    """
    policies = inputs.policies(spark, data_dir)
    policies = random_split(
        policies, "id_pol", TRAIN_TEST_RATIOS, "has_claim", settings.seed
    )
    train_df = policies.filter(in_split(TRAIN))
    model = ForestModel.fit(
        train_df,
        "id_pol",
        catalog.fit_preprocessor(train_df),
        "has_claim",
        settings.forest,
        settings.seed,
    )
    model.save(Store(spark, output_dir).child("models/forest_claims"))
    scored = model.predict(policies, "id_pol", "claim_prob")
    return scored.select("id_pol", "has_claim", SPLIT_COL, "claim_prob")


def boosted_claim_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the main claim classifier (boosted trees with early stopping) and score every policy.

    Metrics on a 20% test set are recorded in the run log. Early stopping uses a validation subset
    of the training rows, and claimants are weighted to balance the classes.
    """
    store = Store(spark, output_dir)
    policies = inputs.policies(spark, data_dir)
    policies = random_split(
        policies, "id_pol", TRAIN_STOP_TEST_RATIOS, "has_claim", settings.seed
    )
    model = catalog.fit_boosted_classifier(
        policies,
        catalog.ENGINEERED_FEATURES,
        "has_claim",
        settings.boosting,
        seed=settings.seed,
    )
    model.save(store.child("models/boosted_claims"))
    scored = _materialise_predictions(
        policies, "id_pol", "has_claim", claim_prob=model.prediction()
    )
    metrics = _compute_test_metrics(model, scored, "claim_prob", "has_claim")
    RunLog(store).record_run("boosted_claims", settings.parameters("boosting"), metrics)
    return scored


def gamma_severity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the gamma GLM baseline for severity (cost per claim) and score every policy.

    The model is fitted on claimants with positive severity, flagged by ``in_fit``, and saved with
    its named coefficients.
    """
    policies = inputs.build_analytical_table(spark, data_dir).withColumn(
        "in_fit", holds(has_severity())
    )
    model = catalog.fit_gamma_severity(materialise(policies.filter("in_fit")))
    model.save(Store(spark, output_dir).child("models/gamma_severity"))
    scored = model.predict(policies, "id_pol", "pred_severity")
    return scored.select("id_pol", "in_fit", "pred_severity")


def poisson_frequency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the Poisson GLM baseline for frequency (claims per year) and score every policy.

    The model is fitted on policies with valid exposure and claim count, flagged by ``in_fit``,
    and saved with its named coefficients.
    """
    policies = inputs.policies(spark, data_dir).withColumn("in_fit", has_frequency())
    model = catalog.fit_poisson_frequency(policies.filter("in_fit"))
    model.save(Store(spark, output_dir).child("models/poisson_frequency"))
    scored = model.predict(policies, "id_pol", "pred_frequency")
    return scored.select("id_pol", "in_fit", "pred_frequency")


def boosted_severity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train boosted trees on log severity and write error metrics for the 20% test set.

    The log transform keeps a few very large claims from dominating the fit. Predictions are in
    euros and cover claimants with positive severity.
    """
    store = Store(spark, output_dir)
    claimants = _split_claimants(spark, data_dir, settings)
    model = catalog.fit_boosted_severity(claimants, settings.boosting, settings.seed)
    model.save(store.child("models/boosted_severity"))
    scored = _materialise_predictions(
        claimants, "id_pol", "avg_severity", pred_severity=model.prediction()
    )
    errors = compute_regression_errors(
        scored.filter(in_split(TEST)), "pred_severity", "avg_severity"
    )
    store.write("boosted_severity_test_errors", errors)
    return scored


def severity_model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the gamma GLM with boosted trees on raw and log severity, using the test set.

    ``total_ratio`` is total predicted cost divided by total actual cost. It shows the trade-off of
    the log target: lower absolute error, but predictions biased too low to use for pricing.
    """
    claimants = _split_claimants(spark, data_dir, settings)
    fit_boosted = partial(
        catalog.fit_boosted_severity, claimants, settings.boosting, settings.seed
    )
    fit_fns = [
        lambda: catalog.fit_gamma_severity(claimants.filter(~in_split(TEST))),
        partial(fit_boosted, log_target=False),
        fit_boosted,
    ]
    gamma_model, raw_target_model, log_target_model = run_in_parallel(spark, fit_fns)
    predictions = {
        "gamma": "gamma",
        "boosted_raw": clip_lower(raw_target_model.prediction(), 0.0),
        "boosted_log": log_target_model.prediction(),
    }
    test_df = gamma_model.predict(claimants.filter(in_split(TEST)), "id_pol", "gamma")
    return (
        unpivot_columns(
            test_df, predictions, "model_name", "predicted", keep=["avg_severity"]
        )
        .groupBy("model_name")
        .agg(
            *build_error_aggs("predicted", "avg_severity"),
            (F.sum("predicted") / F.sum("avg_severity")).alias("total_ratio"),
        )
    )


def boosted_frequency_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train boosted trees on claim frequency with Poisson loss and write test error metrics.

    This is the challenger to the Poisson baseline. It uses the same policies, with 20% held out.
    """
    store = Store(spark, output_dir)
    policies = inputs.policies(spark, data_dir).filter(has_frequency())
    policies = random_split(
        policies, "id_pol", TRAIN_STOP_TEST_RATIOS, seed=settings.seed
    )
    model = catalog.fit_boosted_frequency(policies, settings.boosting, settings.seed)
    model.save(store.child("models/boosted_frequency"))
    scored = _materialise_predictions(
        policies, "id_pol", "claim_frequency", pred_frequency=model.prediction()
    )
    errors = compute_regression_errors(
        scored.filter(in_split(TEST)), "pred_frequency", "claim_frequency"
    )
    store.write("boosted_frequency_test_errors", errors)
    return scored


def quantile_reserve_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate best, prudent and stressed reserves per claimant and write their test coverage.

    The reserves are the 50%, 75% and 95% quantiles of severity. Each has a separate boosted model,
    so quantile crossing is possible.
    """
    store = Store(spark, output_dir)
    claimants = _split_claimants(spark, data_dir, settings)
    models = catalog.fit_reserve_models(
        claimants, settings.reserve_boosting, settings.seed
    )
    models.save(store.child(RESERVE_MODELS_PATH))
    scored = _materialise_predictions(
        claimants, "id_pol", "avg_severity", **models.predictions()
    )
    store.write(
        "reserve_test_coverage", reserve_coverage(scored.filter(in_split(TEST)))
    )
    return scored


def fraud_model_on_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the cost-weighted fraud model on investigators' verdicts and score all filings.

    Unlabelled filings (no verdict yet) form the ``open`` split, which the scores are intended for.
    """
    store = Store(spark, output_dir)
    filings = materialise(inputs.read_filings_with_verdicts(spark, data_dir))
    is_open = F.isnull("is_fraud")
    labelled_filings = random_split(
        filings.filter(~is_open),
        "filing_id",
        TRAIN_STOP_TEST_RATIOS,
        "is_fraud",
        settings.seed,
    )
    boosting_settings = settings.fraud_boosting
    fraud_weight = settings.costs.fraud_weight
    model = catalog.fit_boosted_classifier(
        labelled_filings,
        FILING_FEATURES,
        "is_fraud",
        boosting_settings,
        fraud_weight,
        settings.seed,
    )
    model.save(store.child(FRAUD_MODEL))
    all_filings = labelled_filings.unionByName(
        filings.filter(is_open).withColumn(SPLIT_COL, F.lit(OPEN))
    )
    scored = _materialise_predictions(
        all_filings, "filing_id", "is_fraud", fraud_prob=model.prediction()
    )
    RunLog(store).record_run(
        "fraud_on_verdicts",
        settings.parameters("fraud_boosting", "costs"),
        _compute_test_metrics(model, scored, "fraud_prob", "is_fraud"),
    )
    return store.write(FRAUD_SCORES, scored)


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune the boosted claim model's hyperparameters for validation AUC, within a time budget.

    Returns one row per completed trial. The best hyperparameters are saved with their validation
    predictions.
    """
    policies = _split_policies_for_tuning(spark, data_dir, settings)
    features = catalog.ENGINEERED_FEATURES
    search_result = tuning.search_boosted(
        policies, "id_pol", features, "has_claim", settings
    )
    return search_result.save(Store(spark, output_dir).child("boosted_search"))


def tune_logistic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune the logistic claim model's regularisation type and strength for validation AUC.

    All trials share one split and the same passes over the data. The best hyperparameters are
    saved with their validation predictions.
    """
    policies = _split_policies_for_tuning(spark, data_dir, settings)
    preprocessor = catalog.fit_preprocessor(policies.filter(in_split(TRAIN)))
    search_result = tuning.search_logistic(
        policies, "id_pol", preprocessor, "has_claim", settings
    )
    return search_result.save(Store(spark, output_dir).child("logistic_search"))


def _split_claimants(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    claimants = inputs.claimants(spark, data_dir).filter(has_severity())
    materialised_df = materialise(
        claimants.select("id_pol", "avg_severity", *RATING_COLUMNS)
    )
    return random_split(
        materialised_df, "id_pol", TRAIN_STOP_TEST_RATIOS, seed=settings.seed
    )


def _split_policies_for_tuning(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    policies = inputs.policies(spark, data_dir)
    return random_split(
        policies, "id_pol", TRAIN_TEST_RATIOS, "has_claim", settings.seed
    )


def _materialise_predictions(
    df: DataFrame, key: str, target: str, **predictions: Column
) -> DataFrame:
    return materialise(
        df.select(key, target, collapse_to_train_test(), *alias_columns(predictions))
    )


def _compute_test_metrics(
    model: BoostedModel, scored: DataFrame, score_col: str, label_col: str
) -> dict:
    report = build_classification_report(
        scored.filter(in_split(TEST)), score=score_col, label=label_col
    )
    return {"trees_kept": model.n_trees, **report.first().asDict()}
