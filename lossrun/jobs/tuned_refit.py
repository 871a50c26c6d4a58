"""Compare the claim model with tuned and default hyperparameters on held-out policies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.jobs.context import JobContext
from lossrun.models import catalog, tuning
from lossrun.models.class_balance import ClassBalance
from lossrun.operators.ranking import build_classification_report
from lossrun.operators.reshape import unpivot_columns, alias_columns
from lossrun.operators.splits import (
    CALIBRATION,
    EARLY_STOP,
    FOUR_WAY_RATIOS,
    SPLIT_COL,
    TEST,
    TRAIN,
    in_split,
    random_split,
)
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.settings import DEFAULTS, Settings

# Maps trial column names to the corresponding boosting settings.
_TUNED_PARAMS = {
    "depth": "depth",
    "learning_rate": "rate",
    "iterations": "trees",
    "leaf_penalty": "leaf_penalty",
}


def tuned_refit_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune the claim model's hyperparameters, refit and report the gain over the defaults.

    The search fits on the train split and validates on the early-stop split. Both refits also
    train on the calibration split and use no class weights. Only the final AUCs use the test set.
    The trials and both models are saved, and each refit is recorded in the run log.
    """
    context = JobContext.open(spark, output_dir, settings)
    features = catalog.ENGINEERED_FEATURES
    policies_df = inputs.policies(spark, data_dir)
    policies_df = materialise(
        random_split(policies_df, "id_pol", FOUR_WAY_RATIOS, "has_claim", settings.seed)
    )
    for name in FOUR_WAY_RATIOS:
        ClassBalance.of(policies_df.filter(in_split(name)), "has_claim").require_both(
            name
        )

    search_df = policies_df.filter(in_split(TRAIN, EARLY_STOP)).replace(
        EARLY_STOP, TEST, SPLIT_COL
    )
    search_store = context.store.child("refit_search")
    tuning.search_boosted(search_df, "id_pol", features, "has_claim", settings).save(
        search_store
    )
    best_trial = search_store.read("best_settings").first()
    tuned_config = replace(
        settings.boosting,
        **{name: best_trial[column] for column, name in _TUNED_PARAMS.items()},
    )
    configs = {"default": settings.boosting, "tuned": tuned_config}

    refit_df = policies_df.replace(CALIBRATION, TRAIN, SPLIT_COL)
    refitted_models = catalog.fit_boosted_classifiers(
        refit_df, features, "has_claim", list(configs.values()), 1.0, settings.seed
    )
    models = dict(zip(configs, refitted_models))
    for name, model in models.items():
        model.save(context.store.child(f"models/{name}"))
    predictions = {f"p_{name}": model.prediction() for name, model in models.items()}
    scored_df = materialise(
        policies_df.select(
            "id_pol", "has_claim", SPLIT_COL, *alias_columns(predictions)
        )
    )

    score_col_by_model = dict(zip(configs, predictions))
    test_df = unpivot_columns(
        scored_df.filter(in_split(TEST)), score_col_by_model, keep=["has_claim"]
    )
    aucs = {}
    for row in build_classification_report(
        test_df, ["column_name"], "value", "has_claim"
    ).collect():
        metrics = row.asDict()
        name = metrics.pop("column_name")
        aucs[name] = row.roc_auc
        context.run_log.record_run(
            f"{name}_refit",
            replace(settings, boosting=configs[name]).parameters("boosting"),
            {"trees_kept": models[name].n_trees, **metrics},
        )
    auc_gain = aucs["tuned"] - aucs["default"]
    summary = {column: best_trial[column] for column in _TUNED_PARAMS}
    summary |= {f"auc_{name}": aucs[name] for name in configs}
    summary |= {"auc_gain": auc_gain, "gini_gain": 2 * auc_gain}
    return scored_df.withColumns(
        {name: F.lit(value) for name, value in summary.items()}
    )
