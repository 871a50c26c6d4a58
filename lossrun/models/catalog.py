"""Insurance model definitions: the features, loss, sample weights and penalty of each model.

Linear models are fitted on all input rows. Boosted models require a ``split_name`` column: they
fit on the train split, use the early-stop split for early stopping and ignore all other rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.columns import (
    CATEGORICAL_RATING_COLUMNS,
    MODEL_NUMERIC_FEATURES,
    NUMERIC_RATING_COLUMNS,
)
from lossrun.models.boosting import BoostedModel, FeatureSet, Recipe, TrainingSet
from lossrun.models.class_balance import ClassBalance
from lossrun.models.fitting.losses import (
    GammaLoss,
    LogLoss,
    PinballLoss,
    PoissonLoss,
    SquaredLoss,
)
from lossrun.models.linear import LinearModel, Penalty, fit_linear_models
from lossrun.models.preparation import Preprocessor
from lossrun.operators.quantiles import compute_quantiles
from lossrun.operators.reserving import RESERVE_LEVELS
from lossrun.operators.splits import EARLY_STOP, TRAIN, in_split
from lossrun.runtime import run_in_parallel, get_size_limit
from lossrun.settings import DEFAULTS, BoostingSettings
from lossrun.sources.store import Store

ENGINEERED_FEATURES = FeatureSet(MODEL_NUMERIC_FEATURES, CATEGORICAL_RATING_COLUMNS)
RATING_FEATURES = FeatureSet(NUMERIC_RATING_COLUMNS, CATEGORICAL_RATING_COLUMNS)

# Ridge penalty for the gamma and Poisson baselines.
BASELINE_PENALTY = Penalty(l2=0.5, per_row=True)


@dataclass(frozen=True)
class ReserveModels:
    """One quantile model per reserve level."""

    by_level: Mapping[str, BoostedModel]

    def predictions(self) -> dict[str, Column]:
        """Return each reserve level's prediction, keyed by its column name."""
        return {level: model.prediction() for level, model in self.by_level.items()}

    def save(self, store: Store) -> None:
        tasks = [
            partial(model.save, store.child(level))
            for level, model in self.by_level.items()
        ]
        run_in_parallel(store.spark, tasks)

    @staticmethod
    def is_saved(store: Store, levels: Iterable[str] = RESERVE_LEVELS) -> bool:
        return all(BoostedModel.is_saved(store.child(level)) for level in levels)

    @classmethod
    def load(
        cls, store: Store, levels: Iterable[str] = RESERVE_LEVELS
    ) -> ReserveModels:
        return cls({level: BoostedModel.load(store.child(level)) for level in levels})


def fit_preprocessor(policies: DataFrame) -> Preprocessor:
    """Fit the preprocessor for the fifteen features shared by the linear models and the forest."""
    return Preprocessor.fit(
        policies, MODEL_NUMERIC_FEATURES, CATEGORICAL_RATING_COLUMNS
    )


def fit_logistic_claims(
    policies: DataFrame, preprocessor: Preprocessor | None = None, c_value: float = 1.0
) -> LinearModel:
    """Fit a class-balanced ridge logistic regression. A larger ``c_value`` weakens the penalty."""
    weight = ClassBalance.of(policies, "has_claim").balanced_weight()
    preprocessor = preprocessor or fit_preprocessor(policies)
    penalty = Penalty(l2=1 / c_value)
    return fit_linear_models(
        policies, "id_pol", preprocessor, "has_claim", LogLoss(), [penalty], weight
    )[0]


def fit_gamma_severity(claimants: DataFrame) -> LinearModel:
    """Fit a gamma regression with a log link for severity (cost per claim)."""
    preprocessor = fit_preprocessor(claimants)
    return fit_linear_models(
        claimants,
        "id_pol",
        preprocessor,
        "avg_severity",
        GammaLoss(),
        [BASELINE_PENALTY],
    )[0]


def fit_poisson_frequency(
    policies: DataFrame, weigh_by_exposure: bool = False
) -> LinearModel:
    """Fit a Poisson regression for claims per year. Exposure weights act as an exposure offset."""
    weight = F.col("exposure") if weigh_by_exposure else None
    preprocessor = fit_preprocessor(policies)
    penalties = [BASELINE_PENALTY]
    return fit_linear_models(
        policies,
        "id_pol",
        preprocessor,
        "claim_frequency",
        PoissonLoss(),
        penalties,
        weight,
    )[0]


def fit_boosted_classifier(
    df: DataFrame,
    features: FeatureSet,
    label: str,
    size: BoostingSettings = DEFAULTS.boosting,
    positive_weight: float | None = None,
    seed: int = DEFAULTS.seed,
) -> BoostedModel:
    """Fit boosted trees with log loss. The default ``positive_weight`` balances the classes."""
    return fit_boosted_classifiers(df, features, label, [size], positive_weight, seed)[
        0
    ]


def fit_boosted_classifiers(
    df: DataFrame,
    features: FeatureSet,
    label: str,
    configs: Sequence[BoostingSettings],
    positive_weight: float | None = None,
    seed: int = DEFAULTS.seed,
) -> list[BoostedModel]:
    """Fit one boosted classifier per config, sharing the bins and the passes over the data."""
    if len({config.bins for config in configs}) != 1:
        raise ValueError("classifiers that train together need the same number of bins")
    balance = ClassBalance.of(df.filter(in_split(TRAIN)), label).require_both()
    if positive_weight is None:
        positive_weight = balance.positive_weight
    weight = F.when(F.col(label) == 1, positive_weight).otherwise(1.0)
    weighted_positives = positive_weight * balance.positives
    base_rate = weighted_positives / (weighted_positives + balance.negatives)
    task_rows = get_size_limit(df.sparkSession, "rowsPerClassifierTask")
    with _build_training_set(
        df, features, F.col(label), configs[0], seed, weight, task_rows
    ) as training_set:
        return training_set.train(
            *(Recipe(LogLoss(), config, base_rate) for config in configs)
        )


def fit_boosted_severity(
    claimants: DataFrame,
    size: BoostingSettings = DEFAULTS.boosting,
    seed: int = DEFAULTS.seed,
    log_target: bool = True,
) -> BoostedModel:
    """Fit boosted trees with squared error for severity (cost per claim).

    A log target stops a few very large claims from dominating, but underestimates the mean.
    """
    target = F.log1p("avg_severity") if log_target else F.col("avg_severity")
    with _build_training_set(
        claimants, ENGINEERED_FEATURES, target, size, seed
    ) as training_set:
        model = training_set.train(Recipe(SquaredLoss(), size))[0]
    return BoostedModel(
        model.features, model.ensemble, "log1p" if log_target else model.link
    )


def fit_boosted_frequency(
    policies: DataFrame,
    size: BoostingSettings = DEFAULTS.boosting,
    seed: int = DEFAULTS.seed,
) -> BoostedModel:
    """Fit boosted trees with Poisson loss for claims per year."""
    with _build_training_set(
        policies, RATING_FEATURES, F.col("claim_frequency"), size, seed
    ) as training_set:
        return training_set.train(Recipe(PoissonLoss(), size))[0]


def fit_reserve_models(
    claimants: DataFrame,
    size: BoostingSettings = DEFAULTS.reserve_boosting,
    seed: int = DEFAULTS.seed,
    levels: Mapping[str, float] = RESERVE_LEVELS,
) -> ReserveModels:
    """Fit one severity quantile model per reserve level, training them concurrently."""
    train_val_df = claimants.filter(in_split(TRAIN, EARLY_STOP))
    with _build_training_set(
        train_val_df, RATING_FEATURES, F.col("avg_severity"), size, seed
    ) as training_set:
        global_quantiles = compute_quantiles(
            train_val_df, "avg_severity", list(levels.values())
        )
        log_stddev = train_val_df.agg(F.stddev_pop(F.log("avg_severity"))).first()[0]
        recipes = [
            Recipe(PinballLoss(level, quantile, log_stddev), size, start=quantile)
            for level, quantile in zip(levels.values(), global_quantiles)
        ]
        return ReserveModels(dict(zip(levels, training_set.train(*recipes))))


def _build_training_set(
    df: DataFrame,
    features: FeatureSet,
    target: Column,
    size: BoostingSettings,
    seed: int,
    weight: Column | None = None,
    task_rows: int = 0,
) -> TrainingSet:
    train_val_df = df.filter(in_split(TRAIN, EARLY_STOP))
    is_validation = in_split(EARLY_STOP)
    return TrainingSet(
        train_val_df,
        "id_pol",
        features,
        target,
        is_validation,
        weight,
        size.bins,
        seed,
        task_rows,
    )
