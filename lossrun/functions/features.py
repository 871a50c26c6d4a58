"""Model features, each defined once as an expression over the rating columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.functions.numbers import clip_lower, finite, to_indicator

# Lower bound on exposure, in policy years, to keep annualised rates finite.
MIN_EXPOSURE = 1e-6

# Underwriting thresholds for the risk features and fraud flags.
YOUNG_DRIVER_AGE_THRESHOLD = 25
SENIOR_DRIVER_AGE_THRESHOLD = 70
HIGH_RISK_AGE_THRESHOLD = 75
NEW_VEHICLE_AGE_THRESHOLD = 2
NEUTRAL_BONUS_MALUS = 100
URBAN_DENSITY_THRESHOLD = 500


def is_young_driver() -> Column:
    return finite("driv_age") < YOUNG_DRIVER_AGE_THRESHOLD


def is_new_vehicle() -> Column:
    return finite("veh_age") < NEW_VEHICLE_AGE_THRESHOLD


def is_penalised() -> Column:
    return finite("bonus_malus") > NEUTRAL_BONUS_MALUS


def is_urban() -> Column:
    return finite("density") > URBAN_DENSITY_THRESHOLD


_DERIVED_FEATURES: dict[str, Callable[[], Column]] = {
    "exposure": lambda: clip_lower(finite("exposure"), MIN_EXPOSURE),
    "log_density": lambda: F.log1p(finite("density")),
    "driv_age_sq": lambda: finite("driv_age") * F.col("driv_age"),
    "bm_excess": lambda: clip_lower(finite("bonus_malus") - NEUTRAL_BONUS_MALUS, 0.0),
    "young_driver": lambda: to_indicator(is_young_driver()).cast("double"),
    "senior_driver": lambda: to_indicator(
        finite("driv_age") > SENIOR_DRIVER_AGE_THRESHOLD
    ).cast("double"),
    "new_vehicle": lambda: to_indicator(is_new_vehicle()).cast("double"),
    "high_risk_driver": lambda: to_indicator(
        is_young_driver() | (finite("driv_age") > HIGH_RISK_AGE_THRESHOLD)
    ),
    "urban_area": lambda: to_indicator(is_urban()),
    "penalised_driver": lambda: to_indicator(is_penalised()),
    "risk_interaction": lambda: to_indicator(is_urban() & is_penalised()),
}


def feature(name: str) -> Column:
    """Return the named derived feature, or else that column with non-finite values set to null."""
    return _DERIVED_FEATURES[name]() if name in _DERIVED_FEATURES else finite(name)


def features(names: Iterable[str]) -> dict[str, Column]:
    """Return feature expressions keyed by name, for use with ``withColumns``."""
    return {name: feature(name) for name in names}


def categoricals_as_strings(names: Iterable[str]) -> dict[str, Column]:
    """Cast categorical columns to string; ``veh_power`` is categorical despite its numeric type."""
    return {name: F.col(name).cast("string") for name in names}
