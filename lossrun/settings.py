"""Business parameters and model hyperparameters, with overrides from a YAML or JSON file."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from lossrun.files import SharedPath

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriageCosts:
    """Misclassification costs for fraud triage, in euros."""

    missed_fraud: float = 5000
    false_alert: float = 150

    @property
    def fraud_weight(self) -> float:
        """Cost ratio of a missed fraud (false negative) to a false alert (false positive)."""
        return self.missed_fraud / self.false_alert


@dataclass(frozen=True)
class LaneThresholds:
    """Minimum claim probabilities for routing a policy to review or investigation."""

    review_from: float = 0.10
    investigate_from: float = 0.40

    def __post_init__(self) -> None:
        if not 0 <= self.review_from <= self.investigate_from <= 1:
            raise ValueError(f"lane limits must be ordered and lie in [0, 1]: {self}")


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    ``patience`` is the number of trees without improvement before early stopping, and ``bins`` is
    the number of histogram bins per feature used to find splits.
    """

    trees: int = 866
    rate: float = 0.088
    depth: int = 7
    leaf_penalty: float = 4.04
    patience: int = 50
    bins: int = 254

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.rate, self.depth, self.leaf_penalty, self.patience)
            <= 0
        ):
            raise ValueError(f"boosting settings must be positive: {self}")
        if self.depth > 8:
            raise ValueError(
                f"boosted trees are at most 8 levels deep, not {self.depth}"
            )
        if not 2 <= self.bins <= 255:
            raise ValueError(f"a feature has between 2 and 255 bins, not {self.bins}")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 300
    depth: int = 8


@dataclass(frozen=True)
class AnomalySettings:
    """Hyperparameters of the two anomaly detectors, and the fraction of claimants to flag."""

    trees: int = 200
    rows_per_tree: int = 256
    neighbours: int = 20
    flagged_share: float = 0.05


@dataclass(frozen=True)
class TuningSettings:
    """Hyperparameter search limits. The time budget applies only to the boosted model's search."""

    boosted_trials: int = 50
    logistic_trials: int = 30
    budget_seconds: float = 300


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run."""

    seed: int = 42
    costs: TriageCosts = TriageCosts()
    lanes: LaneThresholds = LaneThresholds()
    boosting: BoostingSettings = BoostingSettings()
    fraud_boosting: BoostingSettings = BoostingSettings(
        trees=500, rate=0.05, depth=6, leaf_penalty=3.0
    )
    reserve_boosting: BoostingSettings = BoostingSettings(
        trees=400, rate=0.05, depth=5, leaf_penalty=3.0
    )
    forest: ForestSettings = ForestSettings()
    anomaly: AnomalySettings = AnomalySettings()
    tuning: TuningSettings = TuningSettings()

    def parameters(self, *sections: str) -> dict[str, float]:
        """Return the seed and the given sections, flattened to ``section.name``, for the run log."""
        params = {
            f"{section}.{name}": value
            for section in sections
            for name, value in asdict(getattr(self, section)).items()
        }
        return {"seed": self.seed, **params}


DEFAULTS = Settings()


def load_settings(spark: SparkSession, path: str | Path | None = None) -> Settings:
    """Return the defaults with overrides from a file on any Spark-supported file system.

    If the file does not exist, log a warning and return the defaults.
    """
    if path is None:
        return DEFAULTS
    file = SharedPath(
        spark, f"file:{Path(path).resolve()}" if Path(path).exists() else str(path)
    )
    if not file.exists():
        logger.warning("there is no settings file %s; using the defaults", path)
        return DEFAULTS
    text = file.read_text()
    overrides = json.loads(text) if Path(path).suffix == ".json" else _parse_yaml(text)
    return _apply_overrides(DEFAULTS, overrides or {})


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; a .json file works without it"
        ) from error
    return yaml.safe_load(text)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(section)})
    if unknown_keys:
        raise ValueError(
            f"unknown settings in {type(section).__name__}: {unknown_keys}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        changes[name] = (
            _apply_overrides(current, value or {}) if is_dataclass(current) else value
        )
    return replace(section, **changes)
