"""Training, scoring, persistence and explanation of gradient-boosted symmetric trees."""

from lossrun.models.boosting.model import BoostedModel, FeatureSet
from lossrun.models.boosting.training import Recipe, TrainingSet

__all__ = ["BoostedModel", "FeatureSet", "Recipe", "TrainingSet"]
