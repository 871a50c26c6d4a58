"""A trained gradient-boosted model and its feature preprocessing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column

from lossrun.functions.features import categoricals_as_strings
from lossrun.models.boosting.trees import CategoryValues, Ensemble, load_ensembles
from lossrun.models.fitting.losses import apply_inverse_link
from lossrun.models.preparation import build_imputation_exprs
from lossrun.runtime import create_local_df
from lossrun.sources.store import Store

_MODEL_NAME = "boosted"
_FEATURES_SCHEMA = "link string, numeric array<string>, categorical array<string>, fills map<string, double>"
_CATEGORIES_SCHEMA = "feature string, categories array<string>, values array<double>"


@dataclass(frozen=True)
class FeatureSet:
    """Model input features. Missing numeric values are imputed only if ``fills`` has a value."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    fills: Mapping[str, float | None] = field(default_factory=dict)

    def inputs(self) -> dict[str, Column]:
        """Return an expression per feature: double if numeric, string if categorical."""
        fills = {name: self.fills.get(name) for name in self.numeric}
        return build_imputation_exprs(fills) | categoricals_as_strings(self.categorical)


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble with its input features and link function."""

    features: FeatureSet
    ensemble: Ensemble
    link: str

    @property
    def n_trees(self) -> int:
        """The number of trees, excluding the ensemble's initial constant."""
        return len(self.ensemble.trees) - 1

    def prediction(self) -> Column:
        """Return the prediction on the target scale, computed from raw rating values."""
        return apply_inverse_link(
            self.link, self.ensemble.margin(self.features.inputs())
        )

    def explanation(self) -> Column:
        """Return a struct of ``margin``, ``base_value`` and per-feature contributions."""
        return self.ensemble.explanation(self.features.inputs())

    def save(self, store: Store) -> None:
        features = self.features
        row = (
            self.link,
            features.numeric,
            features.categorical,
            list(features.fills.items()),
        )
        category_rows = [
            (name, *values) for name, values in self.ensemble.category_values.items()
        ]
        categories_df = create_local_df(store.spark, category_rows, _CATEGORIES_SCHEMA)
        store.write_all(
            {
                "categories": lambda: categories_df.coalesce(1),
                "trees": lambda: self.ensemble.to_table(
                    store.spark, _MODEL_NAME
                ).coalesce(1),
            }
        )
        store.write("features", create_local_df(store.spark, [row], _FEATURES_SCHEMA))

    @staticmethod
    def is_saved(store: Store) -> bool:
        """Check for the features table, which is written last and so marks a complete save."""
        return store.has("features")

    @classmethod
    def load(cls, store: Store) -> BoostedModel:
        link, numeric, categorical, fills = store.read("features").first()
        (ensemble,) = load_ensembles(store.read("trees"), _MODEL_NAME)
        category_values = {
            name: CategoryValues(tuple(categories), np.array(values))
            for name, categories, values in store.read("categories").collect()
        }
        features = FeatureSet(tuple(numeric), tuple(categorical), fills)
        return cls(features, Ensemble(ensemble.trees, category_values), link)
