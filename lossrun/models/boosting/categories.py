"""Smoothed out-of-fold target encoding for categorical features.

Rows are randomly assigned to folds (the ``_lot`` column). To prevent target leakage, a training row
is encoded with its category's mean over the other folds only. Validation rows and rows scored later
use the mean over all folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.models.boosting.trees import CategoryValues, encode_categories
from lossrun.operators.reshape import unpivot_columns

N_ENCODING_FOLDS = 16
# Smoothing pseudo-count that shrinks each category mean towards the global mean.
PRIOR_ROWS = 20
# Maximum number of (category, fold) pairs. Capped because the statistics ship with the model.
MAX_CELLS = 4_000_000


class TargetEncoding(NamedTuple):
    """Out-of-fold means, indexed as ``means[fold, code]``. Code 0 is for unseen categories."""

    categories: tuple[str | None, ...]
    means: np.ndarray
    counts: np.ndarray

    def final(self) -> CategoryValues:
        return CategoryValues(self.categories, self.means[N_ENCODING_FOLDS])

    def borders(self, n_bins: int) -> list[float]:
        """Return midpoints between final means, using equal-frequency bins if there are too many."""
        means, inverse = np.unique(
            self.means[N_ENCODING_FOLDS, 1:], return_inverse=True
        )
        borders = (means[:-1] + means[1:]) / 2
        if len(means) > n_bins:
            quantile_bins = (
                np.cumsum(np.bincount(inverse, self.counts[1:]))
                * n_bins
                // self.counts.sum()
            )
            borders = borders[np.diff(quantile_bins[:-1], prepend=0) > 0]
        return borders.tolist()


def fit_target_encodings(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, TargetEncoding]:
    """Fit a target encoding for each column, treating null as a category.

    ``df`` must have ``_lot`` (fold) and ``_target`` columns. Targets are averaged on a log-like
    (asinh) scale so that a single outlier cannot dominate a mean.
    """
    if not columns:
        return {}
    fold_stats = (
        unpivot_columns(df, {name: name for name in columns}, keep=["_lot", "_target"])
        .groupBy("column_name", "value", "_lot")
        .agg(
            F.count("*").alias("count"),
            F.round(F.sum(F.asinh("_target")), 6).alias("sum"),
        )
    )
    table = fold_stats.limit(MAX_CELLS + 1).toArrow()
    if len(table) > MAX_CELLS:
        raise ValueError(
            f"the columns {list(columns)} have too many categories for one model"
        )
    encodings = {}
    for name in columns:
        column_stats = table.filter(pc.equal(table["column_name"], name))
        categories = tuple(column_stats["value"].unique().sort().to_pylist())
        totals = np.zeros((2, N_ENCODING_FOLDS + 1, len(categories) + 1))
        codes = encode_categories(column_stats["value"], categories)
        totals[:, column_stats["_lot"].to_numpy(), codes] = (
            column_stats["count"],
            column_stats["sum"],
        )
        counts, sums = totals.sum(axis=1, keepdims=True) - totals
        global_mean = sums[N_ENCODING_FOLDS].sum() / max(
            counts[N_ENCODING_FOLDS].sum(), 1
        )
        means = (sums + PRIOR_ROWS * global_mean) / (counts + PRIOR_ROWS)
        encodings[name] = TargetEncoding(categories, means, counts[N_ENCODING_FOLDS])
    return encodings
