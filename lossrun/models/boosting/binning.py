"""Feature binning and histogram-based split finding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.functions.bins import integer_divide
from lossrun.models.boosting.categories import TargetEncoding, fit_target_encodings
from lossrun.models.boosting.trees import Split, encode_categories
from lossrun.models.fitting.blocks import numbers
from lossrun.operators.ordering import slice_by_range
from lossrun.operators.reshape import unpivot_columns
from lossrun.runtime import run_in_parallel


class BinSplit(NamedTuple):
    """A split that is true when the feature's bin index is greater than ``bin_no``."""

    feature: int
    bin_no: int

    def outcome(self, bins: np.ndarray) -> np.ndarray:
        return bins[self.feature] > self.bin_no


@dataclass(frozen=True)
class Binning:
    """Bin borders for all features. Categorical features are binned on their target encoding."""

    borders: dict[str, list[float]]
    category_means: dict[str, TargetEncoding]

    @property
    def starts(self) -> np.ndarray:
        """Each feature's offset in the concatenated histogram, followed by the total bin count."""
        return np.cumsum([0, *(len(borders) + 1 for borders in self.borders.values())])

    def encode(self, table: pa.Table) -> np.ndarray:
        """Return bin indices with shape (features, rows). Missing numeric values go to bin 0."""
        binned = [
            np.searchsorted(borders, np.fmax(self._values(table, name), -math.inf))
            for name, borders in self.borders.items()
        ]
        return np.array(binned, dtype=np.uint8)

    def on_values(self, split: BinSplit) -> Split:
        """Convert a split on a bin index to a threshold split on the feature's values."""
        name = list(self.borders)[split.feature]
        return Split(name, threshold=self.borders[name][split.bin_no])

    def _values(self, table: pa.Table, name: str) -> np.ndarray:
        if name not in self.category_means:
            return numbers(table, name)
        categories, means, _ = self.category_means[name]
        return means[
            table["_lot"].to_numpy(), encode_categories(table[name], categories)
        ]


def fit_binning(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_bins: int,
) -> Binning:
    """Fit up to ``n_bins`` bins per double or string column, plus one for missing numerics."""
    fit_fns = [
        lambda: _compute_borders(df, numeric_cols, n_bins),
        lambda: fit_target_encodings(df, categorical_cols),
    ]
    borders, encodings = run_in_parallel(df.sparkSession, fit_fns)
    borders |= {name: encoding.borders(n_bins) for name, encoding in encodings.items()}
    return Binning(borders, encodings)


def find_best_split(
    histogram: np.ndarray, bin_offsets: np.ndarray, l2_penalty: float
) -> tuple[BinSplit | None, np.ndarray]:
    """Find the split with the highest gain when applied to all leaves, or None if there is no gain.

    ``histogram`` holds gradient and Hessian sums by leaf and bin. Also returns the gradient and
    Hessian sums of the resulting leaves.
    """
    left_sums = np.concatenate(
        [hist.cumsum(axis=2) for hist in np.split(histogram, bin_offsets[1:-1], 2)], 2
    )
    leaf_sums = left_sums[:, :, -1]
    right_sums = leaf_sums[:, :, None] - left_sums
    scores = _split_score(left_sums, l2_penalty) + _split_score(right_sums, l2_penalty)
    best_index = int(scores.argmax())
    if scores[best_index] <= _split_score(leaf_sums, l2_penalty) * (1 + 1e-6):
        return None, leaf_sums
    feature = int(np.searchsorted(bin_offsets, best_index, side="right")) - 1
    child_sums = [left_sums[:, :, best_index], right_sums[:, :, best_index]]
    return BinSplit(feature, best_index - int(bin_offsets[feature])), np.hstack(
        child_sums
    )


def _split_score(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    gradient, hessian = sums
    return (gradient * gradient / (hessian + l2_penalty)).sum(axis=0)


def _compute_borders(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute bin borders from distinct values, or from exact quantiles if there are too many.

    The first border is always ``-inf``, which gives missing values their own bin.
    """
    borders = {name: [-math.inf] for name in columns}
    if columns:
        values = unpivot_columns(df, {name: name for name in columns}).filter(
            F.isnotnull("value")
        )
        counts = values.groupBy("column_name", "value").count()
        cumulative_counts = slice_by_range(counts, ["column_name"], ["value"]).cumulate(
            running={"n_up_to": (F.sum, "count")},
            totals={"n_total": (F.sum, "count"), "n_distinct": (F.sum, F.lit(1))},
        )
        start_bin, end_bin = (
            integer_divide(n_bins * count, "n_total")
            for count in (F.col("n_up_to") - F.col("count"), F.col("n_up_to"))
        )
        is_border = ((start_bin < end_bin) | (F.col("n_distinct") <= n_bins)) & (
            end_bin < n_bins
        )
        for name, value in sorted(
            cumulative_counts.filter(is_border)["column_name", "value"].collect()
        ):
            borders[name].append(value)
    return borders
