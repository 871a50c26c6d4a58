"""Symmetric tree ensembles: serialisation, batch scoring and SHAP values.

A symmetric (oblivious) tree applies the same splits to every row, and the split results form the
bits of the leaf index. Scoring therefore takes a few vectorised comparisons per tree. It runs on
Arrow batches because a SQL expression with a thousand splits exceeds the JVM's codegen limits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lossrun.operators.reshape import alias_columns
from lossrun.runtime import collect_bounded, create_local_df
from lossrun.sources.tables import SCHEMAS

# Saved trees are shipped to every task, so their count and size are validated before loading.
MAX_SAVED_TREES = 100_000
MAX_SAVED_BYTES = 256 * 1024 * 1024


class Split(NamedTuple):
    """A split condition: true for a number above ``threshold`` or a string in ``categories``."""

    feature: str | None = None
    threshold: float | None = None
    categories: tuple[str, ...] | None = None


class Tree(NamedTuple):
    """A symmetric tree with leaf training weights. Split ``i`` sets bit ``i`` of the leaf index."""

    splits: tuple[Split, ...]
    leaf_values: np.ndarray
    leaf_weights: np.ndarray


class CategoryValues(NamedTuple):
    """Numeric encoding of a categorical feature. ``values[0]`` is used for unknown categories."""

    categories: tuple[str | None, ...]
    values: np.ndarray


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble whose margin is the sum of its leaf values.

    Features in ``category_values`` are encoded as numbers before the splits are evaluated.
    """

    trees: Sequence[Tree] = ()
    category_values: Mapping[str, CategoryValues] = field(default_factory=dict)

    def margin(self, inputs: Mapping[str, Column]) -> Column:
        """Return the margin. Numeric inputs must be doubles and categorical inputs strings."""
        trees = self.trees
        category_values = self.category_values

        @F.arrow_udf("double")
        def ensemble_margin(batch: pa.Array) -> pa.Array:
            total = np.zeros(len(batch))
            for tree, leaf_idx in zip(
                trees, _iter_leaf_indices(trees, category_values, batch)
            ):
                total += tree.leaf_values.take(leaf_idx)
            return pa.array(total)

        return ensemble_margin(F.struct(*alias_columns(inputs)))

    def explanation(self, inputs: Mapping[str, Column]) -> Column:
        """Return a struct of ``margin``, ``base_value`` and an exact SHAP value ``phi_`` per input.

        A tree's SHAP values depend only on the leaf, so they are precomputed once per leaf and
        looked up for each row.
        """
        trees = self.trees
        category_values = self.category_values
        names = list(inputs)
        if not all(_has_weights(tree) for tree in trees):
            raise ValueError("explaining a tree needs one positive weight per leaf")
        shap_tables = [_compute_leaf_shap_values(tree, names) for tree in trees]
        output_fields = ["margin", "base_value", *(f"phi_{name}" for name in names)]

        @F.arrow_udf(", ".join(f"{field_name} double" for field_name in output_fields))
        def ensemble_explanation(batch: pa.Array) -> pa.Array:
            totals = {field_name: np.zeros(len(batch)) for field_name in output_fields}
            for shap_table, leaf_idx in zip(
                shap_tables, _iter_leaf_indices(trees, category_values, batch)
            ):
                for field_name, values_by_leaf in shap_table.items():
                    totals[field_name] += values_by_leaf.take(leaf_idx)
            return pa.StructArray.from_arrays(list(totals.values()), output_fields)

        return ensemble_explanation(F.struct(*alias_columns(inputs)))

    def to_table(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Return the trees as a DataFrame with the ``model_trees`` schema."""
        rows = [
            (
                tree_id,
                model_name,
                [split._asdict() for split in splits],
                values,
                weights,
            )
            for tree_id, (splits, values, weights) in enumerate(self.trees, start=1)
        ]
        return create_local_df(spark, rows, SCHEMAS["model_trees"])


def load_ensembles(trees_df: DataFrame, *model_names: str) -> list[Ensemble]:
    """Load the named models from a ``model_trees`` table; reject malformed or oversized trees."""
    selected_df = trees_df.filter(F.col("model_name").isin(*model_names))
    if _saved_size_bytes(selected_df) > MAX_SAVED_BYTES:
        raise ValueError(f"expected at most {MAX_SAVED_BYTES:,} bytes of trees")
    rows = sorted(
        collect_bounded(selected_df, MAX_SAVED_TREES, "trees"),
        key=lambda row: row.tree_id,
    )
    return [
        Ensemble([_parse_tree(row) for row in rows if row.model_name == name])
        for name in model_names
    ]


def compute_leaf_indices(split_masks: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    """Return each row's leaf index, given one boolean mask per split of a tree."""
    leaf_idx = np.zeros(n_rows, np.min_scalar_type(2 ** len(split_masks) - 1))
    for mask in reversed(split_masks):
        leaf_idx += leaf_idx
        leaf_idx += mask.view(np.uint8)
    return leaf_idx.astype(np.intp)


def encode_categories(
    values: pa.Array | pa.ChunkedArray, categories: Iterable[str | None]
) -> np.ndarray:
    """Return each value's 1-based index in ``categories``, or 0 for an unknown value."""
    indices = pc.index_in(values, value_set=pa.array(categories, values.type))
    return indices.fill_null(-1).to_numpy().astype(np.intp) + 1


def _saved_size_bytes(trees_df: DataFrame) -> int:
    leaf_bytes = [8 * F.array_size(name) for name in ("leaf_values", "leaf_weights")]
    totals = trees_df.agg(
        *map(F.sum, [*leaf_bytes, F.octet_length(F.to_json("splits"))])
    ).first()
    return sum(total or 0 for total in totals)


def _parse_tree(row: Row) -> Tree:
    splits = tuple(_parse_split(split) for split in row.splits)
    values = np.array(row.leaf_values, dtype=float)
    if len(values) != 2 ** len(splits) or not np.isfinite(values).all():
        raise ValueError(
            f"tree {row.tree_id} must have {2 ** len(splits)} finite leaf values"
        )
    return Tree(
        splits, values, np.array([weight or 0 for weight in row.leaf_weights], np.int64)
    )


def _parse_split(split: Row | None) -> Split:
    if split is None:
        return Split()
    if split.categories is None:
        return Split(split.feature, split.threshold)
    categories = tuple(
        category for category in split.categories if category is not None
    )
    return Split(split.feature, split.threshold, categories)


def _has_weights(tree: Tree) -> bool:
    return len(tree.leaf_weights) == len(tree.leaf_values) and bool(
        (tree.leaf_weights > 0).all()
    )


def _iter_leaf_indices(
    trees: Sequence[Tree],
    category_values: Mapping[str, CategoryValues],
    batch: pa.StructArray,
) -> Iterator[np.ndarray]:
    """Yield the batch's leaf indices for each tree, evaluating each distinct split only once."""
    all_false = np.zeros(len(batch), bool)
    masks = {split: all_false for tree in trees for split in tree.splits}
    for feature, values in zip(batch.type, batch.flatten()):
        splits = [split for split in masks if split.feature == feature.name]
        if encoding := category_values.get(feature.name):
            values = pa.array(
                encoding.values[encode_categories(values, encoding.categories)]
            )
        if pa.types.is_floating(values.type):
            numeric_values = values.to_numpy(zero_copy_only=False)
            masks |= {
                s: numeric_values > s.threshold
                for s in splits
                if s.threshold is not None
            }
        else:
            vocabulary = list(
                {category for split in splits for category in split.categories or ()}
            )
            codes = encode_categories(values, vocabulary)
            for split in splits:
                split_categories = set(split.categories or ())
                lookup = np.array(
                    [False, *(category in split_categories for category in vocabulary)]
                )
                masks[split] = lookup.take(codes)
    for tree in trees:
        yield compute_leaf_indices([masks[split] for split in tree.splits], len(batch))


def _compute_leaf_shap_values(
    tree: Tree, features: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return the margin, base value and SHAP value of each used feature, indexed by leaf.

    A coalition's payoff is the expected prediction given its features: splits on those features
    follow the row's branch, and all other splits average both branches by training weight. Payoffs
    are vectorised over all coalitions and leaves, and computed from the last split to the first.
    """
    used_features = [
        name for name in features if any(split.feature == name for split in tree.splits)
    ]
    coalitions = np.arange(2 ** len(used_features))
    n_leaves = len(tree.leaf_values)
    payoffs = np.tile(tree.leaf_values, (len(coalitions), 1))
    for level, split in reversed(list(enumerate(tree.splits))):
        if split.feature not in used_features:
            continue
        # Axes: outcomes of later splits, outcome of this split, outcomes of earlier splits.
        branch_shape = (-1, 2, 2**level)
        cover = tree.leaf_weights.reshape(branch_shape).sum(axis=0, dtype=float)
        without_feature = coalitions[
            (coalitions >> used_features.index(split.feature)) % 2 == 0
        ]
        branches = payoffs[without_feature].reshape(len(without_feature), *branch_shape)
        averaged = (branches * (cover / cover.sum(axis=0))).sum(axis=2, keepdims=True)
        payoffs[without_feature] = np.broadcast_to(averaged, branches.shape).reshape(
            -1, n_leaves
        )

    shap_table = {"margin": tree.leaf_values, "base_value": payoffs[0]}
    for bit, name in enumerate(used_features):
        subsets = coalitions[(coalitions >> bit) % 2 == 0]
        sizes = np.bitwise_count(subsets)
        weights = np.array(
            [1 / math.comb(len(used_features) - 1, size) for size in sizes]
        ) / len(used_features)
        shap_table[f"phi_{name}"] = weights @ (
            payoffs[subsets + 2**bit] - payoffs[subsets]
        )
    return shap_table
