"""Executor-side histogram aggregation and split selection for each boosting pass."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lossrun.models.boosting.binning import Binning, BinSplit, find_best_split
from lossrun.models.boosting.trees import compute_leaf_indices
from lossrun.models.fitting.blocks import (
    Block,
    PartialSums,
    dictionary_encode,
    dictionary_decode,
    numbers,
)
from lossrun.models.fitting.losses import Loss

# Terms are rounded to multiples of this step so that their sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-24
# Each block builds its own histogram, so it should have many more rows than histogram cells.
BLOCK_ROWS = 150_000
# Below this row count, task startup and histogram transfer take longer than the aggregation.
MIN_TASK_ROWS = 2 * BLOCK_ROWS
# Minimum rows per cell for features to be bundled into one joint histogram.
_ROWS_PER_CELL = 4

# (validation weight and loss, next split's feature and bin or None if there is no gain, gradient
# and Hessian sums of the resulting leaves). A named class would be serialized with every result.
SplitChoice = tuple[np.ndarray, tuple[int, int] | None, np.ndarray]


class BinTree(NamedTuple):
    """A completed tree whose splits still refer to bin indices."""

    splits: tuple[BinSplit, ...]
    leaf_values: np.ndarray


class PassRequest(NamedTuple):
    """The state of one training run that is needed to execute a pass.

    ``recent`` holds the trees added since margins were last cached, and ``draft`` the splits of the
    tree in progress. For each split, only rows on the side given by ``sides`` are aggregated; the
    other side is derived by subtracting from the parent histogram.
    """

    run: int
    loss: Loss
    leaf_penalty: float
    start: float
    recent: Sequence[BinTree]
    draft: tuple[BinSplit, ...]
    sides: tuple[bool, ...]

    def progress(self) -> tuple:
        """Return the state that changes between passes, as tuples to avoid pickling class code."""
        recent = [([*map(tuple, splits)], values) for splits, values in self.recent]
        return self.run, recent, [*map(tuple, self.draft)], self.sides


def to_block(binning: Binning, table: pa.Table) -> Block:
    """Convert a table to a block of arrays, with training rows before validation rows."""
    table = table.sort_by("_held_aside")
    return {
        "bins": binning.encode(table),
        "bin_starts": binning.starts,
        "target": dictionary_encode(numbers(table, "_target")),
        "weight": dictionary_encode(numbers(table, "_weight")),
        "n_fitted": len(table) - int(numbers(table, "_held_aside").sum()),
        "margins": {},
    }


def with_margins(requests: Sequence[PassRequest], block: Block) -> Block:
    """Return a copy of the block with each run's current margins cached."""
    margins = {
        request.run: _compute_margins(request, block, slice(None), block["bins"])
        for request in requests
    }
    return {**block, "margins": margins}


def measure(requests: Sequence[PassRequest], block: Block) -> list[np.ndarray]:
    """Return two arrays per request: the validation weight and loss, then the histogram."""
    sums = []
    for request in requests:
        rows = slice(block["n_fitted"])
        bins = block["bins"][:, rows]
        if request.draft:
            rows = np.flatnonzero(request.draft[-1].outcome(bins) == request.sides[-1])
            bins = block["bins"].take(rows, axis=1, mode="clip")
        sums.append(np.zeros(2) if request.draft else _held_aside(request, block))
        target = dictionary_decode(block["target"], rows)
        weight = dictionary_decode(block["weight"], rows)
        # Pack the gradient and Hessian into a complex number so one scatter-add sums both.
        grad_hess = np.empty(len(target), complex)
        gradient, hessian = request.loss.slopes(
            _compute_margins(request, block, rows, bins), target
        )
        grad_hess.real, grad_hess.imag = _quantize_in_place(
            weight * gradient
        ), _quantize_in_place(weight * hessian)
        sums.append(
            _build_histogram(request.draft[:-1], bins, block["bin_starts"], grad_hess)
        )
    return sums


def measure_progress(
    first: Mapping[int, PassRequest], progress: Sequence[tuple], block: Block
) -> list[np.ndarray]:
    """Rebuild each run's request from its initial request and progress, then call ``measure``."""
    requests = [
        first[run_id]._replace(
            recent=[
                BinTree(_to_bin_splits(splits), values) for splits, values in recent
            ],
            draft=_to_bin_splits(current_splits),
            sides=sides,
        )
        for run_id, recent, current_splits, sides in progress
    ]
    return measure(requests, block)


def choose(
    drafts: Sequence[tuple[int, Sequence[bool], float]],
    runs_by_pass: Mapping[int, Sequence[int]],
    starts: np.ndarray,
    totals: Mapping[int, PartialSums],
) -> list[SplitChoice]:
    """Choose the next split for each ``(run, sides, leaf penalty)`` in ``drafts``.

    Leaf histograms are rebuilt by histogram subtraction from the passes since the tree's root.
    """
    choices, latest_pass = [], max(totals)

    def get_run_sums(run_id: int, pass_no: int) -> PartialSums:
        offset = 2 * runs_by_pass[pass_no].index(run_id)
        return totals[pass_no][offset : offset + 2]

    for run_id, sides, l2_penalty in drafts:
        root_pass = latest_pass - len(sides)
        validation_sums, histogram = get_run_sums(run_id, root_pass)
        for pass_no, side in enumerate(sides, start=root_pass + 1):
            _, child_histogram = get_run_sums(run_id, pass_no)
            children = [histogram - child_histogram, child_histogram]
            histogram = np.concatenate(children if side else children[::-1])
        split, leaf_sums = find_best_split(
            np.array([histogram.real, histogram.imag]), starts, l2_penalty
        )
        choices.append(
            (validation_sums, None if split is None else tuple(split), leaf_sums)
        )
    return choices


def leaf_weights(trees: Sequence[BinTree], block: Block) -> list[np.ndarray]:
    """Return the total training weight in each leaf of each tree."""
    rows = slice(block["n_fitted"])
    bins = block["bins"][:, rows]
    weight = dictionary_decode(block["weight"], rows)
    return [
        np.bincount(_assign_leaves(splits, bins), weight, len(values))
        for splits, values in trees
    ]


def _to_bin_splits(splits: Sequence[tuple[int, int]]) -> tuple[BinSplit, ...]:
    return tuple(map(BinSplit._make, splits))


def _assign_leaves(splits: Sequence[BinSplit], bins: np.ndarray) -> np.ndarray:
    return compute_leaf_indices(
        [split.outcome(bins) for split in splits], bins.shape[1]
    )


def _compute_margins(
    request: PassRequest, block: Block, rows: slice | np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Compute margins for the selected ``rows``. ``bins`` must cover exactly those rows."""
    cached = block["margins"].get(request.run)
    margin = (
        np.full(bins.shape[1], request.start, float)
        if cached is None
        else cached[rows].copy()
    )
    for tree in request.recent:
        margin += tree.leaf_values.take(_assign_leaves(tree.splits, bins), mode="clip")
    return margin


def _held_aside(request: PassRequest, block: Block) -> np.ndarray:
    rows = slice(block["n_fitted"], None)
    target = dictionary_decode(block["target"], rows)
    weight = dictionary_decode(block["weight"], rows)
    losses = request.loss.values(
        _compute_margins(request, block, rows, block["bins"][:, rows]), target
    )
    return _quantize_in_place(np.array([weight, weight * losses])).sum(axis=1)


def _build_histogram(
    splits: Sequence[BinSplit],
    bins: np.ndarray,
    bin_offsets: np.ndarray,
    grad_hess: np.ndarray,
) -> np.ndarray:
    """Sum gradients and Hessians by leaf and bin.

    Features with few bins are bundled into a joint histogram, which is then marginalized.
    """
    n_leaves = 2 ** len(splits)
    bin_counts = np.diff(bin_offsets).tolist()
    max_cells = min(len(grad_hess) // _ROWS_PER_CELL, 2**16)
    leaf_index = _assign_leaves(splits, bins).astype(np.uint16)
    histogram = np.empty((n_leaves, bin_offsets[-1]), complex)
    for bundle in _bundle_features(bin_counts, max_cells // n_leaves):
        cell_index = leaf_index.copy()
        for feature in bundle:
            cell_index *= bin_counts[feature]
            cell_index += bins[feature]
        joint = np.zeros(
            n_leaves * math.prod(bin_counts[feature] for feature in bundle), complex
        )
        np.add.at(joint, cell_index.astype(np.intp), grad_hess)
        *others, last = bundle
        for feature in others:
            joint = joint.reshape(n_leaves, bin_counts[feature], -1)
            histogram[:, bin_offsets[feature] : bin_offsets[feature + 1]] = joint.sum(
                axis=2
            )
            joint = joint.sum(axis=1)
        histogram[:, bin_offsets[last] : bin_offsets[last + 1]] = joint.reshape(
            n_leaves, -1
        )
    return histogram


def _bundle_features(
    bin_counts: Sequence[int], max_combinations: int
) -> list[list[int]]:
    bundles: list[list[int]] = []
    combinations = math.inf
    for feature in sorted(range(len(bin_counts)), key=bin_counts.__getitem__):
        combinations *= bin_counts[feature]
        if combinations > max_combinations:
            bundles.append([])
            combinations = bin_counts[feature]
        bundles[-1].append(feature)
    return bundles


def _quantize_in_place(values: np.ndarray) -> np.ndarray:
    """Round values in place to the nearest multiple of ``_QUANTIZATION_STEP``."""
    values *= 1 / _QUANTIZATION_STEP
    np.rint(values, out=values)
    values *= _QUANTIZATION_STEP
    return values
