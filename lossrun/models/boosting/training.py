"""Data-parallel gradient boosting of symmetric trees.

Spark ML's boosted trees lack Poisson and pinball losses, L2 leaf regularization and early stopping
with patience. Here, each pass aggregates gradient histograms over all rows and features and adds
one level to a tree. Models trained on the same rows share passes. Histograms are merged and
searched on the executors; the driver receives only each split and its per-leaf sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.models.boosting import passes
from lossrun.models.boosting.binning import BinSplit, fit_binning
from lossrun.models.boosting.categories import N_ENCODING_FOLDS
from lossrun.models.boosting.model import BoostedModel, FeatureSet
from lossrun.models.boosting.passes import BinTree, SplitChoice, PassRequest
from lossrun.models.boosting.trees import Ensemble, Tree
from lossrun.models.fitting.blocks import RowBlocks, TaskBlocks
from lossrun.models.fitting.latency import PickledOnce
from lossrun.models.fitting.losses import Loss
from lossrun.operators.reshape import alias_columns
from lossrun.runtime import materialise, scratch_scope
from lossrun.settings import BoostingSettings

# Cached margins are refreshed after this many trees; in between, each pass reapplies newer trees.
TREES_PER_REFRESH = 8


@dataclass(frozen=True)
class Recipe:
    """Training configuration for one model. ``start`` is the initial prediction (default: mean)."""

    loss: Loss
    size: BoostingSettings
    start: float | None = None


class TrainingSet:
    """A binned, cached dataset that can be reused to train multiple models.

    Rows where ``held_aside`` is true form the validation set for early stopping and are not fitted.
    ``key`` and ``seed`` assign rows to target-encoding folds. With at most ``task_rows`` rows, a
    pass takes less time than launching a Spark job, so each ``train`` call runs all its passes in a
    single task and produces the same model. Use as a context manager to release the cache on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: FeatureSet,
        target: Column,
        held_aside: Column,
        weight: Column | None = None,
        bins: int = BoostingSettings.bins,
        seed: int = 42,
        task_rows: int = 0,
    ) -> None:
        internal_cols = {
            "_target": target.cast("double"),
            "_weight": F.lit(1.0) if weight is None else weight.cast("double"),
            "_held_aside": held_aside,
            "_lot": F.when(held_aside, N_ENCODING_FOLDS).otherwise(
                F.pmod(F.hash(F.lit(seed), key), N_ENCODING_FOLDS)
            ),
        }
        weighted_mean = F.try_divide(
            F.sum(F.col("_weight") * F.col("_target")), F.sum("_weight")
        )
        self._features = features
        with scratch_scope(df.sparkSession):
            examples = materialise(
                df.select(*alias_columns(features.inputs() | internal_cols))
            )
            n_rows, self._mean = examples.agg(F.count("*"), weighted_mean).first()
            if not n_rows:
                raise ValueError("there are no rows to train on")
            train_df = examples.filter(~F.col("_held_aside"))
            self._binning = fit_binning(
                train_df, features.numeric, features.categorical, bins
            )
            to_block = partial(passes.to_block, self._binning)
            self._blocks = RowBlocks.pack(
                examples,
                n_rows,
                to_block,
                task_rows,
                passes.BLOCK_ROWS,
                passes.MIN_TASK_ROWS,
            )

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.release()

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent ``train`` calls the cluster has cores for."""
        return self._blocks.fits_at_once

    def train(self, *recipes: Recipe) -> list[BoostedModel]:
        """Train one model per recipe."""
        runs = [
            _TrainingRun(run_id, recipe, self._mean)
            for run_id, recipe in enumerate(recipes)
        ]
        trees_per_run = self._blocks.fit(
            partial(_grow_trees, runs, self._binning.starts)
        )
        return [
            self._model(trees, recipe.loss)
            for trees, recipe in zip(trees_per_run, recipes)
        ]

    def _model(self, bin_trees: Sequence[BinTree], loss: Loss) -> BoostedModel:
        weights = self._blocks.total(partial(passes.leaf_weights, bin_trees))
        trees = [
            Tree(
                tuple(map(self._binning.on_values, tree.splits)),
                tree.leaf_values,
                np.maximum(np.rint(weight), 1).astype(np.int64),
            )
            for tree, weight in zip(bin_trees, weights)
        ]
        category_values = {
            name: encoding.final()
            for name, encoding in self._binning.category_means.items()
        }
        return BoostedModel(self._features, Ensemble(trees, category_values), loss.link)


class _TrainingRun:
    """Training state for one model: its completed trees and the tree in progress."""

    def __init__(self, run_id: int, recipe: Recipe, target_mean: float) -> None:
        self._number, self._recipe = run_id, recipe
        self._start = recipe.loss.margin_of(
            target_mean if recipe.start is None else recipe.start
        )
        self._finished: list[BinTree] = []
        self._draft: tuple[BinSplit, ...] = ()
        self._sides: tuple[bool, ...] = ()
        self._best_length, self._least_loss = 1, math.inf
        self.recent: list[BinTree] = []
        self.done = False

    def request(self) -> PassRequest:
        loss = self._recipe.loss
        l2_penalty = self._recipe.size.leaf_penalty
        recent = tuple(self.recent)
        return PassRequest(
            self._number,
            loss,
            l2_penalty,
            self._start,
            recent,
            self._draft,
            self._sides,
        )

    def kept(self) -> list[BinTree]:
        """Return the initial constant and the trees up to the lowest validation loss."""
        return [
            BinTree((), np.array([self._start])),
            *self._finished[: self._best_length],
        ]

    def advance(self, choice: SplitChoice) -> None:
        """Apply a pass result: stop training, or add a split and finalize the tree if complete."""
        settings = self._recipe.size
        validation_sums, split, (gradient, hessian) = choice
        if not self._draft and self._should_stop(*validation_sums):
            self.done = True
            return
        if split is not None:
            right_is_smaller = bool(
                2 * hessian[len(hessian) // 2 :].sum() < hessian.sum()
            )
            self._draft, self._sides = (*self._draft, BinSplit(*split)), (
                *self._sides,
                right_is_smaller,
            )
        if split is None or len(self._draft) == settings.depth:
            max_step = self._recipe.loss.max_step
            step = np.clip(
                -gradient / (hessian + settings.leaf_penalty), -max_step, max_step
            )
            self._finished.append(BinTree(self._draft, settings.rate * step))
            self.recent.append(self._finished[-1])
            self._draft, self._sides = (), ()

    def _should_stop(self, weight: float, loss: float) -> bool:
        settings = self._recipe.size
        n_trees = len(self._finished)
        if n_trees and (not weight or loss < self._least_loss):
            self._best_length, self._least_loss = n_trees, loss
        return (
            n_trees >= settings.trees
            or n_trees - self._best_length >= settings.patience
        )


def _grow_trees(
    runs: Sequence[_TrainingRun],
    bin_starts: np.ndarray,
    original: RowBlocks | TaskBlocks,
) -> list[list[BinTree]]:
    """Execute passes until all runs finish, and return each run's trees up to its best iteration."""
    blocks, pass_no = original, 0
    initial_requests = {
        request.run: request for request in (run.request() for run in runs)
    }
    measure_fn = PickledOnce(partial(passes.measure_progress, initial_requests))
    choose_fn = PickledOnce(passes.choose)
    sums_by_pass: dict[int, Any] = {}
    runs_by_pass: dict[int, list[int]] = {}
    try:
        while active_runs := [run for run in runs if not run.done]:
            previous_blocks, pass_no = blocks, pass_no + 1
            if any(len(run.recent) >= TREES_PER_REFRESH for run in active_runs):
                blocks = blocks.map(
                    partial(passes.with_margins, [run.request() for run in active_runs])
                )
                for run in active_runs:
                    run.recent.clear()
            requests = [run.request() for run in active_runs]
            oldest_root_pass = pass_no - max(len(request.draft) for request in requests)
            for stale_pass in [n for n in sums_by_pass if n < oldest_root_pass]:
                blocks.forget(sums_by_pass.pop(stale_pass))
                del runs_by_pass[stale_pass]
            progress = [request.progress() for request in requests]
            sums_by_pass[pass_no] = blocks.tally(pass_no, partial(measure_fn, progress))
            runs_by_pass[pass_no] = [request.run for request in requests]
            tree_states = [
                (request.run, request.sides, request.leaf_penalty)
                for request in requests
            ]
            select_splits = partial(choose_fn, tree_states, runs_by_pass, bin_starts)
            for run, choice in zip(
                active_runs, blocks.conclude(list(sums_by_pass.values()), select_splits)
            ):
                run.advance(choice)
            if previous_blocks not in (original, blocks):
                previous_blocks.release()
    finally:
        for pass_sums in sums_by_pass.values():
            blocks.forget(pass_sums)
        if blocks is not original:
            blocks.release()
    return [run.kept() for run in runs]
