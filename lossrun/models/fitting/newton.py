"""Newton's method for penalised linear models, fitting several in shared passes over the data.

Tasks sum the loss, gradient and Hessian of each unconverged problem, so a step needs only a small
linear solve. It converges to rounding error in about eight passes, compared with about a hundred
for quasi-Newton methods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from lossrun.models.fitting.blocks import Block, RowBlocks
from lossrun.models.fitting.losses import Loss

MAX_PASSES = 200
# A fit has converged when the next step's RMS change to the margins is below this value.
TOLERANCE = 1e-6

_ROUNDING_TOLERANCE = 1e-12


class DesignMatrix(NamedTuple):
    """Model inputs for one block. Margins are ``features @ coefficients + offset``."""

    features: np.ndarray
    target: np.ndarray
    weight: np.ndarray | float = 1.0
    offset: np.ndarray | float = 0.0


@dataclass(frozen=True)
class OptimisationProblem:
    """Minimise the summed loss plus ``l1 @ abs(c) + l2 @ c**2 / 2`` over the coefficients c."""

    design: Callable[[Block], DesignMatrix]
    loss: Loss
    start: np.ndarray
    l1: np.ndarray | float = 0.0
    l2: np.ndarray | float = 0.0
    non_negative: np.ndarray | bool = False


def minimise(
    blocks: RowBlocks, problems: Sequence[OptimisationProblem]
) -> list[np.ndarray]:
    """Return the optimal coefficients for each problem."""
    states = [_NewtonState(problem) for problem in problems]
    for _ in range(MAX_PASSES):
        active = [state for state in states if not state.done]
        if not active:
            return [state.trial for state in states]
        trials = [(state.problem, state.trial) for state in active]
        sums = blocks.total(partial(_compute_loss_and_derivatives, trials))
        for i, state in enumerate(active):
            state.advance(*sums[4 * i : 4 * i + 4])
    raise ArithmeticError(f"a linear model did not converge in {MAX_PASSES} passes")


def _compute_loss_and_derivatives(
    trials: Sequence[tuple[OptimisationProblem, np.ndarray]], block: Block
) -> list:
    """Return a flat list of each trial's total loss, total curvature, gradient and Hessian."""
    sums = []
    for problem, coefficients in trials:
        features, target, weight, offset = problem.design(block)
        margin = features @ coefficients + offset
        grad, curvature = (
            weight * deriv for deriv in problem.loss.slopes(margin, target)
        )
        loss = np.sum(weight * problem.loss.values(margin, target))
        sums += [
            loss,
            curvature.sum(),
            grad @ features,
            (features.T * curvature) @ features,
        ]
    return sums


class _NewtonState:
    """Solver state for one problem: the best coefficients so far and the next ones to evaluate."""

    def __init__(self, problem: OptimisationProblem) -> None:
        self.problem = problem
        self.best = self.trial = np.asarray(problem.start, dtype=float)
        self.lowest = np.inf
        self.done = False

    def advance(
        self, loss: float, curvature: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        coef = self.trial
        l1, l2 = (
            np.broadcast_to(penalty, coef.shape)
            for penalty in (self.problem.l1, self.problem.l2)
        )
        objective = loss + l1 @ np.abs(coef) + l2 @ coef**2 / 2
        if not objective <= self.lowest + _ROUNDING_TOLERANCE * abs(self.lowest):
            self.trial = (coef + self.best) / 2
            return
        gradient = gradient + l2 * coef
        hessian = hessian + np.diag(l2)
        negative_penalty = np.where(self.problem.non_negative, np.inf, l1)
        self.trial = _solve_quadratic_subproblem(
            coef, gradient, hessian, l1, negative_penalty
        )
        step = self.trial - coef
        has_stalled = objective >= self.lowest
        self.done = has_stalled or step @ hessian @ step <= TOLERANCE**2 * curvature
        self.best, self.lowest = coef, objective
        if has_stalled:
            self.trial = coef


def _solve_quadratic_subproblem(
    coef: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    positive_penalty: np.ndarray,
    negative_penalty: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation around ``coef`` plus an asymmetric L1 penalty.

    The penalty is the lasso term, or infinite below zero for a non-negative coefficient. An
    active-set method handles both: a coefficient is fixed when it reaches zero and freed when its
    gradient outweighs the penalty, violating the KKT conditions.
    """
    solution, sign = coef.copy(), np.sign(coef)
    is_nonsmooth = (positive_penalty > 0) | (negative_penalty > 0)
    for _ in range(20 * len(coef)):
        free = (sign != 0) | ~is_nonsmooth
        penalty_grad = np.select(
            [sign > 0, sign < 0], [positive_penalty, -negative_penalty]
        )
        smooth_grad = gradient + hessian @ (solution - coef)
        step = np.zeros_like(solution)
        step[free] = -_solve_symmetric(
            hessian[np.ix_(free, free)], (smooth_grad + penalty_grad)[free]
        )

        zero_crossings = np.flatnonzero(is_nonsmooth & (sign * (solution + step) < 0))
        if zero_crossings.size:
            step_sizes = -solution[zero_crossings] / step[zero_crossings]
            blocking_idx = zero_crossings[step_sizes.argmin()]
            solution += step_sizes.min() * step
            solution[blocking_idx] = sign[blocking_idx] = 0.0
            continue
        solution += step
        smooth_grad = gradient + hessian @ (solution - coef)
        violation = np.where(
            free,
            0.0,
            np.maximum(-smooth_grad - positive_penalty, smooth_grad - negative_penalty),
        )
        worst_idx = violation.argmax()
        if violation[worst_idx] <= _ROUNDING_TOLERANCE * np.abs(gradient).max():
            break
        sign[worst_idx] = -np.sign(smooth_grad[worst_idx])
    return solution


def _solve_symmetric(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a symmetric, possibly singular system by least squares with diagonal scaling."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1.0
    return np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale)[0] / scale
