"""Loss functions for linear and boosted models, expressed in terms of the model's margin."""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.functions.numbers import clip_lower, logistic

# Cap exponents so that an overly large trial step cannot overflow.
_MAX_EXPONENT = 200.0
# Kernel bandwidth for the pinball loss, in standard deviations of the log target.
_KERNEL_WIDTH = 0.2
_MIN_SPREAD = 1e-12


def apply_inverse_link(link: str, margin: Column) -> Column:
    """Convert a margin to a prediction on the scale of the target."""
    inverse_links = {
        "identity": lambda value: value,
        "logit": logistic,
        "log": F.exp,
        "log1p": lambda value: clip_lower(F.expm1(value), 0.0),
    }
    return inverse_links[link](margin)


class Loss:
    """Base per-row loss. ``max_step`` caps a leaf's Newton step when the Hessian can be tiny."""

    link = "identity"
    max_step = math.inf

    def margin_of(self, value: float) -> float:
        """Apply the link function to convert a prediction to a margin."""
        if self.link == "logit":
            return math.log(value / (1 - value))
        return (
            math.log(max(value, math.exp(-_MAX_EXPONENT)))
            if self.link == "log"
            else value
        )

    def values(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def slopes(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row gradient and Hessian with respect to the margin."""
        raise NotImplementedError


class SquaredLoss(Loss):
    """Squared error for a real-valued target. The margin is the predicted mean."""

    def values(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (margin - target) ** 2 / 2

    def slopes(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return margin - target, np.ones_like(margin)


class LogLoss(Loss):
    """Log loss for a binary target, or for a positive rate weighted by its row count."""

    link = "logit"
    max_step = 4.0

    def values(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (
            np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))) - target * margin
        )

    def slopes(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        odds_against = _safe_exp(-margin)
        probability = 1 / (1 + odds_against)
        return probability - target, probability * probability * odds_against


class PoissonLoss(Loss):
    """Poisson loss for counts and rates, whose variance grows with the mean."""

    link = "log"
    max_step = 1.0

    def values(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        return _safe_exp(margin) - target * margin

    def slopes(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        expected = _safe_exp(margin)
        return expected - target, expected


class GammaLoss(Loss):
    """Gamma loss for positive amounts whose standard deviation is proportional to the mean."""

    link = "log"
    max_step = 1.0

    def values(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        return target * _safe_exp(-margin) + margin

    def slopes(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ratio = target * _safe_exp(-margin)
        return 1 - ratio, ratio


@dataclass(frozen=True)
class PinballLoss(Loss):
    """Pinball loss at ``level`` for a positive target. The predicted quantile is ``exp(margin)``.

    The loss is piecewise linear, so Newton steps use its expected Hessian: the target's density at
    the prediction. The density is estimated with a heavy-tailed (Cauchy) kernel, which gives small
    steps in segments with similar costs and large steps where all costs are far from the
    prediction. This affects only the step size; steps still converge where coverage equals
    ``level``.

    Loss values are normalised by ``typical``, the global quantile. Derivatives come from the same
    loss on the log scale, which has the same quantiles but weights low-cost and high-cost segments
    equally. They are scaled so that the per-row Hessian averages 1 for a log-normal target whose
    log has standard deviation ``log_spread``.
    """

    level: float
    typical: float
    log_spread: float

    link = "log"
    max_step = 1.0

    def values(self, margin: np.ndarray, target: np.ndarray) -> np.ndarray:
        residual = (target - _safe_exp(margin)) / self.typical
        return np.maximum(self.level * residual, (self.level - 1) * residual)

    def slopes(
        self, margin: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        normal = NormalDist()
        sigma = max(self.log_spread, _MIN_SPREAD)
        scale = 1 / normal.pdf(normal.inv_cdf(self.level))
        z_score = (np.log(target) - margin) / sigma
        density = _KERNEL_WIDTH / (math.pi * (_KERNEL_WIDTH**2 + z_score**2))
        return (
            scale * sigma * ((target <= _safe_exp(margin)) - self.level),
            scale * density,
        )


def _safe_exp(exponent: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(exponent, _MAX_EXPONENT))
