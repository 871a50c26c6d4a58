"""Brute-force reference implementations that follow each algorithm's definition directly."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from lossrun.columns import CATEGORICAL_RATING_COLUMNS, NUMERIC_RATING_COLUMNS


def logistic(log_odds):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-np.asarray(log_odds, dtype=float)))


def auc(labels, scores) -> float:
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def reference_calibration_error(labels, probabilities) -> float:
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    bins = np.minimum(np.floor(10 * probabilities), 9).astype(int)
    return np.abs(np.bincount(bins, labels - probabilities)).sum() / len(labels)


def pinball_loss(actual, predicted, quantile: float) -> float:
    residual = np.asarray(actual - predicted)
    return np.where(residual > 0, quantile * residual, (quantile - 1) * residual).mean()


def isotonic(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique scores and their isotonic fit, using pool adjacent violators (PAVA)."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    blocks = []
    for total, count in zip(np.bincount(inverse, labels), np.bincount(inverse)):
        width = 1
        while blocks and blocks[-1][0] * count >= total * blocks[-1][1]:
            prev_total, prev_count, prev_width = blocks.pop()
            total, count, width = (
                total + prev_total,
                count + prev_count,
                width + prev_width,
            )
        blocks.append((total, count, width))
    return unique_scores, np.concatenate(
        [np.full(width, total / count) for total, count, width in blocks]
    )


def venn_abers(scores, labels, score: float) -> list[float]:
    """Return the isotonic fits at ``score`` when it is added with label 0 and with label 1."""
    fits = (
        isotonic(np.append(scores, score), np.append(labels, label)) for label in (0, 1)
    )
    return [fitted[unique_scores == score][0] for unique_scores, fitted in fits]


def fit_bounded_logistic(
    features, labels, offset, bounded_indices: Sequence[int]
) -> np.ndarray:
    """Fit a logistic regression with non-negativity constraints by trying every active set."""

    def loss(coefficients):
        margin = features @ coefficients + offset
        return (np.logaddexp(0, margin) - labels * margin).sum()

    feasible = []
    for n_active in range(len(bounded_indices) + 1):
        for active_set in itertools.combinations(bounded_indices, n_active):
            free_indices = [i for i in range(features.shape[1]) if i not in active_set]
            coefficients, free_features = (
                np.zeros(features.shape[1]),
                features[:, free_indices],
            )
            for _ in range(60):
                fitted = logistic(features @ coefficients + offset)
                step = np.zeros_like(coefficients)
                hessian = free_features.T * (fitted * (1 - fitted)) @ free_features
                step[free_indices] = np.linalg.solve(
                    hessian, free_features.T @ (labels - fitted)
                )
                while loss(coefficients + step) > loss(coefficients) + 1e-9:
                    step /= 2
                coefficients += step
            if all(coefficients[i] >= 0 for i in bounded_indices):
                feasible.append(coefficients)
    return min(feasible, key=loss)


def neighbours(ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each point's ``k`` nearest neighbours by exhaustive search."""
    knn_indices = []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).round(9)
        distances[i] = np.inf
        knn_indices.append(np.lexsort((ids, distances))[:k])
    return np.array(knn_indices)


def reference_local_outlier_factors(
    points: np.ndarray, knn_indices: np.ndarray
) -> pd.DataFrame:
    distances = np.sqrt(((points[:, None] - points[knn_indices]) ** 2).sum(axis=2))
    k_distance = distances[:, -1]
    density = 1 / (np.maximum(distances, k_distance[knn_indices]).mean(axis=1) + 1e-10)
    lof = density[knn_indices].mean(axis=1) / density
    return pd.DataFrame(
        {"k_distance": k_distance, "local_density": density, "lof": lof}
    )


def evaluate_split(split: Mapping, row: Mapping) -> bool:
    value = row.get(split["feature"])
    if value is None:
        return False
    if split["feature"] in NUMERIC_RATING_COLUMNS:
        threshold = split["threshold"]
        return math.isfinite(value) and threshold is not None and value > threshold
    return split["feature"] in CATEGORICAL_RATING_COLUMNS and str(value) in (
        split["categories"] or []
    )


def margin(trees: Sequence[Mapping], model_name: str, row: Mapping) -> float:
    total = 0.0
    for tree in trees:
        if tree["model_name"] == model_name:
            outcomes = [evaluate_split(split, row) for split in tree["splits"]]
            total += tree["leaf_values"][
                sum(bit << depth for depth, bit in enumerate(outcomes))
            ]
    return total


def reference_assessment(trees: Sequence[Mapping], row: Mapping) -> dict:
    claim_margin = margin(trees, "claim", row)
    raw_prob = float(logistic(claim_margin))
    cal_prob = float(
        logistic(1.05 * math.log(raw_prob) - 0.95 * math.log(1 - raw_prob) - 2.7)
    )
    severity = math.exp(margin(trees, "severity", row)) - 1
    lane = (
        "auto-settle"
        if cal_prob < 0.1
        else "review" if cal_prob < 0.4 else "investigate"
    )
    return {
        "claim_margin": claim_margin,
        "raw_prob": raw_prob,
        "cal_prob": cal_prob,
        "severity": severity,
        "expected_loss": cal_prob * severity,
        "lane": lane,
    }


def coalition_value(
    tree: Mapping, row: Mapping, coalition: set[str], depth: int = 0, path: int = 0
) -> float:
    """Return the expected leaf value given only the rating columns in ``coalition``."""
    if depth == len(tree["splits"]):
        return tree["leaf_values"][path]
    split = tree["splits"][depth]
    branches = (path, path + 2**depth)
    if (
        split["feature"] in coalition
        or split["feature"] not in NUMERIC_RATING_COLUMNS + CATEGORICAL_RATING_COLUMNS
    ):
        return coalition_value(
            tree, row, coalition, depth + 1, branches[evaluate_split(split, row)]
        )
    weights = [
        sum(tree["leaf_weights"][branch :: 2 ** (depth + 1)]) for branch in branches
    ]
    values = [
        coalition_value(tree, row, coalition, depth + 1, branch) for branch in branches
    ]
    return (values[0] * weights[0] + values[1] * weights[1]) / sum(weights)


def reference_shapley_values(tree: Mapping, row: Mapping) -> dict[str, float]:
    """Return each feature's mean marginal contribution over all feature permutations."""
    features = {split["feature"] for split in tree["splits"]}
    shapley_values = dict.fromkeys(features, 0.0)
    for order in itertools.permutations(features):
        coalition_values = [
            coalition_value(tree, row, set(order[:size]))
            for size in range(len(order) + 1)
        ]
        for feature, contribution in zip(order, np.diff(coalition_values)):
            shapley_values[feature] += contribution / math.factorial(len(features))
    return shapley_values
