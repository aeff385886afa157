"""Gradient-boosted trees over small integer features, fitted on a bounded table and run as SQL."""

from typing import NamedTuple

import numpy as np

from auditloom.llm.arrays import sigmoid

# Histogram bins per feature. Larger values are clipped to the last bin.
_LEVELS = 128


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats holding their contribution to the log odds."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
    l2: float = 1.0,
    min_gain: float = 1.0,
) -> list[Split | float]:
    """Fit trees by Newton boosting on log loss. Row ``i`` aggregates ``totals[i]`` examples."""
    binned = np.minimum(features, _LEVELS - 1)
    bin_ids = binned + _LEVELS * np.arange(binned.shape[1])
    margins = np.zeros(len(binned))

    def grow_tree(rows: np.ndarray, grad_hess: np.ndarray, depth: int) -> Split | float:
        node_sums = grad_hess[:, rows].sum(axis=1)
        if depth:
            weights = np.repeat(grad_hess[:, rows], binned.shape[1], axis=1)
            histograms = [
                np.bincount(bin_ids[rows].ravel(), w, _LEVELS * binned.shape[1])
                for w in weights
            ]
            left_sums = (
                np.reshape(histograms, (2, -1, _LEVELS)).cumsum(axis=2).reshape(2, -1)
            )
            gains = sum(
                g**2 / (h + l2) for g, h in (left_sums, node_sums[:, None] - left_sums)
            )
            if gains.max() - node_sums[0] ** 2 / (node_sums[1] + l2) > min_gain:
                feature, threshold = divmod(int(gains.argmax()), _LEVELS)
                is_left = binned[rows, feature] <= threshold
                children = (
                    grow_tree(rows[mask], grad_hess, depth - 1)
                    for mask in (is_left, ~is_left)
                )
                return Split(feature, threshold, *children)
        leaf = float(learning_rate * node_sums[0] / (node_sums[1] + l2))
        margins[rows] += leaf
        return leaf

    all_rows = np.arange(len(binned))
    return [
        grow_tree(
            all_rows,
            _compute_gradients_and_hessians(margins, positives, totals),
            max_depth,
        )
        for _ in range(n_trees)
    ]


def margin_sql(trees: list[Split | float], features: str) -> str:
    """Build a SQL expression for the ensemble's log odds over the array column ``features``."""

    def node_to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node:.6e}"
        condition = f"{features}[{node.feature}] <= {node.at_most}"
        return f"if({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

    return f"aggregate(array({', '.join(map(node_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_sigmoid(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map margins to calibrated log odds.

    Weak regularization toward the identity mapping keeps both finite on separable data.
    """
    inputs = np.array([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefs = prior
    for _ in range(50):
        residuals, row_hessians = _compute_gradients_and_hessians(
            coefs @ inputs, positives, totals
        )
        hessian = inputs * row_hessians @ inputs.T + np.eye(2)
        step = np.linalg.solve(hessian, inputs @ residuals + prior - coefs)
        coefs = coefs + step / max(1.0, 10 * np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _compute_gradients_and_hessians(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probs = sigmoid(margins)
    return np.array([positives - totals * probs, totals * probs * (1 - probs)])
