"""Gradient-boosted trees over small integer features, fitted on a bounded sample and applied as one SQL expression."""

from dataclasses import dataclass

import numpy as np

# Feature values range from 0 to NUM_BINS - 1, so every possible split can be evaluated from a histogram.
NUM_BINS = 64
L2_PENALTY = 1.0
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows whose `feature` is at most `level` go to `low`, others to `high`. Leaves are floats."""

    feature: int
    level: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss, using a damped Newton step for each leaf value."""
    ensemble, raw_scores = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(raw_scores)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        raw_scores += _predict(ensemble[-1], features)
    return ensemble


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + L2_PENALTY))
    if not depth:
        return leaf_value
    n_features = features.shape[1]
    bin_indices = (features + NUM_BINS * np.arange(n_features)).ravel()
    left_residual, left_hessian = (
        np.bincount(bin_indices, np.repeat(values, n_features), n_features * NUM_BINS)
        .reshape(n_features, NUM_BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    gains = (
        left_residual**2 / (left_hessian + L2_PENALTY)
        + (residual_sum - left_residual) ** 2
        / (hessian_sum - left_hessian + L2_PENALTY)
        - residual_sum**2 / (hessian_sum + L2_PENALTY)
    )
    if gains.max() < MIN_GAIN:
        return leaf_value
    feature, threshold = divmod(int(gains.argmax()), NUM_BINS)
    left_mask = features[:, feature] <= threshold
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (left_mask, ~left_mask)
    )
    return Split(feature, threshold, *children)


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.level
    return np.where(
        left_mask, _predict(tree.low, features), _predict(tree.high, features)
    )


def margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sum(_predict(tree, features) for tree in trees)


def margin_sql(trees: list[Tree], features_sql: str) -> str:
    """Return the SQL equivalent of `margins`, given a SQL expression for the feature array."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features_sql}[{tree.feature}] <= {tree.level}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (margin, leaf) -> margin + leaf)"


def calibrate(
    raw_scores: np.ndarray, labels: np.ndarray, n_iterations: int = 100
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins. Return the slope and intercept that map them to log odds."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design_matrix = np.column_stack([raw_scores, np.ones(len(raw_scores))])
    coefficients = np.zeros(2)
    for _ in range(n_iterations):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
