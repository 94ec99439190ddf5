"""NumPy and pure Python reference implementations for verifying the library's results."""

from collections import Counter

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def accuracy(rows) -> float:
    return sum(row.label == row.predicted_label for row in rows) / len(rows)


def majority_class_share(rows) -> float:
    return max(Counter(row.label for row in rows).values()) / len(rows)


def log_loss(rows) -> float:
    return -np.log(
        np.clip([row.label_probability for row in rows], 1e-15, 1 - 1e-15)
    ).mean()


def weighted_f1(rows) -> float:
    support = Counter(row.label for row in rows)
    predicted_counts = Counter(row.predicted_label for row in rows)
    true_positives = Counter(
        row.label for row in rows if row.label == row.predicted_label
    )
    f1 = {
        label: 2 * true_positives[label] / (support[label] + predicted_counts[label])
        for label in support
    }
    return sum(f1[row.label] for row in rows) / len(rows)


def elastic_net_objective(x, y, weights, intercepts, l1: float, l2: float) -> float:
    """Return mean log loss plus L1 and L2 penalties on standardized weights (one row per class)."""
    probabilities = softmax(x @ weights.T + intercepts)[np.arange(len(y)), y]
    standardized = weights * x.std(axis=0, ddof=1)
    penalty = l1 * np.abs(standardized).sum() + l2 * (standardized**2).sum()
    return -np.log(probabilities).mean() + penalty


def elastic_net_minimum(x, y, l1: float, l2: float, n_steps: int = 1000) -> float:
    """Return the objective's minimum, found by accelerated proximal gradient descent."""
    x = x[:, x.std(axis=0) > 0]
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    design = np.c_[z, np.ones(len(y))]
    targets = np.eye(y.max() + 1)[y]
    penalty_mask = np.r_[np.ones(z.shape[1]), 0]
    step_size = 1 / (np.linalg.norm(design, 2) ** 2 / len(y) / 2 + 2 * l2)
    weights = lookahead = np.zeros((targets.shape[1], design.shape[1]))
    for step in range(n_steps):
        gradient = (softmax(design @ lookahead.T) - targets).T @ design / len(y)
        updated = lookahead - step_size * (gradient + 2 * l2 * lookahead * penalty_mask)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    return elastic_net_objective(z, y, weights[:, :-1], weights[:, -1], l1, l2)


def network_output(x: np.ndarray, weight_rows) -> np.ndarray:
    """Run a forward pass using the network's weight table rows and return class probabilities."""
    for layer in sorted({row.layer for row in weight_rows}):
        layer_rows = [row for row in weight_rows if row.layer == layer]
        weights = np.zeros(
            (x.shape[1] + 1, 1 + max(row.output_unit for row in layer_rows))
        )
        for row in layer_rows:
            weights[row.input_unit, row.output_unit] = row.weight
        logits = np.c_[x, np.ones(len(x))] @ weights
        x = (1 + np.tanh(logits / 2)) / 2
    return softmax(logits)
