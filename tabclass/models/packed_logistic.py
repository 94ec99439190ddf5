"""Multinomial logistic regression on packed rows, trained as a network with no hidden layers.

Initialization, standardization and solver steps match MLlib, so the fitted weights match too.
"""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col

from tabclass.models.backpropagation import train_network
from tabclass.models.examples import VECTOR, Examples
from tabclass.models.solvers import owl_qn

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_packed(
    examples: Examples, l1: float, l2: float, max_iter: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Fit the model and return its class-by-feature weights, intercepts and iterations started.

    Return None if a value is not finite or all rows have the same class, as no optimum exists.
    """
    summary = Summarizer.metrics("mean", "std").summary(col(VECTOR))
    means, stds = (vector.toArray() for vector in examples.rows.agg(summary).first()[0])
    if not np.isfinite([means, stds]).all():
        return None
    scales = np.divide(1, stds, out=np.zeros_like(means), where=stds > 0)[:, None]
    n_rows = examples.n_rows
    width = len(means)
    n_classes = examples.n_classes

    def unstandardize(scaled_params: np.ndarray) -> np.ndarray:
        weights, biases = np.split(scaled_params.reshape(-1, n_classes), [width])
        return np.vstack([scales * weights, biases - means @ (scales * weights)])

    def solve(objective: Callable) -> tuple[np.ndarray, np.ndarray, int] | None:
        is_weight = np.arange((width + 1) * n_classes) < width * n_classes

        def evaluate_objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, grad = objective(unstandardize(scaled_params).ravel())
            weight_grad, bias_grad = np.split(grad.reshape(-1, n_classes), [width])
            grad = np.vstack(
                [scales * (weight_grad - means[:, None] * bias_grad), bias_grad]
            ).ravel()
            l2_grad = l2 * is_weight * scaled_params
            return loss + l2_grad @ scaled_params / 2, grad + l2_grad

        initial_params = np.zeros(len(is_weight))
        # With all parameters at zero, each bias gradient is 1 / n_classes minus the class prior.
        class_counts = np.rint(
            n_rows * (1 / n_classes - objective(initial_params)[1][~is_weight])
        )
        if np.count_nonzero(class_counts) < 2:
            return None
        log_counts = np.log1p(np.trim_zeros(class_counts, "b"))
        initial_params[width * n_classes :][: len(log_counts)] = (
            log_counts - log_counts.mean()
        )
        solution, losses = owl_qn(
            evaluate_objective, initial_params, max_iter, tolerance, l1 * is_weight
        )
        weights, (biases,) = np.split(unstandardize(solution), [width])
        return weights.T, biases - biases.mean(), len(losses)

    return train_network(examples, [width, n_classes], 1, solve)
