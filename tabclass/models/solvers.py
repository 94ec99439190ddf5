"""Solvers for custom objectives that follow MLlib's update rules and convergence criteria.

An objective maps weights to a loss and its gradient. A solver returns the final weights and
the loss at the start of each iteration.
"""

import math
import sys
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CORRECTIONS = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_TRIALS = 10
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9
_MAX_BACKTRACKING_TRIALS = 20
_STEP_GROWTH_FACTOR = 2.1
_MAX_STEP = 1e10


class _Point(NamedTuple):
    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    penalized: float
    steepest: np.ndarray


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def gradient_descent(
    objective: Callable,
    weights: np.ndarray,
    max_iter: int,
    tolerance: float,
    step_size: float,
) -> tuple[np.ndarray, list[float]]:
    """Run fixed-step gradient descent, stopping if an update after the first is below tolerance."""
    losses = []
    for iteration in range(max_iter):
        loss, gradient = objective(weights)
        losses.append(loss)
        weights = weights - step_size * gradient
        update_norm = step_size * np.linalg.norm(gradient)
        if iteration and update_norm < tolerance * max(np.linalg.norm(weights), 1):
            break
    return weights, losses


def l_bfgs(
    objective: Callable, weights: np.ndarray, max_iter: int, tolerance: float
) -> tuple[np.ndarray, list[float]]:
    """Run L-BFGS, stopping on convergence or if the line search fails after a history reset."""
    loss, gradient = objective(weights)
    losses = [loss]
    corrections = deque(maxlen=_MAX_CORRECTIONS)
    while _should_continue(losses, gradient, max_iter, tolerance, _CONVERGENCE_WINDOW):
        direction = _compute_search_direction(gradient, corrections)
        start = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        step = 1.0 if len(losses) > 1 else 1 / np.linalg.norm(direction)
        result = _line_search(objective, weights, direction, start, step)
        if result is None:
            if not corrections:
                break
            corrections.clear()
            continue
        corrections.append((result.step * direction, result.gradient - gradient))
        weights = weights + result.step * direction
        loss = result.loss
        gradient = result.gradient
        losses.append(loss)
    return weights, losses[:max_iter]


def owl_qn(
    objective: Callable,
    weights: np.ndarray,
    max_iter: int,
    tolerance: float,
    l1: np.ndarray,
) -> tuple[np.ndarray, list[float]]:
    """Run OWL-QN: `l_bfgs` with per-weight L1 penalties `l1`. No weight crosses zero in a step."""

    def evaluate(x: np.ndarray) -> _Point:
        loss, gradient = objective(x)
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + l1 * np.sign(x)
        )
        return _Point(x, loss, gradient, loss + l1 @ np.abs(x), pseudo_gradient)

    point = evaluate(weights)
    losses = [point.penalized]
    corrections = deque(maxlen=_MAX_CORRECTIONS)
    while _should_continue(
        losses, point.steepest, max_iter, tolerance, _CONVERGENCE_WINDOW - 1
    ):
        direction = _compute_search_direction(point.steepest, corrections)
        direction = np.where(direction * point.steepest < 0, direction, 0)
        next_point = _backtrack(evaluate, point, direction, is_first=len(losses) == 1)
        if next_point is None:
            if not corrections:
                break
            corrections.clear()
            continue
        corrections.append(
            (next_point.weights - point.weights, next_point.gradient - point.gradient)
        )
        point = next_point
        losses.append(point.penalized)
    return point.weights, losses[:max_iter]


def _should_continue(
    losses: list[float],
    gradient: np.ndarray,
    max_iter: int,
    tolerance: float,
    window_size: int,
) -> bool:
    """Return whether iterations remain and neither the loss nor the gradient has converged."""
    *recent_losses, loss = losses[-window_size - 1 :]
    if (
        len(losses) > _CONVERGENCE_WINDOW
        and max(recent_losses) - loss <= tolerance * losses[0]
    ):
        return False
    return len(losses) <= max_iter and np.linalg.norm(gradient) > max(
        tolerance * loss, 1e-8
    )


def _backtrack(
    evaluate: Callable, start: _Point, direction: np.ndarray, is_first: bool
) -> _Point | None:
    """Shrink or grow the step until it meets the strong Wolfe conditions, up to the trial limit."""
    orthant = np.sign(np.where(start.weights == 0, -start.steepest, start.weights))
    step, shrink_factor = (
        (0.5 / np.linalg.norm(start.gradient), 0.1) if is_first else (1.0, 0.5)
    )
    initial_slope = start.steepest @ direction
    for trial in range(_MAX_BACKTRACKING_TRIALS):
        if not (initial_slope < 0 and 1 / _MAX_STEP <= step <= _MAX_STEP):
            return None
        trial_weights = start.weights + step * direction
        point = evaluate(np.where(np.sign(trial_weights) == orthant, trial_weights, 0))
        slope = point.steepest @ direction
        # Match MLlib, which checks the first trial using the unpenalized starting loss.
        loss = point.penalized if trial else start.loss
        if (
            loss > start.penalized + _WOLFE_C1 * step * initial_slope
            or slope > -_WOLFE_C2 * initial_slope
        ):
            step *= shrink_factor
        elif slope < _WOLFE_C2 * initial_slope:
            step *= _STEP_GROWTH_FACTOR
        else:
            break
    return point


def _compute_search_direction(
    gradient: np.ndarray, corrections: Sequence[tuple]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(corrections):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if corrections:
        weight_delta, grad_delta = corrections[-1]
        direction = direction * (weight_delta @ grad_delta / (grad_delta @ grad_delta))
    for (weight_delta, grad_delta), alpha in zip(
        corrections, reversed(alphas), strict=True
    ):
        direction = (
            direction
            + (alpha - grad_delta @ direction / (weight_delta @ grad_delta))
            * weight_delta
        )
    return direction


def _line_search(
    objective: Callable,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Find a step meeting the strong Wolfe conditions by bracketing and zooming, or return None."""
    low = start
    high = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and start.slope < 0:
        loss, gradient = objective(weights + step * direction)
        trial = _LineSearchTrial(step, loss, gradient @ direction, gradient)
        was_unbracketed = high is None
        if not (
            loss <= start.loss + _WOLFE_C1 * step * start.slope and loss < low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(start.slope):
            return trial
        else:
            if trial.slope * (1 if was_unbracketed else high.step - low.step) >= 0:
                high = low
            low = trial
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS
            if was_unbracketed and high is not None
            else trials_left - 1
        )
        step = 1.5 * step if high is None else _interpolate_cubic(low, high)
    return None


def _interpolate_cubic(trial_a: _LineSearchTrial, trial_b: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clamped to the middle 80% of the span."""
    left, right = (
        (trial_a, trial_b) if trial_a.step < trial_b.step else (trial_b, trial_a)
    )
    span = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / span
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - span * (
        min(max(fraction, 0.1), 0.9) if math.isfinite(fraction) else 0.5
    )
