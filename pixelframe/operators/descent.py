"""L-BFGS for objectives whose loss and gradient require a pass over the training data."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_ITERATIONS = 10
_DECREASE, _FLATNESS = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimise_lbfgs(
    objective: Objective, x: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimise the objective using MLlib's updates and stopping criteria to match its results."""
    (loss, gradient), previous_search_failed = objective(x), False
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss_history = deque([math.inf], _LOSS_HISTORY_SIZE)
    iteration, initial_loss = 0, loss
    while iteration < max_iterations and abs(
        loss - max(loss_history)
    ) > tolerance * abs(initial_loss):
        if np.linalg.norm(gradient) <= max(tolerance * abs(loss), 1e-8):
            break
        direction = lbfgs_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, np.vdot(gradient, direction), gradient)
        step_size = 1.0 if iteration else 1 / np.linalg.norm(direction)
        if accepted := _line_search(objective, x, direction, start, step_size):
            step = direction * accepted.length
            history.append((step, accepted.gradient - gradient))
            x = x + step
            loss = accepted.value
            gradient = accepted.gradient
            loss_history.append(loss)
            iteration += 1
        elif previous_search_failed:
            break
        else:
            history.clear()
        previous_search_failed = not accepted
    return x


def lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the search direction using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = (
            direction * np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
        )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta))
            * step
        )
    return direction


def _line_search(
    objective: Objective,
    x: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Find a step satisfying the strong Wolfe conditions, or return None at the iteration limit."""

    def evaluate_step(step_size: float) -> _LineSearchPoint:
        loss, gradient = objective(x + direction * step_size)
        return _LineSearchPoint(step_size, loss, np.vdot(gradient, direction), gradient)

    def violates_armijo(candidate: _LineSearchPoint) -> bool:
        return (
            candidate.value > start.value + _DECREASE * candidate.length * start.slope
        )

    def satisfies_curvature(candidate: _LineSearchPoint) -> bool:
        return abs(candidate.slope) <= _FLATNESS * abs(start.slope)

    def zoom(low: _LineSearchPoint, high: _LineSearchPoint) -> _LineSearchPoint | None:
        for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
            candidate = evaluate_step(
                _cubic_minimum(*sorted((low, high), key=lambda point: point.length))
            )
            if violates_armijo(candidate) or candidate.value >= low.value:
                high = candidate
            elif satisfies_curvature(candidate):
                return candidate
            else:
                low, high = candidate, (
                    low if candidate.slope * (high.length - low.length) >= 0 else high
                )
        return None

    low = start
    for _ in range(_MAX_LINE_SEARCH_ITERATIONS):
        candidate = evaluate_step(step_size)
        if violates_armijo(candidate) or (
            low is not start and candidate.value >= low.value
        ):
            return zoom(low, candidate)
        if satisfies_curvature(candidate):
            return candidate
        if candidate.slope >= 0:
            return zoom(candidate, low)
        low, step_size = candidate, step_size * 1.5
    return None


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic interpolant, clamped to the middle 80% of the interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    step_size = right.length - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return min(max(step_size, left.length + 0.1 * width), left.length + 0.9 * width)
