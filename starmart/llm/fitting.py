"""Optimization routines for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns its value and gradient."""
    params = initial_params
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= TOLERANCE * max(abs(value), 1) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return params


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights, with the intercept last.

    A half-weight pseudo-example of each class is added at the origin to keep the intercept finite
    even if a class is missing. With no training examples, every predicted probability is 0.5.
    """
    padded = np.vstack([features, np.zeros((2, features.shape[1]))])
    design = np.column_stack([padded, np.ones(len(padded))])
    targets = np.append(labels, [0.0, 1.0])
    sample_weights = np.append(np.ones(len(labels)), [0.5, 0.5])
    penalties = np.append(np.full(features.shape[1], ridge), 0)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design @ weights
        l2_grad = penalties * weights
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_grad @ weights / 2
        )
        return loss, (sample_weights * (sigmoid(log_odds) - targets)) @ design + l2_grad

    return minimize(loss_and_gradient, np.zeros(design.shape[1]))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
