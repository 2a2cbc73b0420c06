"""Solvers for small linear models fitted on bounded samples.

Each takes a matrix with one row per example, and returns coefficients with the intercept last.
"""

from __future__ import annotations

import numpy as np

from tilegrid.llm.arrays import sigmoid

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 300
_INTERCEPT_RIDGE = 1e-3


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, using Newton's method on the primal problem."""
    signed_design = _with_intercept(features)
    signed_design[labels == 0] *= -1
    penalty = _ridge_penalties(features, 1 / cost)

    def compute_margins(coefficients: np.ndarray) -> np.ndarray:
        return signed_design @ coefficients.astype(signed_design.dtype)

    def objective(coefficients: np.ndarray) -> float:
        return (
            penalty @ coefficients**2
            + np.square((1 - compute_margins(coefficients)).clip(0)).sum()
        )

    solution = np.zeros(signed_design.shape[1])
    for _ in range(_NEWTON_STEPS):
        slack = (1 - compute_margins(solution)).clip(0)
        support = signed_design[slack > 0]
        neg_gradient = slack @ signed_design - penalty * solution
        step = np.linalg.solve(np.diag(penalty) + support.T @ support, neg_gradient)
        if np.abs(step).max() < 1e-4:
            break
        solution = min(
            (solution + step / 2**halvings for halvings in range(10)), key=objective
        )
    return solution


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted logistic regression on targets between 0 and 1, using Newton's method."""
    design = _with_intercept(features)
    penalty = _ridge_penalties(features, ridge)
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (predicted - targets)) + penalty * coefficients
        hessian = (design.T * weights * predicted * (1 - predicted)) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def fit_softmax(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Fit a multinomial logistic regression on standardised features, using Nesterov momentum.

    Regularisation comes from early stopping after a fixed number of gradient steps.
    """
    norm_weights = (weights / weights.sum()).astype(np.float32)[:, None]
    design = _with_intercept(features.astype(np.float32, copy=False))
    scaled = design[:, :-1]
    scaled -= (mean := norm_weights[:, 0] @ scaled)
    scaled /= (
        scale := max(np.sqrt(norm_weights[:, 0] @ np.square(scaled).sum(axis=1)), 1e-3)
    )
    targets = np.eye(n_classes, dtype=np.float32)[labels]
    current = lookahead = np.zeros((design.shape[1], n_classes), np.float32)
    for step in range(_GRADIENT_STEPS):
        updated = lookahead - 2 * design.T @ (
            norm_weights * (softmax(design @ lookahead) - targets)
        )
        current, lookahead = updated, updated + step / (step + 3) * (updated - current)
    slopes = current[:-1] / scale
    return np.vstack([slopes, current[-1] - mean @ slopes]).astype(np.float64)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def decision_function(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    return features @ coefficients[:-1] + coefficients[-1]


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def _ridge_penalties(features: np.ndarray, strength: float) -> np.ndarray:
    return np.append(np.full(features.shape[1], strength), _INTERCEPT_RIDGE)
