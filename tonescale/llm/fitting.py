"""Newton's method for linear models on a bounded sample of rows."""

from collections.abc import Callable

import numpy as np

_MAX_NEWTON_STEPS = 200

# Maps per-sample margins to the losses and their first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return linear SVM weights `w` that minimize the weighted squared hinge loss plus `||w||^2 / 2`."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(0, 1 - signs * margins)
        return slack**2, -2 * signs * slack, 2.0 * (slack > 0)

    return _minimize(features, sample_weights, squared_hinge)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return logistic regression weights for soft labels in [0, 1], with the same L2 penalty as `fit_svm`."""

    def cross_entropy(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        predicted = sigmoid(margins)
        return (
            np.logaddexp(0, margins) - labels * margins,
            predicted - labels,
            predicted * (1 - predicted),
        )

    return _minimize(features, sample_weights, cross_entropy)


def _minimize(
    features: np.ndarray, sample_weights: np.ndarray, loss: LossFunction
) -> np.ndarray:
    def objective(weights: np.ndarray) -> float:
        return sample_weights @ loss(features @ weights)[0] + weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        _, derivatives, curvatures = loss(features @ weights)
        gradient = (sample_weights * derivatives) @ features + weights
        scaled = features[curvatures > 0]
        scaled *= np.sqrt(sample_weights * curvatures)[curvatures > 0, None]
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(weights)), gradient)
        current_objective = objective(weights)
        if gradient @ step <= 1e-9 * current_objective:
            return weights
        while objective(weights - step) > current_objective - gradient @ step / 4:
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"The fit did not converge in {_MAX_NEWTON_STEPS} Newton steps."
    )
