"""Ridge-penalized logistic regression by Newton's method, for a bounded training sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_STEPS = 100
_TOLERANCE = 1e-9


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def probability(margin: Column) -> Column:
    """``sigmoid`` of a column."""
    return 1 / (1 + F.exp(-margin))


def fit(inputs: np.ndarray, outcomes: np.ndarray, ridge: float) -> np.ndarray:
    """The weights that minimize the logistic loss plus ``ridge`` / 2 times their squared norm."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins) - outcomes * margins
        ).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_STEPS):
        chances = sigmoid(inputs @ weights)
        slope = inputs.T @ (chances - outcomes) + ridge * weights
        curvature = (inputs.T * (chances * (1 - chances))) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(curvature, slope)
        if slope @ step < _TOLERANCE:
            break
        before = loss(weights)
        while loss(weights - step) > before:
            step /= 2
        weights = weights - step
    return weights


def calibrate(
    values: np.ndarray, outcomes: np.ndarray, ridge: float
) -> tuple[float, float]:
    """The slope and the intercept that turn one value into the log-odds of outcome 1."""
    slope, intercept = fit(
        np.column_stack([values, np.ones(len(values))]), outcomes, ridge
    )
    return float(slope), float(intercept)
