"""Loss functions for margin-based models, with the derivatives required by Newton's method."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Support vector regression does not penalise residuals up to this size.
SVR_EPSILON = 0.1


class LossTerms(NamedTuple):
    """Per-row exact loss, smoothed loss, duality gap, and first and second derivatives with respect to the margin."""

    exact: np.ndarray
    smoothed: np.ndarray
    gap: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


class Loss(NamedTuple):
    """A loss function, its optimal margin for constant labels, and the relative stopping tolerance for linear fits."""

    terms: Callable[[np.ndarray, np.ndarray, float], LossTerms]
    constant_margin: Callable[[float], float]
    tolerance: float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def _smoothed_relu(
    x: np.ndarray, dx_dmargin: np.ndarray | float, smoothing: float
) -> LossTerms:
    """Smooth ``max(x, 0)`` with a hyperbola. ``dx_dmargin`` is the derivative of ``x`` with respect to the margin.

    The true second derivative vanishes away from zero, which makes Newton steps overshoot on isolated rows. To damp
    them, one fifth of the curvature of the quadratic majoriser is retained in that region.
    """
    smooth_abs = np.hypot(x, smoothing)
    smooth_sign = x / smooth_abs
    exact = np.maximum(x, 0)
    slope = (1 + smooth_sign) / 2
    curvature = (1 - 0.8 * smooth_sign**2) / (2 * smooth_abs)
    return LossTerms(
        exact, (x + smooth_abs) / 2, exact - slope * x, slope * dx_dmargin, curvature
    )


def _hinge(margins: np.ndarray, labels: np.ndarray, smoothing: float) -> LossTerms:
    signs = 2 * labels - 1
    return _smoothed_relu(1 - signs * margins, -signs, smoothing)


def _epsilon_insensitive(
    margins: np.ndarray, labels: np.ndarray, smoothing: float
) -> LossTerms:
    above = _smoothed_relu(margins - labels - SVR_EPSILON, 1.0, smoothing)
    below = _smoothed_relu(labels - margins - SVR_EPSILON, -1.0, smoothing)
    return LossTerms(*map(np.add, above, below))


def _logistic(margins: np.ndarray, labels: np.ndarray, _smoothing: float) -> LossTerms:
    loss = np.logaddexp(0, margins) - labels * margins
    probability = sigmoid(margins)
    return LossTerms(
        loss,
        loss,
        np.zeros_like(loss),
        probability - labels,
        probability * (1 - probability),
    )


HINGE_LOSS = Loss(_hinge, lambda label: 2 * label - 1, tolerance=3e-5)
EPSILON_INSENSITIVE_LOSS = Loss(
    _epsilon_insensitive, lambda label: label, tolerance=3e-5
)
LOG_LOSS = Loss(_logistic, lambda label: np.inf if label else -np.inf, tolerance=1e-7)
