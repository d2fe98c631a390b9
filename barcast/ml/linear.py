"""Models fitted from moments alone: standard scaling, least squares and principal component analysis.

A single pass computes the moments of every fold. Moments are mergeable, so combining folds needs no further pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.operators.moments import Moments

# Eigenvalues of the z-score scatter matrix below this fraction of the largest are treated as exact collinearity.
RANK_TOLERANCE = 1e-12


class Scaler(NamedTuple):
    """Standardises features by the training mean and population standard deviation. Constant features get scale 1."""

    names: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, names: Sequence[str], moments: Moments) -> Scaler:
        """Fit a scaler on the first ``len(names)`` columns of ``moments``."""
        std = np.sqrt(np.diag(moments.scatter)[: len(names)] / max(moments.count, 1))
        return cls(
            tuple(names), moments.mean[: len(names)], np.where(std > 0, std, 1.0)
        )

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Return the z-scores of a feature matrix."""
        return (inputs - self.mean) / self.scale

    def scaled(self) -> Column:
        """Return each row's z-scores as an array column."""
        return F.expr(f"array({', '.join(self.terms())})")

    def linear(self, weights: np.ndarray, intercept: float = 0.0) -> Column:
        """Return the weighted sum of each row's z-scores, plus ``intercept``."""
        products = (
            f"{term} * {weight}D"
            for term, weight in zip(self.terms(), weights.tolist(), strict=True)
        )
        return F.expr(" + ".join(products)) + float(intercept)

    def terms(self) -> list[str]:
        """Return the SQL expression for each z-score."""
        feature_stats = zip(
            self.names, self.mean.tolist(), self.scale.tolist(), strict=True
        )
        return [
            f"(`{name}` - {mean}D) / {scale}D" for name, mean, scale in feature_stats
        ]


def _principal_axes(scaler: Scaler, moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues, in ascending order, and eigenvectors of the z-score scatter matrix."""
    feature_count = len(scaler.names)
    return np.linalg.eigh(
        moments.scatter[:feature_count, :feature_count]
        / np.outer(scaler.scale, scaler.scale)
    )


def least_squares(
    names: Sequence[str], moments: Moments, *, scaled: bool = True
) -> Column:
    """Return the least-squares prediction of the last column of ``moments`` from the others, with an intercept.

    A rank-deficient fit uses the minimum-norm solution, measured on z-scores if ``scaled`` and raw features otherwise.
    """
    scaler = Scaler.fit(names, moments)
    eigenvalues, eigenvectors = _principal_axes(scaler, moments)
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    weights = range_basis @ (
        range_basis.T
        @ (moments.scatter[:-1, -1] / scaler.scale)
        / eigenvalues[is_nonzero]
    )
    if not scaled:
        weights -= (
            null_basis
            @ np.linalg.lstsq(
                null_basis / scaler.scale[:, None], weights / scaler.scale
            )[0]
        )
    return scaler.linear(weights, moments.mean[-1])


def principal_components(
    names: Sequence[str], moments: Moments, k: int = 2
) -> list[Column]:
    """Project z-scores onto the top ``k`` components, each signed so that its largest-magnitude loading is positive."""
    scaler = Scaler.fit(names, moments)
    _, eigenvectors = _principal_axes(scaler, moments)
    return [
        scaler.linear(axis * np.sign(axis[np.abs(axis).argmax()]))
        for axis in eigenvectors.T[::-1][:k]
    ]
