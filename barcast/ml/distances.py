"""Pairwise squared Euclidean distances as a single matrix product."""

import numpy as np


def distance_factors(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices such that ``left @ right.T`` holds the squared distances between the rows of ``x`` and ``y``."""
    left = np.column_stack([x, (x**2).sum(axis=1), np.ones(len(x))])
    right = np.column_stack([-2 * y, np.ones(len(y)), (y**2).sum(axis=1)])
    return left, right
