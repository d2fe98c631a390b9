"""Batched training of logistic regression models and support vector machines.

Each model minimises ``|weights|^2 / 2 + c * summed loss``. With at most a few hundred weights, Newton's method needs
about ten passes over the data where MLlib's quasi-Newton solvers need hundreds, and all candidates and folds of a
search share those passes. The hinge loss is smoothed (Chapelle, 2007), and the smoothing is reduced until the duality
gap is small. RBF kernels use the Nystroem approximation on a sample of training rows (Williams and Seeger, 2001).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barcast.cluster.limits import KERNEL_LANDMARKS
from barcast.cluster.passes import (
    as_array,
    deserialize_batches,
    serialize_batches,
    apply_matrix_udf,
    reduce_batches,
)
from barcast.cluster.tasks import kept, map_in_parallel, repartition_if_small
from barcast.ml.distances import distance_factors
from barcast.ml.examples import Batch, Examples, Folds
from barcast.ml.linear import Scaler
from barcast.ml.losses import Loss

MAX_PASSES = 1_000

# Smoothing is reduced until the duality gap it causes is at most this fraction of the objective.
GAP_TOLERANCE = 0.004

# Relative stopping tolerance for kernel fits. The kernel is approximate, so more precision would be wasted.
KERNEL_TOLERANCE = 5e-4

# Factor used both to reduce the smoothing and to backtrack after a step overshoots.
_SHRINK_FACTOR = 0.3

# Features are expanded in chunks small enough to fit in the CPU cache.
_CHUNK_ROWS = 1_024

# Lower bound on the kernel exponent, so products of two kernel values avoid subnormal floats, which are very slow.
_MIN_EXPONENT = -100

logger = logging.getLogger(__name__)


class MarginFit(NamedTuple):
    """Specification of a model and its training folds: linear, or with the kernel ``exp(-gamma * squared distance)``."""

    loss: Loss
    folds: Folds
    c: float = 1.0
    gamma: float | None = None


@dataclass(frozen=True, eq=False)
class Basis:
    """A model's feature map: standardised inputs or their kernel values at the ``landmarks``, plus an intercept term."""

    scaler: Scaler
    gamma: float | None = None
    landmarks: np.ndarray | None = None

    def expand(self, inputs: np.ndarray, *, row_by_row: bool = False) -> np.ndarray:
        """Map inputs to features. With ``row_by_row``, equal rows give bit-identical results at any position."""
        scaled_inputs = self.scaler.apply(inputs)
        if self.gamma is None:
            return np.column_stack([scaled_inputs, np.ones(len(scaled_inputs))])
        return self._kernel_terms(scaled_inputs, row_by_row)

    @cached_property
    def whitening(self) -> np.ndarray:
        """The matrix mapping whitened coordinates, where the penalty is the squared L2 norm, to feature weights."""
        if self.gamma is None:
            return np.eye(len(self.scaler.names) + 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._kernel_terms(self.landmarks, row_by_row=True)[:, :-1]
        )
        is_significant = eigenvalues > 1e-9 * eigenvalues.max(initial=0)
        whitening = np.pad(
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
            (0, 1),
        )
        whitening[-1, -1] = 1
        return whitening

    @cached_property
    def _landmark_factors(self) -> np.ndarray:
        # The extra row of zeros gives an exponent of 0, which produces the intercept term.
        return np.pad(
            -self.gamma * distance_factors(self.landmarks[:0], self.landmarks)[1],
            ((0, 1), (0, 0)),
        )

    def _kernel_terms(self, scaled_inputs: np.ndarray, row_by_row: bool) -> np.ndarray:
        left = distance_factors(scaled_inputs, scaled_inputs[:0])[0]
        right = self._landmark_factors
        exponents = (
            np.einsum("ij,kj->ik", left, right) if row_by_row else left @ right.T
        )
        return np.exp(exponents.clip(_MIN_EXPONENT, 0, out=exponents), out=exponents)


def _expand_bases(
    bases: Iterable[Basis], inputs: np.ndarray
) -> Iterator[tuple[Basis, np.ndarray, np.ndarray]]:
    """Yield each basis with its features and a same-sized scratch buffer. The next iteration may overwrite both arrays.

    The bases must share a scaler and landmarks. When gamma is ten times the previous one, the previous kernel values
    are raised to the tenth power, which is much cheaper than recomputing the exponentials.
    """
    previous_gamma = features = scratch = None
    for basis in sorted(bases, key=lambda basis: basis.gamma or 0):
        if previous_gamma and math.isclose(
            basis.gamma, 10 * previous_gamma, rel_tol=1e-15
        ):
            np.square(
                features.clip(math.exp(_MIN_EXPONENT / 10), 1, out=features),
                out=features,
            )
            features *= np.square(np.square(features, out=scratch), out=scratch)
        else:
            features = basis.expand(inputs)
            scratch = np.empty_like(features)
        previous_gamma = basis.gamma
        yield basis, features, scratch


@dataclass(frozen=True, eq=False)
class MarginModel:
    """A fitted margin-based model, including its scaler and input column order."""

    basis: Basis
    weights: np.ndarray

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the margins for a matrix of unscaled inputs."""
        return (self.basis.expand(inputs, row_by_row=True) * self.weights).sum(axis=1)

    def column(self) -> Column:
        """Return a column expression that computes the margin from the model's input columns."""
        if self.basis.gamma is None:
            return self.basis.scaler.linear(self.weights[:-1], self.weights[-1])
        return apply_matrix_udf(self.margins, as_array(self.basis.scaler.names))

    def to_json(self) -> dict:
        """Return the model as a JSON-compatible dict."""
        scaler = self.basis.scaler
        landmarks = self.basis.landmarks
        return {
            "inputs": scaler.names,
            "mean": scaler.mean.tolist(),
            "scale": scaler.scale.tolist(),
            "gamma": self.basis.gamma,
            "landmarks": None if landmarks is None else landmarks.tolist(),
            "weights": self.weights.tolist(),
        }

    @classmethod
    def from_json(cls, data: dict) -> MarginModel:
        """Restore a model from the output of :meth:`to_json`."""
        scaler = Scaler(
            tuple(data["inputs"]), np.array(data["mean"]), np.array(data["scale"])
        )
        landmarks = (
            None
            if data["gamma"] is None
            else np.reshape(data["landmarks"], (-1, len(scaler.names)))
        )
        return cls(Basis(scaler, data["gamma"], landmarks), np.array(data["weights"]))


class _OptimizerState:
    """Newton solver state for one fit. ``point`` is in whitened coordinates, with the unpenalised intercept last."""

    def __init__(self, fit: MarginFit, basis: Basis, examples: Examples):
        label_stats = examples.label_summary(fit.folds)
        row_count = examples.moments(fit.folds).count
        self.fit, self.basis = fit, basis
        self.point = np.zeros(basis.whitening.shape[1])
        self.previous_point = self.point
        self.previous_objective = np.inf
        self.smoothing = max(1.0, math.sqrt(label_stats.variation / max(row_count, 1)))
        self.is_done = not label_stats.variation
        if self.is_done:
            self.point[-1] = fit.loss.constant_margin(label_stats.mean)

    def weights(self) -> np.ndarray:
        """Convert the current point from whitened coordinates to feature weights."""
        return np.append(
            (self.basis.whitening[:-1, :-1] * self.point[:-1]).sum(axis=1),
            self.point[-1],
        )

    def solve(self, sums: np.ndarray) -> tuple[float, float, float, float, np.ndarray]:
        """Compute the exact and smoothed objectives, duality gap, predicted gain and Newton step from the global sums."""
        whitening = self.basis.whitening
        penalised = np.append(self.point[:-1], 0)
        (exact, smoothed, gap), loss_gradient, loss_hessian = np.split(
            sums, [3, 3 + len(whitening)]
        )
        gradient = penalised + whitening.T @ loss_gradient
        hessian = whitening.T @ loss_hessian.reshape(len(whitening), -1) @ whitening
        step = np.linalg.solve(
            hessian + np.diag([1.0] * (len(hessian) - 1) + [1e-12]), -gradient
        )
        penalty = penalised @ penalised / 2
        return exact + penalty, smoothed + penalty, gap, -gradient @ step, step

    def advance(
        self, exact: float, smoothed: float, gap: float, gain: float, step: np.ndarray
    ) -> None:
        """Backtrack if the objective increased, stop if converged, or otherwise take the Newton step."""
        if smoothed > self.previous_objective:
            self.point = self.previous_point + _SHRINK_FACTOR * (
                self.point - self.previous_point
            )
            return
        tolerance = (
            self.fit.loss.tolerance if self.fit.gamma is None else KERNEL_TOLERANCE
        )
        gap_converged = gap <= GAP_TOLERANCE * exact + 1e-12
        self.is_done = gap_converged and gain <= tolerance * exact + 1e-12
        if self.is_done:
            return
        if not gap_converged and gain < 2 * gap:
            self.smoothing *= _SHRINK_FACTOR
        self.previous_point, self.previous_objective, self.point = (
            self.point,
            smoothed,
            self.point + step,
        )


class _TrialPoint(NamedTuple):
    """Weights and smoothing at which to evaluate a loss. ``numbers`` holds the indices of the fits that share them."""

    loss: Loss
    weights: np.ndarray
    smoothing: float
    numbers: list[int]

    def measure(
        self, features: np.ndarray, labels: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Pack the exact loss, smoothed loss, gap, gradient and Hessian into a vector that can be summed across tasks."""
        loss_terms = self.loss.terms(features @ self.weights, labels, self.smoothing)
        weighted_features = np.multiply(
            features, np.sqrt(loss_terms.curvature)[:, None], out=scratch
        )
        totals = [
            loss_terms.exact.sum(),
            loss_terms.smoothed.sum(),
            loss_terms.gap.sum(),
        ]
        return np.concatenate(
            [
                totals,
                loss_terms.slope @ features,
                (weighted_features.T @ weighted_features).ravel(),
            ]
        )


def _newton_pass(batches_df: DataFrame, states: list[_OptimizerState]) -> None:
    """Run one Newton iteration per fit. Fits on the same folds share features, and those at the same point share sums."""
    trials_by_folds = {}
    for index, state in enumerate(states):
        trial = _TrialPoint(state.fit.loss, state.weights(), state.smoothing, [])
        trials = trials_by_folds.setdefault(state.fit.folds, {}).setdefault(
            state.basis, {}
        )
        trials.setdefault(
            (trial.loss, trial.weights.tobytes(), trial.smoothing), trial
        ).numbers.append(index)

    def compute_sums(record_batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for batch in deserialize_batches(record_batch):
            chunks = (
                Batch.of(batch.slice(start, _CHUNK_ROWS))
                for start in range(0, len(batch), _CHUNK_ROWS)
            )
            for chunk, (folds, trials_by_basis) in product(
                chunks, trials_by_folds.items()
            ):
                train_batch = chunk.within(folds)
                for basis, features, scratch in _expand_bases(
                    trials_by_basis, train_batch.inputs
                ):
                    for trial in trials_by_basis[basis].values():
                        sums = trial.measure(features, train_batch.labels, scratch)
                        yield from (
                            (index, states[index].fit.c * sums)
                            for index in trial.numbers
                        )

    # Kernel Hessians are large enough to justify a shuffle, so solve on the executors and collect only the step.
    if any(state.fit.gamma is not None for state in states):
        solutions = reduce_batches(
            batches_df,
            compute_sums,
            finish=lambda index, sums: states[index].solve(sums),
        )
    else:
        solutions = {
            index: states[index].solve(sums)
            for index, sums in reduce_batches(batches_df, compute_sums).items()
        }
    for index, solution in solutions.items():
        states[index].advance(*solution)


def _build_bases(
    examples: Examples, fits: Sequence[MarginFit]
) -> dict[tuple[Folds, float | None], Basis]:
    """Build one basis per (folds, gamma) pair, deriving the scaler and landmarks from those folds only."""
    kernel_folds = sorted({fit.folds for fit in fits if fit.gamma is not None})
    scalers = {fit.folds: examples.scaler(fit.folds) for fit in fits}
    sample_landmarks = partial(
        examples.sample_inputs, size=KERNEL_LANDMARKS.of(examples.rows)
    )
    samples = map_in_parallel(
        examples.rows.sparkSession, sample_landmarks, kernel_folds
    )
    landmarks = {
        folds: scalers[folds].apply(sample)
        for folds, sample in zip(kernel_folds, samples, strict=True)
    }
    return {
        (folds, gamma): Basis(
            scalers[folds], gamma, None if gamma is None else landmarks[folds]
        )
        for _, folds, _, gamma in fits
    }


def fit_margin_models(
    examples: Examples, fits: Sequence[MarginFit]
) -> list[MarginModel]:
    """Fit all models in shared passes over the data. Duplicate specifications are fitted only once."""
    bases = _build_bases(examples, fits)
    states = {
        fit: _OptimizerState(fit, bases[fit.folds, fit.gamma], examples) for fit in fits
    }
    design_df = examples.design(tuple({fold for fit in fits for fold in fit.folds}))
    with kept(serialize_batches(repartition_if_small(design_df))) as batches_df:
        for _ in range(MAX_PASSES):
            unconverged = [state for state in states.values() if not state.is_done]
            if not unconverged:
                break
            _newton_pass(batches_df, unconverged)
        else:
            logger.warning(
                "%d margin models had not settled after %d passes",
                len(unconverged),
                MAX_PASSES,
            )
    return [MarginModel(states[fit].basis, states[fit].weights()) for fit in fits]


def fit_margin_model(
    examples: Examples, loss: Loss, c: float = 1.0, gamma: float | None = None
) -> MarginModel:
    """Fit a single model on the full training set."""
    return fit_margin_models(
        examples, [MarginFit(loss, examples.train_folds, c, gamma)]
    )[0]


def fold_accuracies(
    examples: Examples, models: Sequence[MarginModel], folds: Sequence[int]
) -> list[float | None]:
    """Compute each classifier's accuracy on its held-out fold in a single pass. Empty folds give ``None``."""
    model_fold_pairs = list(zip(models, folds, strict=True))

    def count_correct(record_batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        batch = Batch.of(record_batch)
        for index, (model, fold) in enumerate(model_fold_pairs):
            held_out = batch.within((fold,))
            is_correct = (
                model.basis.expand(held_out.inputs) @ model.weights > 0
            ) == held_out.labels
            yield index, np.array([is_correct.sum(), len(is_correct)])

    counts = reduce_batches(examples.design(tuple(set(folds))), count_correct)
    ordered_counts = (
        counts.get(index, (0, 0)) for index in range(len(model_fold_pairs))
    )
    return [
        float(correct / total) if total else None for correct, total in ordered_counts
    ]
