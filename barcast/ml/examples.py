"""Labelled feature rows split into folds, used as training data by every model in this package."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.cluster.passes import as_array, to_matrix
from barcast.columns import CLASSIFICATION_INPUTS, REGRESSION_INPUTS
from barcast.ml.linear import Scaler
from barcast.ml.splits import SEED, train_fold_number
from barcast.operators.moments import Moments, grouped_moments

Folds = tuple[int, ...]

# The test rows of a split form a fold of their own. Training folds are numbered from 1.
TEST_FOLD = 0


class Batch(NamedTuple):
    """A batch of :meth:`Examples.design` rows within a task. ``draws`` holds deterministic per-row random bits."""

    ids: np.ndarray
    draws: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray

    @classmethod
    def of(cls, table: pa.RecordBatch | pa.Table) -> Batch:
        """Build a batch from an Arrow record batch or table."""
        ids, draws, folds, labels = (
            table[name].to_numpy() for name in ("bar_id", "draw", "fold", "label")
        )
        return cls(
            ids, draws.view(np.uint64), folds, labels, to_matrix(table["inputs"])
        )

    def take(self, indexer: np.ndarray) -> Batch:
        """Select rows by boolean mask or integer indices."""
        return Batch(*(column[indexer] for column in self))

    def within(self, folds: Folds) -> Batch:
        """Return the rows in the given folds."""
        indices = np.flatnonzero(np.isin(self.folds, folds))
        return (
            self
            if len(indices) == len(self.ids)
            else Batch(*(column.take(indices, axis=0) for column in self))
        )

    def in_id_order(self) -> Batch:
        """Return the rows sorted by id, so that their order does not depend on the shuffle."""
        return self.take(np.argsort(self.ids))


class LabelSummary(NamedTuple):
    """Label mean, minimum, maximum and ``variation`` (the sum of squared deviations from the mean)."""

    mean: float
    low: float
    high: float
    variation: float


def row_random_bits() -> Column:
    """Return deterministic per-row random bits, so that a retried task draws the same values."""
    return F.xxhash64("bar_id", F.lit(SEED))


def uniform(draws: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a uniform value in [0, 1) per row that depends on the state of ``rng`` but not on how rows are batched."""
    multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
    return ((draws * multiplier) >> np.uint64(11)).view(np.int64) * 2.0**-53


def sample_rows(df: DataFrame, row_count: int, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` out of ``row_count`` rows. Requires a ``draw`` column."""
    fraction = min(1.0, (2 * size + 100) / max(row_count, 1))
    return (
        df.filter(F.col("draw") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("draw")
        .limit(size)
    )


@dataclass(frozen=True)
class Examples:
    """A materialised dataset with a ``bar_id``, a ``fold``, feature columns and a label."""

    rows: DataFrame
    inputs: tuple[str, ...]
    label: str
    train_folds: Folds = (1,)
    _measuring: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def for_price(cls, split_df: DataFrame, fold_count: int = 1) -> Examples:
        """Build next-close regression examples from feature rows with a ``split``, using unstratified folds."""
        return cls._from_split(
            split_df, REGRESSION_INPUTS, "target_close", fold_count, stratified=False
        )

    @classmethod
    def for_direction(
        cls, split_df: DataFrame, fold_count: int = 1, *, stratified: bool = False
    ) -> Examples:
        """Build up/down examples from feature rows with a ``split``, assigning the training rows to folds."""
        return cls._from_split(
            split_df, CLASSIFICATION_INPUTS, "target_movement", fold_count, stratified
        )

    @classmethod
    def _from_split(
        cls,
        split_df: DataFrame,
        inputs: tuple[str, ...],
        label: str,
        fold_count: int,
        stratified: bool,
    ) -> Examples:
        fold = F.coalesce(
            train_fold_number(split_df, fold_count, label if stratified else None),
            F.lit(TEST_FOLD),
        )
        return cls(
            split_df.withColumn("fold", fold),
            inputs,
            label,
            tuple(range(1, fold_count + 1)),
        )

    @cached_property
    def _fold_moments(self) -> dict[int, Moments]:
        return grouped_moments(self.rows, (*self.inputs, self.label), F.col("fold"))

    def moments(self, folds: Folds | None = None) -> Moments:
        """Return the moments of the features, followed by the label, over ``folds`` (default: all training folds)."""
        selected = self.train_folds if folds is None else folds
        # Lock so that concurrently fitted models share the single pass that computes the moments of all folds.
        with self._measuring:
            fold_moments = self._fold_moments
        return Moments.combine(
            (fold_moments[fold] for fold in selected if fold in fold_moments),
            len(self.inputs) + 1,
        )

    def label_summary(self, folds: Folds | None = None) -> LabelSummary:
        """Return label statistics over ``folds`` (default: all training folds)."""
        moments = self.moments(folds)
        return LabelSummary(
            *map(
                float,
                (
                    moments.mean[-1],
                    moments.low[-1],
                    moments.high[-1],
                    moments.scatter[-1, -1],
                ),
            )
        )

    def scaler(self, folds: Folds | None = None) -> Scaler:
        """Fit a scaler on ``folds`` (default: all training folds)."""
        return Scaler.fit(self.inputs, self.moments(folds))

    def without(self, holdout_fold: int) -> Folds:
        """Return all training folds except ``holdout_fold``."""
        return tuple(fold for fold in self.train_folds if fold != holdout_fold)

    def train_rows(self) -> DataFrame:
        """Return the rows of all training folds."""
        return self.rows.filter(F.col("fold").isin(list(self.train_folds)))

    def test_rows(self) -> DataFrame:
        """Return the held-out test rows."""
        return self.rows.filter(F.col("fold") == TEST_FOLD)

    def design(self, folds: Folds, *extra_columns: str) -> DataFrame:
        """Return the rows of ``folds`` in the schema that tasks read as a :class:`Batch`."""
        return self.rows.filter(F.col("fold").isin(list(folds))).select(
            *extra_columns,
            "bar_id",
            row_random_bits().alias("draw"),
            "fold",
            F.col(self.label).cast("double").alias("label"),
            as_array(self.inputs).alias("inputs"),
        )

    def sample_inputs(self, folds: Folds, size: int) -> np.ndarray:
        """Return the feature matrix of at most ``size`` sampled rows, for choosing kernel landmarks."""
        sampled = sample_rows(
            self.design(folds), self.moments(folds).count, size
        ).select("inputs")
        return to_matrix(sampled.toArrow()["inputs"]).reshape(-1, len(self.inputs))
