"""First and second moments of many columns at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.cluster.passes import as_array, reduce_batches, to_matrix


class Moments(NamedTuple):
    """Row count, per-column mean, min and max, and the ``scatter`` matrix (summed products of centred values)."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        """Compute the moments of a matrix with at least one row. Constant columns get a scatter of exactly 0."""
        mean = values[0] + (values - values[0]).mean(axis=0)
        centred = values - mean
        return cls(
            len(values),
            mean,
            values.min(axis=0),
            values.max(axis=0),
            centred.T @ centred,
        )

    @classmethod
    def combine(cls, partials: Iterable[Moments], n_cols: int) -> Moments:
        """Merge partial moments into the moments of all their rows."""
        empty = cls(
            0,
            np.zeros(n_cols),
            np.full(n_cols, np.inf),
            np.full(n_cols, -np.inf),
            np.zeros((n_cols, n_cols)),
        )
        return reduce(cls.merge, partials, empty)

    def merge(self, other: Moments) -> Moments:
        """Merge using the pairwise update of Chan, Golub and LeVeque (1979), numerically stable for large means."""
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count)
        )
        mean = self.mean + delta * (other.count / count)
        return Moments(
            count,
            mean,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            scatter,
        )


def grouped_moments(
    df: DataFrame, columns: Sequence[str], group_col: Column
) -> dict[int, Moments]:
    """Compute the moments of non-null columns for each of a small number of integer-keyed groups, such as folds."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        group_ids = batch["group"].to_numpy()
        values = to_matrix(batch["values"])
        return (
            (int(group_id), tuple(Moments.of(values[group_ids == group_id])))
            for group_id in np.unique(group_ids)
        )

    arrays_df = df.select(group_col.alias("group"), as_array(columns).alias("values"))
    totals = reduce_batches(
        arrays_df,
        compute_batch_moments,
        lambda left, right: tuple(Moments(*left).merge(Moments(*right))),
    )
    return {group_id: Moments(*total) for group_id, total in totals.items()}


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over all rows. The columns must not contain nulls."""
    return Moments.combine(
        grouped_moments(df, columns, F.lit(0)).values(), len(columns)
    )
