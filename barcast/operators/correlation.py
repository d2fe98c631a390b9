"""Pearson correlations in long format. A coefficient is null for fewer than two rows or a constant column."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from barcast.cluster.results import create_small_df
from barcast.functions.formulas import aggregate
from barcast.operators.moments import column_moments

# A column is treated as constant if its min and max are equal within this relative tolerance.
CONSTANT_TOLERANCE = 1e-9


def compute_correlations(
    df: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Correlate every column in ``left_cols`` with every column in ``right_cols`` per group, in a single pass."""
    moments = {"row_count": "count(*)"}
    stack_args = []
    for name in (*left_cols, *right_cols):
        varies = f"max({name}) - min({name}) > {CONSTANT_TOLERANCE} * greatest(abs(max({name})), abs(min({name})))"
        moments[f"spread_of_{name}"] = f"if({varies}, stddev_pop({name}), null)"
    for a, b in product(left_cols, right_cols):
        stddev_product = f"spread_of_{a} * spread_of_{b}"
        covariance = f"{min(a, b)}_with_{max(a, b)}"
        if a != b:
            moments[covariance] = f"covar_pop({a}, {b})"
        stack_args.append(
            f"'{a}', '{b}', try_divide({stddev_product if a == b else covariance}, {stddev_product})"
        )

    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_a, column_b, raw)"
    clip_expr = "if(abs(raw) > 1, signum(raw), raw) AS correlation"
    coefficients = aggregate(df, keys, moments).selectExpr(
        *keys, "row_count", stack_expr
    )
    return coefficients.selectExpr(
        *keys, "column_a", "column_b", "row_count", clip_expr
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations over all rows. The columns must not contain nulls.

    Hundreds of separate aggregates would be slow to compile and run, so tasks use one matrix product per batch.
    """
    moments = column_moments(df, columns)
    magnitude = np.maximum(np.abs(moments.low), np.abs(moments.high))
    norms = np.sqrt(np.diag(moments.scatter))
    varies = (moments.high - moments.low > CONSTANT_TOLERANCE * magnitude) & (norms > 0)

    def correlate(i: int, j: int) -> float | None:
        if not (varies[i] and varies[j]):
            return None
        return (
            1.0
            if i == j
            else np.clip(
                moments.scatter[min(i, j), max(i, j)] / (norms[i] * norms[j]), -1, 1
            )
        )

    rows = [
        (a, b, moments.count, correlate(i, j))
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    return create_small_df(df.sparkSession, rows, schema)
