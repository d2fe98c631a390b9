"""Helpers for defining columns as formulas (Spark SQL expression strings).

Wide tables use formulas rather than ``Column`` objects because they are easier to read and can be passed to Spark in
one call, whereas every ``Column`` operator needs its own JVM round trip. Only interpolate column names and numbers
into a formula, never strings from the data.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Formulas = dict[str, str]


def with_formulas(rows: DataFrame, formulas: Formulas) -> DataFrame:
    """Add or replace columns. Every formula is evaluated against the original input columns."""
    replaced_cols = [name for name in rows.columns if name in formulas]
    passthrough_expr = (
        f"* EXCEPT ({', '.join(replaced_cols)})" if replaced_cols else "*"
    )
    return rows.selectExpr(
        passthrough_expr,
        *(f"{formula} AS {name}" for name, formula in formulas.items()),
    )


def aggregate(rows: DataFrame, keys: Sequence[str], formulas: Formulas) -> DataFrame:
    """Group by ``keys`` and evaluate the aggregate formulas for each group."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{formula} AS {name}") for name, formula in formulas.items())
    )


def none_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that checks that none of the columns is null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def all_finite(columns: Iterable[str]) -> str:
    """Build a SQL predicate that checks that none of the columns is null, NaN or infinite.

    Spark orders NaN above infinity, so two simple comparisons suffice, and they are pushed down to the Parquet scan.
    """
    checks = (
        f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
        for name in columns
    )
    return "(" + " AND ".join(checks) + ")"
