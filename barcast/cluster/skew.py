"""Data skew utilities that prevent a hot key from overloading a single task."""

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.cluster.limits import BLOCK_ROWS, BROADCAST_ROWS
from barcast.cluster.scratch import materialize

MAX_HEAVY_KEYS = 1_000


class KeyStats(NamedTuple):
    """A table's row count and hot keys (over ``BLOCK_ROWS`` rows), limited to the ``MAX_HEAVY_KEYS`` most frequent."""

    rows: int
    heavy_keys: list[Any]


def compute_key_stats(df: DataFrame, key: str) -> KeyStats:
    """Count a table's rows and find its hot keys in one scan."""
    key_counts = df.groupBy(key).agg(F.expr("count(*) AS _rows"))
    rollup_df = key_counts.rollup(key).agg(
        F.expr("sum(_rows) AS _rows"), F.expr(f"grouping({key}) = 1 AS _is_total")
    )
    stats_df = rollup_df.filter(f"_is_total OR _rows > {BLOCK_ROWS.of(df)}")
    stats = (
        stats_df.orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(1 + MAX_HEAVY_KEYS)
        .collect()
    )
    return KeyStats(stats[0]["_rows"] if stats else 0, [row[key] for row in stats[1:]])


def isin_null_safe(key: str, values: Sequence[Any]) -> Column:
    """Build a null-safe ``isin`` condition, where a null key matches ``None`` in ``values``."""
    non_null_match = F.col(key).isNotNull() & F.col(key).isin(
        [value for value in values if value is not None]
    )
    return non_null_match | F.col(key).isNull() if None in values else non_null_match


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize and count a summary with one row per key, then join it to ``df`` with an inner or left join."""
    materialized_df = materialize(summary_df)
    return join_sized_summary(df, materialized_df, materialized_df.count(), key, how)


def join_sized_summary(
    df: DataFrame, summary_df: DataFrame, size: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized summary of ``size`` rows, one per key.

    A small summary is broadcast. For a large one, only the hot keys are broadcast, to avoid shuffling their rows.
    The remaining keys, none of which holds more than 0.1% of the rows, use a shuffle join.
    """
    if size <= BROADCAST_ROWS.of(df):
        return df.join(F.broadcast(summary_df), key, how)
    is_hot_key = isin_null_safe(key, compute_key_stats(df, key).heavy_keys)
    broadcast_joined_df = df.filter(is_hot_key).join(
        F.broadcast(summary_df.filter(is_hot_key)), key, how
    )
    return (
        df.filter(~is_hot_key)
        .join(summary_df, key, how)
        .unionByName(broadcast_joined_df)
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key. Map-side aggregation shuffles only one row per key per task."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key."""
    return _deduplicate_by_key(df, keys, order, F.min_by)
