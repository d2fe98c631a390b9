"""Deterministic train/test splits and cross-validation folds with exact sizes.

Rows are ordered by a hash of their id, so splits are independent of input order and partitioning. Each split is
defined by a few cutoff hashes. Once those are looked up, rows are assigned by comparison, so the wide feature
table is never sorted or shuffled. The lookups scan their input, which should therefore be a materialised table.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.cluster.limits import BLOCK_ROWS
from barcast.cluster.results import create_small_df
from barcast.columns import row_key
from barcast.functions.times import time_literal

SEED = 42
TEST_SHARE = Fraction(1, 5)

# Hashes are bucketed by their leading hex digits into at most 65,536 buckets, whose offsets are broadcast.
_BUCKET_DIGITS = range(2, 5)

# Optional precomputed column for frequently scanned tables: the shuffle key prefix for ``SEED``, as an integer.
KEY_PREFIX = "_key_prefix"
_PREFIX_DIGITS = 7


def shuffle_key(df: DataFrame, seed: int = SEED) -> Column:
    """Return the seeded MD5 hash of the row key, which defines the shuffle order."""
    return F.md5(F.concat_ws(":", F.lit(seed), *row_key(df.columns)))


def key_prefix(df: DataFrame, seed: int = SEED) -> Column:
    """Return the shuffle key prefix as an integer, using the precomputed column if available."""
    if _has_prefix(df, seed):
        return F.col(KEY_PREFIX)
    return F.conv(F.substring(shuffle_key(df, seed), 1, _PREFIX_DIGITS), 16, 10).cast(
        "int"
    )


def _has_prefix(df: DataFrame, seed: int) -> bool:
    return seed == SEED and KEY_PREFIX in df.columns


def _is_after_cutoff(df: DataFrame, cutoff: str, seed: int) -> Column:
    """Check whether the shuffle key exceeds ``cutoff``. With a precomputed prefix, only ties need the full hash."""
    key_exceeds_cutoff = shuffle_key(df, seed) > cutoff
    cutoff_prefix = int(cutoff[:_PREFIX_DIGITS], 16)
    if not _has_prefix(df, seed):
        return key_exceeds_cutoff
    return F.when(F.col(KEY_PREFIX) == cutoff_prefix, key_exceeds_cutoff).otherwise(
        F.col(KEY_PREFIX) > cutoff_prefix
    )


def _stratum(by: str | None) -> Column:
    return F.col(by) if by else F.lit(0)


def _with_buckets(df: DataFrame, by: str | None, seed: int) -> DataFrame:
    """Add ``_stratum``, the sort key ``_value``, and an order-preserving ``_bucket``."""
    num_blocks = df.count() / BLOCK_ROWS.of(df)
    digits = next(
        (digits for digits in _BUCKET_DIGITS if 16**digits >= num_blocks),
        _BUCKET_DIGITS[-1],
    )
    keyed_df = df.withColumns(
        {"_stratum": _stratum(by), "_value": shuffle_key(df, seed)}
    )
    return keyed_df.withColumn(
        "_bucket", F.shiftright(key_prefix(df, seed), 4 * (_PREFIX_DIGITS - digits))
    )


def _bucket_sizes(bucketed_df: DataFrame) -> pd.DataFrame:
    """Return each bucket's row ``count`` and its row offset within the stratum (``before``)."""
    sizes = (
        bucketed_df.groupBy("_stratum", "_bucket")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(["_stratum", "_bucket"])
    )
    return sizes.assign(
        before=sizes.groupby("_stratum")["count"].cumsum() - sizes["count"]
    )


def _with_stratum_rank(
    bucketed_df: DataFrame, sizes: pd.DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Filter to the buckets in ``sizes`` and add each row's ``_rank`` within its stratum."""
    offsets = sizes[["_stratum", "_bucket", "before"]].itertuples(index=False)
    offsets_df = create_small_df(
        bucketed_df.sparkSession, offsets, "_stratum int, _bucket int, _before bigint"
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_value", *tiebreakers)
    )
    return bucketed_df.join(
        F.broadcast(offsets_df), ["_stratum", "_bucket"]
    ).withColumn("_rank", F.col("_before") + rank_in_bucket)


def _values_at_ranks(
    bucketed_df: DataFrame, get_ranks: Callable[[int], list[int]]
) -> dict[int, list[Any]]:
    """Return each stratum's values at the ranks ``get_ranks(size)``, sorting only the buckets that contain them."""
    sizes = _bucket_sizes(bucketed_df)
    ranks_by_stratum = {
        stratum: get_ranks(int(total))
        for stratum, total in sizes.groupby("_stratum")["count"].sum().items()
    }
    all_ranks = sorted({rank for ranks in ranks_by_stratum.values() for rank in ranks})
    if not all_ranks:
        return {}
    contains_rank = (
        sum(
            (sizes["before"] < rank) & (rank <= sizes["before"] + sizes["count"])
            for rank in all_ranks
        )
        > 0
    )
    candidates_df = bucketed_df.where(
        F.col("_bucket").isin(sizes["_bucket"][contains_rank].tolist())
    )
    matched_df = (
        _with_stratum_rank(candidates_df, sizes[contains_rank])
        .where(F.col("_rank").isin(all_ranks))
        .select("_stratum", "_rank", "_value")
    )
    values = {(stratum, rank): value for stratum, rank, value in matched_df.collect()}
    return {
        stratum: [values[stratum, rank] for rank in ranks]
        for stratum, ranks in ranks_by_stratum.items()
    }


def _count_cutoffs_below(value: Column, cutoffs: Iterable[Column]) -> Column:
    return sum(((value > cutoff).cast("int") for cutoff in cutoffs), F.lit(0))


def _part_number(
    df: DataFrame,
    get_cutoff_ranks: Callable[[int], list[int]],
    by: str | None,
    seed: int,
) -> Column:
    """Return each row's 1-based part number, splitting each stratum's shuffle order after the cutoff ranks."""
    part_number = F.lit(None).cast("int")
    for stratum, cutoffs in _values_at_ranks(
        _with_buckets(df, by, seed), get_cutoff_ranks
    ).items():
        stratum_part = sum(
            (_is_after_cutoff(df, cutoff, seed).cast("int") for cutoff in cutoffs),
            F.lit(1),
        )
        part_number = F.when(_stratum(by) == stratum, stratum_part).otherwise(
            part_number
        )
    return part_number


def with_shuffle_rank(
    df: DataFrame, output_col: str, by: str | None = None, seed: int = SEED
) -> DataFrame:
    """Add each row's 1-based rank in shuffle order, either globally or within each stratum of ``by``."""
    bucketed_df = _with_buckets(df, by, seed)
    return _with_stratum_rank(
        bucketed_df, _bucket_sizes(bucketed_df), ["bar_id"]
    ).select(*df.columns, F.col("_rank").alias(output_col))


def with_split(
    df: DataFrame,
    by: str | None = None,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), optionally stratified on ``by``. The test size is rounded up."""
    part_number = _part_number(
        df, lambda size: [math.ceil(size * test_fraction)], by, seed
    )
    return df.withColumn("split", F.when(part_number == 1, "test").otherwise("train"))


def fold_number(
    df: DataFrame, folds: int, by: str | None = None, seed: int = SEED
) -> Column:
    """Return each row's 1-based fold. Sizes differ by at most one, larger first, overall or per stratum of ``by``."""

    def get_cutoff_ranks(size: int) -> list[int]:
        return [
            fold * (size // folds) + min(fold, size % folds) for fold in range(1, folds)
        ]

    return _part_number(df, get_cutoff_ranks, by, seed)


def train_fold_number(
    df: DataFrame, folds: int, by: str | None = None, seed: int = SEED
) -> Column:
    """Return :func:`fold_number` computed over the training rows only, and null for test rows."""
    is_train = F.col("split") == "train"
    return F.when(
        is_train, fold_number(df.where(is_train), folds, by, seed) if folds > 1 else 1
    )


def with_time_period(df: DataFrame, folds: int = 5) -> DataFrame:
    """Add a ``period`` from 0 to ``folds``. Fold ``f`` trains on the periods before ``f`` and tests on period ``f``.

    All symbols share the same cutoffs, and every test period has the same number of distinct timestamps. The result is
    empty if there are fewer distinct timestamps than periods.
    """

    def get_cutoff_ranks(num_timestamps: int) -> list[int]:
        test_size = num_timestamps // (folds + 1)
        return (
            [
                num_timestamps - remaining * test_size
                for remaining in range(folds, 0, -1)
            ]
            if test_size
            else []
        )

    day = F.unix_date(F.col("timestamp").cast("date"))
    timestamps_df = df.select(
        F.lit(0).alias("_stratum"),
        day.alias("_bucket"),
        F.col("timestamp").alias("_value"),
    ).distinct()
    cutoffs = _values_at_ranks(timestamps_df, get_cutoff_ranks).get(0, [])
    period = _count_cutoffs_below(F.col("timestamp"), map(time_literal, cutoffs))
    return df.withColumn("period", period).where(F.lit(bool(cutoffs)))


def time_series_folds(df: DataFrame, folds: int = 5) -> DataFrame:
    """Repeat each row for every expanding-window fold it belongs to, adding ``fold`` and ``split`` columns."""
    fold_numbers = F.explode(F.sequence(F.greatest("period", F.lit(1)), F.lit(folds)))
    exploded_df = with_time_period(df, folds).withColumn("fold", fold_numbers)
    split = F.when(F.col("fold") == F.col("period"), "test").otherwise("train")
    return exploded_df.select("fold", *df.columns, split.alias("split"))
