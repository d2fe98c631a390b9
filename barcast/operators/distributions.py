"""Medians, histograms and joint densities per series."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.scratch import materialize
from barcast.cluster.skew import join_summary
from barcast.functions.candles import BAR_RANGE, increase_indicator
from barcast.functions.formulas import aggregate, with_formulas
from barcast.operators.series import INDEX, LENGTH, Series, number_rows

HISTOGRAM_BINS = 50


def exact_median(
    df: DataFrame, value_col: str, key: str = "symbol", id_col: str = "bar_id"
) -> DataFrame:
    """Compute the exact ``median`` of the non-null values per key, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all of a key's values in one task's memory, so this ranks them in parallel.
    """
    values_df = df.select(key, value_col, id_col).filter(F.col(value_col).isNotNull())
    middle_df = number_rows(values_df, key, (value_col, id_col)).filter(
        F.abs(2 * F.col(INDEX) - F.col(LENGTH) - 1) <= 1
    )
    return middle_df.groupBy(key).agg(F.avg(value_col).alias("median"))


def approx_median(
    df: DataFrame, value_col: str, key: str = "symbol", rank_error: float = 1e-4
) -> DataFrame:
    """Compute the non-null count (``values``) and approximate ``median`` per key in one pass of mergeable sketches."""
    estimate = F.percentile_approx(value_col, 0.5, int(1 / rank_error))
    return df.groupBy(key).agg(
        F.count(value_col).alias("values"), estimate.alias("median")
    )


def volatility_regime(bars: DataFrame) -> DataFrame:
    """Add the next bar's range, its median per series, and ``vol_regime`` (1 if the range exceeds the median)."""
    series = Series.arrange(bars, after=1)
    ranges = materialize(
        series.with_columns({"vol_1h_next": series.lead(BAR_RANGE)}).rows().drop(INDEX)
    )
    medians = exact_median(ranges, "vol_1h_next").withColumnRenamed(
        "median", "median_range"
    )
    regime_expr = f"{increase_indicator('median_range', 'vol_1h_next')} AS vol_regime"
    return join_summary(ranges, medians, "symbol", "left").selectExpr(
        *ranges.columns, "median_range", regime_expr
    )


def _with_bins(
    df: DataFrame, columns: Sequence[str], key: str, n_bins: int
) -> DataFrame:
    """Add the per-key min (``<name>_low``), max (``<name>_high``) and bin index (``<name>_bin``) for each column.

    Bins are 1-based. The maximum falls in the last bin, unless all values are equal, in which case all are in bin 1.
    """
    bound_exprs, bin_exprs = {}, {}
    for name in columns:
        low, high = f"{name}_low", f"{name}_high"
        bound_exprs |= {low: f"min({name})", high: f"max({name})"}
        bin_index = f"1 + floor({n_bins} * ({name} - {low}) / ({high} - {low}))"
        bin_exprs[f"{name}_bin"] = (
            f"int(if({high} = {low}, 1, least({bin_index}, {n_bins})))"
        )
    return with_formulas(
        join_summary(df, aggregate(df, [key], bound_exprs), key), bin_exprs
    )


def histogram(
    df: DataFrame, value_col: str, key: str = "symbol", n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each key's values in equal-width bins between their min and max, including empty bins."""
    values_df = df.select(key, F.col(value_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    group_cols = (key, "value_low", "value_high")
    counts_df = (
        _with_bins(values_df, ["value"], key, n_bins)
        .groupBy(*group_cols, "value_bin")
        .count()
    )
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("value_bin", "count")))
    histogram_df = counts_df.groupBy(*group_cols).agg(counts_by_bin.alias("counts"))
    low = F.col("value_low")
    value_range = F.col("value_high") - F.col("value_low")
    bin_index = F.col("bin")
    return histogram_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(n_bins)))
    ).select(
        key,
        "bin",
        (low + (bin_index - 1) * value_range / n_bins).alias("bin_low"),
        (low + bin_index * value_range / n_bins).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", bin_index), F.lit(0)).alias("count"),
    )


def pairwise_density(
    df: DataFrame,
    columns: Sequence[str],
    key: str = "symbol",
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width 2D histogram for each key and pair of columns, omitting empty cells."""
    cells = (
        F.struct(
            F.lit(x).alias("x_column"),
            F.lit(y).alias("y_column"),
            F.col(f"{x}_bin").alias("x_bin"),
            F.col(f"{y}_bin").alias("y_bin"),
        )
        for x, y in combinations(columns, 2)
    )
    binned_df = _with_bins(df, columns, key, n_bins).select(
        key, F.inline(F.array(*cells))
    )
    return binned_df.groupBy(*binned_df.columns).count()
