"""Exploratory data analysis: profile, distribution and correlation tables for raw bars and their features."""

from pyspark.sql import DataFrame

from barcast.cluster.scratch import materialize, scratch_scope
from barcast.columns import BAR_ID_COLUMNS, BAR_VALUES, DERIVED_COLUMNS, LABELS
from barcast.functions.candles import IS_VALID_BAR
from barcast.jobs.reports import save_report
from barcast.operators.correlation import correlation_matrix, compute_correlations
from barcast.operators.distributions import (
    histogram,
    pairwise_density,
    volatility_regime,
)
from barcast.operators.features import IS_COMPLETE_COL, derive_features
from barcast.operators.indicators import STATE_COL
from barcast.operators.profile import duplicate_count, count_nulls, table_profile

REGIME_COLUMNS = (*BAR_ID_COLUMNS, "vol_1h_next", "median_range", "vol_regime")

# Input columns for each report table.
DENSITY_COLUMNS = ("close", "volume", "high", "low")
BASIC_COLUMNS = (
    *BAR_VALUES,
    "price_change",
    "volatility",
    "rolling_mean_close",
    "rolling_std_close",
)
CANDIDATE_COLUMNS = BASIC_COLUMNS + tuple("""
    rsi macd ema_10 ema_30 high_low_ratio close_open_diff close_lag_1 volume_lag_1 rolling_max_6h rolling_min_6h
    price_volatility_interaction hour dayofweek day hour_sin hour_cos day_sin day_cos
    """.split())
NUMERIC_COLUMNS = (*BAR_VALUES, *DERIVED_COLUMNS, "vol_1h_next", "vol_regime")


def build_exploration_table(valid_bars: DataFrame) -> DataFrame:
    """Add features and the volatility regime to valid bars, and materialize them for reuse across report tables."""
    return materialize(derive_features(volatility_regime(valid_bars)).drop(STATE_COL))


def count_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Count duplicate raw bars per symbol, matching on timestamp and all OHLCV values."""
    return duplicate_count(bars, ("timestamp", *BAR_VALUES), ["symbol"])


def close_histogram(valid_bars: DataFrame) -> DataFrame:
    """Compute an equal-width histogram of close prices per symbol."""
    return histogram(valid_bars, "close").withColumnRenamed("count", "bar_count")


def price_volume_density(valid_bars: DataFrame) -> DataFrame:
    """Compute the pairwise joint distributions of close, volume, high and low per symbol."""
    return pairwise_density(valid_bars, DENSITY_COLUMNS).withColumnRenamed(
        "count", "bar_count"
    )


def symbol_correlations(features: DataFrame) -> DataFrame:
    """Compute the correlation matrix of prices, volume and the basic features per symbol."""
    return compute_correlations(features, BASIC_COLUMNS, BASIC_COLUMNS, ["symbol"])


def target_correlation(features: DataFrame) -> DataFrame:
    """Compute each candidate feature's correlation with both labels per symbol."""
    correlations = compute_correlations(features, CANDIDATE_COLUMNS, LABELS, ["symbol"])
    return correlations.withColumnsRenamed(
        {"column_a": "feature", "column_b": "target"}
    )


def market_correlations(exploration_df: DataFrame) -> DataFrame:
    """Correlate all numeric columns over the complete rows from :func:`build_exploration_table`, pooling symbols."""
    return correlation_matrix(exploration_df.filter(IS_COMPLETE_COL), NUMERIC_COLUMNS)


@scratch_scope()
def explore(bars: DataFrame, report_dir: str) -> DataFrame:
    """Write the nine exploration tables for raw bars, overwriting existing ones, and return the size of each."""
    valid_bars = bars.filter(IS_VALID_BAR)
    exploration_df = build_exploration_table(valid_bars)
    table_builders = {
        "table_profile": lambda: table_profile(bars),
        "feature_null_counts": lambda: count_nulls(exploration_df, DERIVED_COLUMNS),
        "duplicate_count": lambda: count_duplicate_bars(bars),
        "volatility_regime": lambda: exploration_df.select(*REGIME_COLUMNS),
        "close_histogram": lambda: close_histogram(valid_bars),
        "pairwise_density": lambda: price_volume_density(valid_bars),
        "symbol_correlations": lambda: symbol_correlations(
            exploration_df.filter(IS_COMPLETE_COL)
        ),
        "target_correlation": lambda: target_correlation(
            exploration_df.filter(IS_COMPLETE_COL)
        ),
        "correlation_matrix": lambda: market_correlations(exploration_df),
    }
    return save_report(bars.sparkSession, table_builders, report_dir)
